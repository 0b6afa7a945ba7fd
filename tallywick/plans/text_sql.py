"""DuckDB SQL reference queries for the text reports, run against the same input tables."""

LINE_TOKENS = r"""
    SELECT file_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r.,:;!?*(){}\[\]]+')) AS word
    FROM text_lines"""

LINE_WORDS = """
    SELECT *, length(word)::INT AS word_length
    FROM (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM text_lines)"""

_FILE_WORD_COUNTS = (
    f"SELECT file_id, word, count(*) AS n FROM ({LINE_TOKENS}) GROUP BY ALL"
)

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({LINE_TOKENS}) GROUP BY word"

WORD_LENGTH_HISTOGRAM = (
    f"SELECT word_length, count(*) AS n FROM ({LINE_WORDS}) GROUP BY word_length"
)

NUMBERED_VOCABULARY = (
    f"SELECT *, row_number() OVER (ORDER BY word) AS place FROM ({WORD_COUNT})"
)

WORD_INDEX = f"""
    SELECT word, file_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
    FROM ({LINE_TOKENS}) GROUP BY word, file_id"""

TOP_WORDS_BY_FOLDER = f"""
    SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY n DESC, word)::INT AS place, word, n,
        n / sum(n) OVER (PARTITION BY folder) AS share
    FROM (
        SELECT folder, word, count(*) AS n
        FROM ({LINE_TOKENS}) LEFT JOIN text_files USING (file_id) GROUP BY ALL
    )
    QUALIFY place <= 100"""

WORD_LENGTHS_BY_FOLDER = f"""
    SELECT *, n / sum(n) OVER whole AS share,
        sum(n) OVER (whole ORDER BY word_length) / sum(n) OVER whole AS cumulative_share
    FROM (
        SELECT folder, word_length, count(*) AS n
        FROM ({LINE_WORDS}) LEFT JOIN text_files USING (file_id) GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY folder)"""

WORD_COOCCURRENCE_MATRIX = r"""
    WITH placed AS (
        SELECT file_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r.,:;!?*(){}\[\]]+') AS words FROM text_lines)
    )
    SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b,
        count(*) AS n, count(*) FILTER (gap = 1) AS n_adjacent
    FROM (SELECT *, unnest([1, 2]) AS gap FROM placed) a
    JOIN placed b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.place + gap = b.place
    GROUP BY 1, 2"""

FILE_KEYWORDS = f"""
    WITH counts AS ({_FILE_WORD_COUNTS}), scored AS (
        SELECT *,
            n * ln((SELECT count(DISTINCT file_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
        FROM counts
    )
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word)::INT AS place,
        word, n, score
    FROM scored QUALIFY place <= 5"""

TERM_FILE_MATRIX = f"""
    SELECT dense_rank() OVER (ORDER BY file_id) - 1 AS i,
        dense_rank() OVER (ORDER BY total DESC, word) - 1 AS j, n::DOUBLE AS v, file_id, word
    FROM (SELECT *, sum(n) OVER (PARTITION BY word) AS total FROM ({_FILE_WORD_COUNTS}))"""

WORD_COUNT_MERGE = f"""
    SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files,
        min(added_at)::DATE AS first_added, max(added_at)::DATE AS last_added
    FROM ({LINE_TOKENS}) JOIN text_files USING (file_id) GROUP BY word"""
