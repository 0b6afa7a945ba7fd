"""Brute-force DuckDB SQL reference queries for the leading columns of some corpus reports, over the same tables."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(table: str, key_col: str, words_expr: str, n: int) -> str:
    """Build SQL for each word's 0-based position (``place``) and the up to ``n`` words starting there (``run``)."""
    return f"""
        SELECT {key_col}, n_words, place, list(word) OVER (
            PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
        FROM (
            SELECT {key_col}, serial, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT {key_col}, row_number() OVER () AS serial, {words_expr} AS words FROM {table}))"""


_WORD_COUNTS = f"SELECT doc_id, len({_PLAIN_WORDS}) AS n_words FROM documents"

BENCHMARK_OVERLAP = f"""
    WITH windows AS (
        SELECT item_id, run AS words FROM ({_ngrams_sql("benchmark", "item_id", _PLAIN_WORDS, 10)})
        WHERE len(run) = least(n_words, 10)
    ), stretches AS (
        SELECT doc_id, place, run[:size] AS words
        FROM ({_ngrams_sql("documents", "doc_id", _PLAIN_WORDS, 10)}), (SELECT DISTINCT len(words) AS size FROM windows)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(len(words))) AS word
        FROM stretches JOIN windows USING (words)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM ({_WORD_COUNTS}) LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM ({_ngrams_sql("documents", "doc_id", _SPACED_WORDS, 5)}) WHERE len(run) = least(n_words, 5)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
    ), shared AS (
        SELECT a.doc_id AS i, b.doc_id AS j, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
    ), links AS (
        SELECT i, j FROM shared JOIN sizes a ON a.doc_id = i JOIN sizes b ON b.doc_id = j
        WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, j FROM reached JOIN links ON other = i
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""

# CRC-32 of the id cast to a string, computed bit by bit with the reflected polynomial 0xEDB88320.
_ID_CRC32 = """
    xor(4294967295, list_reduce(
        [4294967295]
            || flatten([[(ascii(digit) >> shift) & 1 FOR shift IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, incoming: xor(crc >> 1, (xor(crc, incoming) & 1) * 3988292384)))"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
        FROM (SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out, {_SPACED_WORDS} AS words FROM documents)
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS kinds FROM counts)
    GROUP BY doc_id, held_out, n"""

LICENSE_PHRASES = f"""
    WITH phrases(phrase, label) AS (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
    ), places AS (
        SELECT doc_id, place, label FROM ({_ngrams_sql("documents", "doc_id", _PLAIN_WORDS, 4)})
        JOIN phrases ON starts_with(array_to_string(run, ' ') || ' ', phrase)
    )
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM ({_WORD_COUNTS}) LEFT JOIN places USING (doc_id) GROUP BY 1, 2"""
