"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), using native DataFrame functions.

In each span of consecutive words, only the k-gram with the minimum hash is kept as a fingerprint. Identical spans
select the same k-gram, so a join on fingerprints finds every match. Each hit is expanded to the benchmark windows
that selected its fingerprint, and these candidates are compared word for word, which makes the result exact.

The benchmark may be of any size. A Bloom filter drops nearly all non-matching fingerprints before the shuffle, the
rest are joined as plain integers, and only documents with a hit are tokenized a second time.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallywick.functions.columns import evaluate_once
from tallywick.llm.bloom import might_contain
from tallywick.llm.corpus import (
    join_by_id,
    deduplicate_by_key,
    select_document_texts,
    sanitize_text,
    exclude_documents,
)
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import snapshot

WINDOW_WORDS = 10
GRAM_WORDS = 5

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A packed hash (``mark``) holds a k-gram's hash in the high bits and its position in the low bits, so the minimum over
# a span is its leftmost k-gram with the minimum hash.
_POSITION_BITS = 30


def _words(text: Column | str) -> Column:
    # ``lower`` is much faster, but it would also change non-ASCII letters, so it is only used on ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _starts(length: Column, width: Column | int) -> Column:
    """Return the start positions of all sliding windows of ``width`` over a sequence of ``length`` elements."""
    return when(length >= width, sequence(lit(0), length - width)).otherwise(
        array().cast("array<int>")
    )


def _pack_hash_and_position(
    word_hashes: Iterable[Column | str], start: Column | int
) -> Column:
    return shiftleft(xxhash64(*word_hashes), _POSITION_BITS) + start


def _min_packed_hash(packed_hashes: list[Column]) -> Column:
    return least(*packed_hashes) if len(packed_hashes) > 1 else packed_hashes[0]


def _unpack_fingerprint(mark: Column) -> Column:
    return shiftright(mark, _POSITION_BITS).alias("fingerprint")


def _unpack_position(mark: Column) -> Column:
    return mark.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def _hash_words(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(item_id, window, length)``, where ``window`` holds the window's words joined by single spaces."""
    items = benchmark.select(
        col("item_id").cast("string"), evaluate_once(words=_words(sanitize_text()))
    )
    with_length = items.filter(size("words") > 0).withColumn(
        "length", least(size("words"), lit(window_words))
    )
    with_start = with_length.withColumn(
        "start", explode(_starts(size("words"), col("length")))
    )
    window = array_join(F.slice("words", col("start") + 1, "length"), " ")
    return with_start.select("item_id", window.alias("window"), "length")


def _gram_sizes_by_span(
    lengths: list[int], window_words: int, gram_words: int
) -> dict[int, int]:
    """Map each winnowing span length to its k-gram size, given the benchmark's window lengths.

    Items shorter than a window share a second, denser winnowing. Items shorter than a k-gram are matched whole,
    so that a very short item does not make the other fingerprints less selective.
    """
    min_span = min(
        (length for length in lengths if length >= gram_words), default=window_words
    )
    spans = {
        window_words,
        min_span,
        *(length for length in lengths if length < gram_words),
    }
    return {span: min(span, gram_words) for span in sorted(spans)}


def _benchmark_fingerprints(
    windows: DataFrame, gram_sizes: dict[int, int]
) -> DataFrame:
    """Return each fingerprint with the ``shapes`` of the windows that selected it: its word offset and their length.

    A window selects from its first ``span`` words, using the longest span in ``gram_sizes`` that fits.
    """

    def select_fingerprint(span: int, k: int) -> Column:
        packed_hashes = [
            _pack_hash_and_position(
                (get("hashes", start + step) for step in range(k)), start
            )
            for start in range(span - k + 1)
        ]
        return when(col("length") >= span, _min_packed_hash(packed_hashes))

    hashed = windows.select(
        "length", evaluate_once(hashes=_hash_words(split("window", " ")))
    )
    span_minima = (
        select_fingerprint(span, k)
        for span, k in sorted(gram_sizes.items(), reverse=True)
    )
    winnowed = hashed.select("length", evaluate_once(mark=coalesce(*span_minima)))
    packed_hash = col("mark")
    shape = struct(_unpack_position(packed_hash).alias("lead"), "length")
    return winnowed.groupBy(_unpack_fingerprint(packed_hash)).agg(
        collect_set(shape).alias("shapes")
    )


def _document_fingerprints(texts: DataFrame, gram_sizes: dict[int, int]) -> DataFrame:
    """Return ``(doc_id, n_words, place, fingerprint, position)``, where ``place`` starts the first span to select it.

    ``place`` 0 always has a row, even without a fingerprint. Spans are exploded into rows rather than kept in an array,
    because Spark compiles row expressions with whole-stage codegen but interprets higher-order array functions.
    """
    tokenized = texts.select("doc_id", evaluate_once(words=_words("text")))
    hashed = tokenized.select("*", evaluate_once(hashes=_hash_words("words")))
    exploded = hashed.withColumn(
        "place",
        expr(f"explode(sequence(0, greatest(size(words) - {min(gram_sizes)}, 0)))"),
    )
    # Column suffixes count from the word before the span, which is where the previous span starts.
    base_cols = ["doc_id", "words", "place"]
    span_start = col("place")
    span_hashes = exploded.select(
        *base_cols,
        *(
            get("hashes", span_start + (n - 1)).alias(f"hash_{n}")
            for n in range(max(gram_sizes) + 1)
        ),
    )
    packed_cols = {
        f"mark_{k}_{n}": _pack_hash_and_position(
            (f"hash_{n + step}" for step in range(k)), span_start + (n - 1)
        )
        for span, k in gram_sizes.items()
        for n in range(span - k + 2)
    }

    def select_new_fingerprint(span: int, k: int) -> Column:
        packed_hashes = [col(f"mark_{k}_{n}") for n in range(span - k + 2)]
        is_new = (span_start == 0) | (
            _min_packed_hash(packed_hashes[1:]) != _min_packed_hash(packed_hashes[:-1])
        )
        return when(
            (span_start + span <= size("words")) & is_new,
            _min_packed_hash(packed_hashes[1:]),
        )

    span_minima = array(
        *(select_new_fingerprint(span, k) for span, k in gram_sizes.items())
    )
    winnowed = span_hashes.withColumns(packed_cols).select(
        *base_cols, explode(span_minima).alias("mark")
    )
    packed_hash = col("mark")
    fingerprints = winnowed.filter("mark IS NOT NULL OR place = 0")
    n_words = size("words").alias("n_words")
    position = _unpack_position(packed_hash).alias("position")
    return fingerprints.select(
        "doc_id", n_words, "place", _unpack_fingerprint(packed_hash), position
    )


def _expand_hits_to_windows(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, start, length, window)`` for each candidate span around a hit that may match a benchmark window."""
    candidates = hits.select("*", inline("shapes")).withColumn(
        "start", col("position") - col("lead")
    )
    in_bounds = candidates.filter("start BETWEEN 0 AND n_words - length")
    doc_spans = in_bounds.groupBy("doc_id").agg(
        collect_set(struct("start", "length")).alias("stretches")
    )
    tokenized = join_by_id(texts, doc_spans, "inner").select(
        "doc_id", "stretches", evaluate_once(words=_words("text"))
    )
    window = array_join(F.slice("words", col("start") + 1, "length"), " ").alias(
        "window"
    )
    return tokenized.select("doc_id", "words", inline("stretches")).select(
        "doc_id", "start", "length", window
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse a sorted array of positions into ``(first_word, n_words)`` runs of consecutive values."""
    run_starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(
            start.alias("first_word"), (end - start + 1).alias("n_words")
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Match ``docs`` against ``benchmark`` (``item_id, text``), returning ``(doc_id, n_words, n_hit, spans, item_ids)``.

    The result has one row per document. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A document
    word is a hit if it lies within an occurrence of a window; ``spans`` are the runs of such words, with zero-based
    positions. ``item_ids`` lists the items whose windows occur, as sorted strings.

    Null and empty texts have no words. Items that share an id count as one, and an item with a null id produces hits
    but is not listed.

    Documents with a null id are dropped, duplicate ids are deduplicated, other columns are not read, and empty input
    produces an empty result.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    windows = snapshot(
        _benchmark_windows(benchmark, window_words), lengths=collect_set("length")
    )
    texts = select_document_texts(docs)
    gram_sizes = _gram_sizes_by_span(
        windows.measures["lengths"], window_words, gram_words
    )
    benchmark_fingerprints = snapshot(_benchmark_fingerprints(windows.rows, gram_sizes))
    # Also keep the first row of every document, so the same scan provides all word counts.
    should_keep = might_contain(benchmark_fingerprints, "fingerprint") | (
        col("place") == 0
    )
    doc_fingerprints = snapshot(
        _document_fingerprints(texts, gram_sizes).filter(should_keep).drop("place")
    ).rows
    candidates = snapshot(
        _expand_hits_to_windows(
            lookup(doc_fingerprints, benchmark_fingerprints, ["fingerprint"]), texts
        )
    )

    filtered_windows = windows.rows.filter(might_contain(candidates, "window"))
    items_by_window = filtered_windows.groupBy("window").agg(
        collect_set("item_id").alias("item_ids")
    )
    matches = lookup(candidates.rows, items_by_window, ["window"])
    hit_words = matches.select(
        "doc_id", explode(expr("sequence(start, start + length - 1)")).alias("word")
    )
    hit_positions = hit_words.groupBy("doc_id").agg(collect_set("word").alias("words"))
    hit_spans = hit_positions.select(
        "doc_id", evaluate_once(words=sort_array("words"))
    ).select(
        "doc_id",
        size("words").alias("n_hit"),
        _positions_to_spans(col("words")).alias("spans"),
    )
    matched_items = matches.select("doc_id", explode("item_ids").alias("item_id"))
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    word_counts = doc_fingerprints.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words")
    )
    return (
        word_counts.join(hit_spans, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .withColumn("n_hit", coalesce("n_hit", lit(0)).cast("bigint"))
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    contaminated = find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    return exclude_documents(deduplicate_by_key(docs), contaminated)
