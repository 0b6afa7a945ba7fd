"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Two sufficiently similar sets share a token in their prefixes under any token ordering. Candidate pairs are generated
from the prefixes of one ordering (rarest token first) and must also share a prefix token under each additional
ordering (Rong et al., 2013) before their intersection is computed. Postings carry bit signatures of the additional
prefixes and of the set, so most non-matching pairs are pruned in the join, before they or their sets are shuffled.

A cluster of near-duplicates has a quadratic number of edges, but only a few are needed to connect it. Each document is
therefore first compared with one *pivot* document chosen from its prefix tokens, and candidates are then generated
only for pairs that are not yet connected.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywick.functions.columns import evaluate_once
from tallywick.llm.corpus import (
    join_by_id,
    lot,
    deduplicate_by_key,
    select_document_texts,
    exclude_documents,
)
from tallywick.llm.shingles import ShingledCorpus
from tallywick.llm.signatures import Signatures
from tallywick.operators.graph.components import component_leaders
from tallywick.operators.joins import (
    balanced_join,
    fits_broadcast,
    lookup,
    coalesce_for_work,
)
from tallywick.sources.scratch import Snapshot, releasing_shuffles, snapshot

# Candidates are verified in tiles of about this many documents per side, so a set is shuffled once for many pairs.
TILE_SIDE = 32
# Filtering this many pairs costs about as much as processing one posting in another pivot round.
FEW_PAIRS_PER_POSTING = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    width: int = 5
    orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.orders) < 1:
            raise ValueError(
                f"the percentage must be from 1 to 100 and the other settings positive: {self}"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * (
            size + other_size
        )


def _prefix(order: int, length: Column) -> Column:
    """Return the first ``length`` shingles under the given ordering.

    Each successive ordering uses coarser frequency buckets and a different hash to break ties.
    """

    def sort_key(count: Column, shingle: Column) -> Column:
        rank = floor(log2(count) / (2 * order)) if order else count
        return struct(rank, xxhash64(shingle, lit(order)), shingle.alias("shingle"))

    return F.slice(sort_array(zip_with("counts", "shingles", sort_key)), 1, length)[
        "shingle"
    ]


def _build_candidate_sets(
    shared_shingles: DataFrame, similarity: SimilarityConfig
) -> Snapshot:
    """Return ``(doc_id, size, shingles, prefixes)`` for the sets with enough shared shingles to have a match.

    Shingles unique to one set sort first in every ordering. They count toward its prefix length but are not stored.
    """
    min_overlap = expr(f"({similarity.percent} * n_shingles + 99) div 100")
    length = (F.size("shingles") - min_overlap + 1).cast("int")
    prefixes = evaluate_once(
        prefixes=array(*(_prefix(order, length) for order in range(similarity.orders)))
    )
    sets = shared_shingles.select(
        "doc_id", col("n_shingles").alias("size"), "shingles", prefixes
    )
    return snapshot(
        sets,
        postings=expr("nvl(sum(size(prefixes[0])), 0)"),
        mean_size=expr("nvl(avg(size), 0)"),
    )


def _build_prefix_postings(sets: Snapshot) -> DataFrame:
    """Return ``(token, doc_id, size, rest)`` postings for the prefixes of the first ordering.

    ``rest`` is the number of shingles at or after the token's position.
    """
    exploded = sets.rows.select(
        "*", posexplode(col("prefixes")[0]).alias("place", "token")
    )
    return exploded.select(
        "token", "doc_id", "size", (F.size("shingles") - col("place")).alias("rest")
    )


def _passes_pair_filters(similarity: SimilarityConfig) -> Column:
    """Apply the length and positional filters to two postings of a token.

    A matching pair always passes at its first common token.
    """
    return similarity.is_reached(
        least("rest", "other.rest"), col("size"), col("other.size")
    )


def _tile_index(doc_id: str) -> Column:
    return pmod(xxhash64(doc_id), ceil(col("holders") / TILE_SIDE))


def _with_singleton_components(postings: DataFrame) -> DataFrame:
    return postings.withColumn("component", col("doc_id"))


def _with_component_labels(postings: DataFrame, components: Snapshot) -> DataFrame:
    return join_by_id(postings, components, "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _unresolved_postings(labelled_postings: DataFrame, n_postings: int) -> Snapshot:
    """Return the postings of tokens that span multiple components, with a ``pairs`` metric for the pairs left to check.

    Adds ``holders`` (the token's document frequency) and ``stray`` (whether the posting is outside the component that
    has the most postings for that token).
    """
    component_counts = coalesce_for_work(
        labelled_postings.groupBy("token", "component").count(), n_postings
    )
    token_stats = component_counts.groupBy("token").agg(
        F.sum("count").alias("holders"),
        F.max(struct("count", "component")).alias("main"),
    )
    unresolved_tokens = coalesce_for_work(
        token_stats.filter("holders > main.count"), n_postings
    )
    unresolved = lookup(
        labelled_postings, unresolved_tokens, ["token"], frequency="holders"
    )
    flagged = unresolved.withColumn(
        "stray", col("component") != col("main.component")
    ).drop("main")
    pairs_sql = "if(stray, double(holders), 0)"
    weighted_mean_size = expr(
        f"nvl(try_divide(sum({pairs_sql} * size), sum({pairs_sql})), 0)"
    )
    return snapshot(
        flagged, pairs=expr(f"nvl(sum({pairs_sql}), 0)"), usual_size=weighted_mean_size
    )


def _pivot_candidates(
    postings: DataFrame, n_postings: int, similarity: SimilarityConfig, attempt: int
) -> DataFrame:
    """Return at most one candidate ``(tile, i, j)`` per document, pairing it with its tokens' most frequent pivot.

    On the first attempt, a token's pivot is the document in which it ranks earliest, typically the original of a
    cluster. Later attempts pick a pseudo-random document containing the token.
    """
    priority = lot("doc_id", lit(attempt)) if attempt else col("rest") / col("size")
    pivots = postings.groupBy("token").agg(
        F.max(struct(priority, "doc_id", "size", "rest", "component")).alias("other"),
        F.count("*").alias("holders"),
    )
    joined = lookup(
        postings.drop("holders"),
        coalesce_for_work(pivots, n_postings),
        ["token"],
        frequency="holders",
    )
    pairs = joined.filter("component != other.component").filter(
        _passes_pair_filters(similarity)
    )
    pair_counts = pairs.groupBy(
        col("doc_id").alias("i"), col("other.doc_id").alias("j")
    ).agg(F.count("*").alias("tokens"), F.max("holders").alias("holders"))
    best = (
        coalesce_for_work(pair_counts, n_postings)
        .groupBy("i")
        .agg(F.max(struct("tokens", "j", "holders")).alias("best"))
    )
    candidates = coalesce_for_work(best, n_postings).select("i", "best.*")
    return candidates.select(
        xxhash64("j", "holders", _tile_index("i")).alias("tile"), "i", "j"
    )


def _remaining_candidates(
    postings: Snapshot, sets: Snapshot, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component candidates ``(tile, i, j)``.

    Pairs within a token's largest component are never generated.
    """
    signatures = Signatures.for_sets_of(
        postings.measures["usual_size"], similarity.orders
    )
    with_signatures = join_by_id(postings.rows, signatures.of(sets.rows), "inner")
    other = struct("doc_id", "size", "rest", "component", "stray", "signature").alias(
        "other"
    )
    joined = balanced_join(
        with_signatures.filter("stray"),
        with_signatures.select("token", other),
        ["token"],
    )
    sigs = (col("signature"), col("other.signature"))
    sizes = (col("size"), col("other.size"))
    may_match = signatures.prefixes_may_meet(*sigs) & similarity.is_reached(
        signatures.most_overlap(*sigs), *sizes
    )
    filtered = joined.filter("NOT other.stray OR component < other.component").filter(
        _passes_pair_filters(similarity) & may_match
    )
    pairs = filtered.groupBy(
        least("doc_id", "other.doc_id").alias("i"),
        greatest("doc_id", "other.doc_id").alias("j"),
    )
    tile_tokens = pairs.agg(F.max(struct("holders", "token")).alias("home"))
    candidates = coalesce_for_work(tile_tokens, postings.measures["pairs"]).select(
        "i", "j", "home.*"
    )
    return candidates.select(
        xxhash64("token", _tile_index("i"), _tile_index("j")).alias("tile"), "i", "j"
    )


def _verify(
    candidates: DataFrame, at_most: float, sets: Snapshot, similarity: SimilarityConfig
) -> Snapshot:
    """Return ``(i, j, jaccard)`` for candidates that pass every prefix filter and meet the similarity threshold.

    ``at_most`` is an upper bound on the number of candidates.
    """
    endpoints = candidates.selectExpr(
        "tile", "stack(2, i, j, j, NULL) AS (doc_id, partner)"
    )
    adjacency = endpoints.groupBy("tile", "doc_id").agg(
        collect_list("partner").alias("partners")
    )
    requests = snapshot(coalesce_for_work(adjacency, at_most))
    if fits_broadcast(requests):
        with_sets = sets.rows.join(broadcast(requests.rows), "doc_id")
    else:
        with_sets = lookup(requests.rows, sets, ["doc_id"])
    tiles = with_sets.groupBy("tile").agg(
        map_from_entries(
            collect_list(struct("doc_id", struct("size", "shingles", "prefixes")))
        ).alias("sets"),
        flatten(
            collect_list(expr("transform(partners, j -> struct(doc_id AS i, j AS j))"))
        ).alias("pairs"),
    )

    def compute_overlap(pair: Column) -> Column:
        a = col("sets")[pair["i"]]
        b = col("sets")[pair["j"]]
        prefixes_overlap = array_min(
            zip_with(a["prefixes"], b["prefixes"], arrays_overlap)
        )
        overlap = when(
            prefixes_overlap, F.size(array_intersect(a["shingles"], b["shingles"]))
        )
        return struct(pair["i"], pair["j"], overlap, a["size"], b["size"])

    overlaps = tiles.select(inline(transform("pairs", compute_overlap))).toDF(
        "i", "j", "overlap", "a", "b"
    )
    matches = overlaps.filter(similarity.is_reached(col("overlap"), col("a"), col("b")))
    scored = matches.selectExpr("i", "j", "overlap / (a + b - overlap) AS jaccard")
    return snapshot(
        coalesce_for_work(scored, requests.n_rows * sets.measures["mean_size"])
    )


def _links_to_components(edges: list[Snapshot]) -> Snapshot:
    """Compute connected components and return ``(doc_id, component)`` for every edge endpoint."""
    all_edges = (
        snapshot(reduce(DataFrame.union, (batch.rows for batch in edges)))
        if len(edges) > 1
        else edges[0]
    )
    with component_leaders(all_edges) as leaders:
        groups = leaders.rows.groupBy("leader").agg(
            F.min("i").alias("component"), F.count("*").alias("members")
        )
        labelled = lookup(
            leaders.rows,
            coalesce_for_work(groups, leaders.n_rows),
            ["leader"],
            frequency="members",
        )
        return snapshot(labelled.selectExpr("i AS doc_id", "component"))


def _find_components(sets: Snapshot, similarity: SimilarityConfig) -> Snapshot:
    """Return ``(doc_id, component)`` for every set with at least one match.

    Pivot rounds continue while many unresolved pairs remain and each round at least halves their number.
    """
    postings = _build_prefix_postings(sets)
    n_postings = sets.measures["postings"]
    active_postings = _with_singleton_components(postings)
    edges = []
    prev_n_pairs = math.inf
    for attempt in itertools.count():
        candidates = _pivot_candidates(active_postings, n_postings, similarity, attempt)
        edges.append(_verify(candidates, sets.n_rows, sets, similarity))
        components = _links_to_components(edges)
        unresolved = _unresolved_postings(
            _with_component_labels(postings, components), n_postings
        )
        active_postings = unresolved.rows
        n_pairs = unresolved.measures["pairs"]
        if not n_pairs:
            return components
        if not FEW_PAIRS_PER_POSTING * n_postings < n_pairs <= prev_n_pairs / 2:
            break
        prev_n_pairs = n_pairs
    final_edges = _verify(
        _remaining_candidates(unresolved, sets, similarity), n_pairs, sets, similarity
    )
    return (
        _links_to_components([*edges, final_edges])
        if final_edges.n_rows
        else components
    )


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, representative)`` for each document in ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id in the connected component, and ``representative`` is the smallest id with an
    identical shingle set. A null, empty or blank text has no shingles and matches nothing.

    Rows with a null id are dropped, ids are deduplicated, and other columns are ignored. Empty input returns no rows.
    """
    corpus = ShingledCorpus.of(
        select_document_texts(docs), similarity.width, similarity.percent
    )
    components = _find_components(
        _build_candidate_sets(corpus.shared, similarity), similarity
    )
    component_lookup = components.select(
        col("doc_id").alias("representative"), "component"
    )
    return lookup(
        corpus.members, component_lookup, ["representative"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component, representative) AS component_id",
        "representative",
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches ``(i, j, jaccard)`` of representatives ``i < j``, and ``(doc_id, n_shingles, representative)``.

    The number of matches is quadratic in the size of a near-duplicate cluster. :func:`near_duplicate_components`
    avoids that cost.
    """
    corpus = ShingledCorpus.of(
        select_document_texts(docs), similarity.width, similarity.percent
    )
    sets = _build_candidate_sets(corpus.shared, similarity)
    postings = _unresolved_postings(
        _with_singleton_components(_build_prefix_postings(sets)),
        sets.measures["postings"],
    )
    matches = _verify(
        _remaining_candidates(postings, sets, similarity),
        postings.measures["pairs"],
        sets,
        similarity,
    )
    return matches.rows, corpus.members


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate component.

    Editing can make near-duplicates look different. If ``originals`` (``doc_id, text``) provides the same documents
    before editing, a document is kept only if it also has the smallest id in its component there.
    """
    versions = [docs] if originals is None else [docs, originals]
    with releasing_shuffles(docs.sparkSession):
        duplicates = [
            near_duplicate_components(df, similarity).filter("doc_id != component_id")
            for df in versions
        ]
    return exclude_documents(
        deduplicate_by_key(docs), reduce(DataFrame.union, duplicates)
    )
