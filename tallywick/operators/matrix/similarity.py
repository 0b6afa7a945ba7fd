"""Exact all-pairs cosine similarity between matrix columns.

A row with n cells generates n * n column pairs, so self-joining very long rows is too expensive. Pruning avoids
this: by the Cauchy-Schwarz inequality, long rows contribute at most ``sqrt(long_a * long_b)`` in total to a cosine,
where ``long`` is the fraction of a column's sum of squares that comes from long rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sqrt

from tallywick.operators.joins import balanced_join, lookup
from tallywick.sources.scratch import snapshot

LONG_ROW_CELLS = 1_000

# Relax the pruning bounds by this much so that rounding error cannot drop a pair exactly at the threshold.
_SLACK = 1e-9

_PAIR = ["col_a", "col_b", "squares_a", "squares_b", "long_a", "long_b"]


def _alias_pair_side(cells: DataFrame, name: str) -> DataFrame:
    return cells.selectExpr(
        "i",
        f"j AS col_{name}",
        f"v AS v_{name}",
        f"squares AS squares_{name}",
        f"long AS long_{name}",
    )


def _join_column_pairs(cells: DataFrame) -> DataFrame:
    """Self-join on the row index, returning one record per matrix row and pair of columns present in it."""
    return balanced_join(
        _alias_pair_side(cells, "a"), _alias_pair_side(cells, "b"), ["i"]
    ).filter("col_a < col_b")


def _dot_products(cell_pairs: DataFrame) -> DataFrame:
    return cell_pairs.groupBy(*_PAIR).agg(
        expr("sum(v_a * v_b) AS dot"), count("*").alias("n_shared")
    )


def _add_long_row_contributions(
    short_row_dots: DataFrame, long_cells: DataFrame, threshold: float
) -> DataFrame:
    """Complete the dot products of pairs that can still reach ``threshold`` and prune the rest."""
    long_bound = expr("sqrt(long_a * long_b)")
    # Clamp negative partial sums to 0: the pairs generated below need theirs even if it puts them under the threshold.
    partial_cosine = expr("greatest(dot, 0) / sqrt(squares_a * squares_b)")
    candidates = snapshot(
        short_row_dots.filter(partial_cosine + long_bound >= threshold)
    ).rows

    # Pairs that could reach the threshold on long rows alone: both columns have much of their norm there.
    long_row_pairs = _join_column_pairs(
        long_cells.filter(sqrt("long") >= threshold)
    ).filter(long_bound >= threshold)

    # For the remaining candidates, look up column b only in the long rows that contain column a.
    remaining = candidates.filter((long_bound > 0) & (long_bound < threshold)).select(
        *_PAIR
    )
    with_a = balanced_join(
        remaining,
        _alias_pair_side(long_cells, "a").select("i", "col_a", "v_a"),
        ["col_a"],
    )
    with_both = lookup(
        with_a,
        _alias_pair_side(long_cells, "b").select("i", "col_b", "v_b"),
        ["i", "col_b"],
    )

    partial_dots = candidates.union(
        _dot_products(long_row_pairs.unionByName(with_both))
    )
    return partial_dots.groupBy(*_PAIR).agg(
        F.sum("dot").alias("dot"), F.sum("n_shared").alias("n_shared")
    )


def similar_columns(cells: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pairs ``col_a < col_b`` with ``cosine >= threshold`` and their shared row count ``n_shared``."""
    if not _SLACK < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    long_rows = cells.groupBy("i").count().filter(col("count") > LONG_ROW_CELLS)
    flagged = lookup(cells, long_rows, ["i"], "left", frequency="count").selectExpr(
        "i", "j", "v", "count IS NOT NULL AS in_long_row"
    )
    column_stats = flagged.groupBy("j").agg(
        expr("sum(v * v) AS squares"),
        expr("try_divide(sum(if(in_long_row, v * v, 0)), sum(v * v)) AS long"),
        count("*").alias("n"),
    )
    enriched = snapshot(
        lookup(flagged, column_stats, ["j"], frequency="n"),
        n_long=count_if("in_long_row"),
    )
    pairs = _dot_products(_join_column_pairs(enriched.rows.filter("NOT in_long_row")))
    if enriched.measures["n_long"]:
        pairs = _add_long_row_contributions(
            pairs, enriched.rows.filter("in_long_row"), threshold - _SLACK
        )
    is_similar = (col("dot") > 0) & (
        expr("dot * dot") >= threshold**2 * expr("squares_a * squares_b")
    )
    return pairs.filter(is_similar).selectExpr(
        "col_a", "col_b", "dot / sqrt(squares_a * squares_b) AS cosine", "n_shared"
    )
