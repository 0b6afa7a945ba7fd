"""Exact summation of doubles with a single final rounding, like ``math.fsum``.

The result is independent of the order and grouping of the terms, and is 0 if and only if they cancel. Every finite
double is an integer multiple of a power of two, so terms can be split into integer digits that sum without rounding.
A :class:`TermSpan` determines how many digits are needed. All three strategies give bit-identical results:

- Terms whose sum fits exactly in a double, such as counts or multiples of 1/8, use the native sum.
- Typical measurements need a few digits, each summed as a column of a single aggregation.
- Terms with a very wide dynamic range, and running totals across batches, are exploded into at most three rows each,
  one per base-2**32 digit, indexed by ``place``. This supports up to 2**31 terms per sum.

A sum used in further arithmetic can also be left unrounded as *parts*: a few rows whose doubles add up to it exactly.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    map_from_entries,
    map_keys,
    rint,
    sequence,
    shiftright,
    signum,
    struct,
    when,
)

from tallywick.functions.columns import as_column, evaluate_once
from tallywick.functions.numbers import is_finite
from tallywick.sources.scratch import Snapshot, snapshot

DIGIT_FIELDS = "place int, digit bigint"
MAX_DIGIT_COLUMNS = 8
# An unrounded sum has at most two parts for each of the 66 base-2**32 digit positions that cover the range of doubles.
MAX_PARTS = 132

# A double has 53 bits of precision, is a multiple of 2**-1074 and is less than 2**1024.
_PRECISION, _LOWEST, _HIGHEST = 53, -1074, 1024
_ROUNDING_STATE = ("_total", "_error", "_rest")


@dataclass(frozen=True)
class TermSpan:
    """Bounds on a sum: at most ``count`` terms, each a multiple of 2**grain with magnitude from 2**low to 2**high."""

    count: int
    grain: int
    low: int
    high: int

    @staticmethod
    def measure(value: Column | str = "v") -> Column:
        """Build the aggregate expression consumed by :meth:`from_measure`. Nulls and zeros are ignored."""
        magnitude = when(as_column(value) != 0, F.abs(value))
        # Keep the unit safely below the least significant bit, regardless of rounding in the logarithm.
        unit = F.pow(
            2.0, greatest(floor(log2(magnitude)) - _PRECISION - 1, lit(_LOWEST))
        )
        significand = (magnitude / unit).cast("bigint")
        lowest_set_bit = when(
            is_finite(magnitude), significand.bitwiseAND(-significand) * unit
        )
        return struct(
            F.count(magnitude),
            F.min(lowest_set_bit),
            F.min(magnitude),
            F.max(magnitude),
        )

    @classmethod
    def from_measure(cls, stats: Row) -> "TermSpan":
        """Build a span from the result of :meth:`measure`.

        Non-finite values get an exponent so large that no factor can scale them back into range.
        """
        count = stats[0]
        magnitudes = (x or 1.0 for x in stats[1:])
        grain, low, high = (
            math.frexp(x)[1] if math.isfinite(x) else 3 * _HIGHEST for x in magnitudes
        )
        return cls(count, grain - 1, low - 1, high)

    @classmethod
    def of(cls, *tables: DataFrame) -> list["TermSpan"]:
        """Compute the span of column ``v`` for each table in a single job."""
        stats_dfs = (
            table.select(lit(index), cls.measure())
            for index, table in enumerate(tables)
        )
        return [
            cls.from_measure(stats)
            for _, stats in sorted(reduce(DataFrame.union, stats_dfs).collect())
        ]

    def times(self, other: "TermSpan") -> "TermSpan":
        """Return the span of a matrix product's cells. Each cell uses each value of either operand at most once."""
        low = self.low + other.low
        grain = max(self.grain + other.grain, low - _PRECISION + 1)
        return TermSpan(
            min(self.count, other.count), grain, low, self.high + other.high
        )

    def times_unrounded(self, other: "TermSpan", n_pairs: float) -> "TermSpan":
        """Like :meth:`times`, for operands in parts. Each of ``n_pairs`` joined pairs yields a term and its error."""
        count = min(MAX_PARTS * min(self.count, other.count), math.ceil(n_pairs))
        grain = self.grain + other.grain
        return TermSpan(2 * count, grain, grain, self.high + other.high)

    def rounds_times(self, other: "TermSpan") -> bool:
        """Return whether multiplying values from the two spans may exceed double precision."""
        return self.high - self.grain + other.high - other.grain > _PRECISION

    @property
    def rounds(self) -> bool:
        """Whether native floating-point summation may lose precision for some ordering of the terms."""
        return self.grain < _LOWEST or self.high + self.count.bit_length() > min(
            self.grain + _PRECISION, _HIGHEST
        )


def snapshot_with_span(rows: DataFrame, value: str = "v") -> tuple[Snapshot, TermSpan]:
    """Materialize a table and compute the span of its ``value`` column in the same pass."""
    materialized = snapshot(rows, span=TermSpan.measure(value))
    return materialized, TermSpan.from_measure(materialized.measures["span"])


def product_error(x: Column, y: Column) -> Column:
    """Return the rounding error of ``x * y`` using high/low splitting (Dekker, 1971), or null if a step overflows."""

    def split_high_low(value: Column) -> tuple[Column, Column]:
        scaled = value * (2.0**27 + 1)
        high = scaled - (scaled - value)
        return high, value - high

    error = sum(
        (a * b for a, b in itertools.product(split_high_low(x), split_high_low(y))),
        -(x * y),
    )
    return when(is_finite(error), error)


def _accumulate_part(
    total: Column, error: Column, remainder: Column, part: Column
) -> dict[str, Column]:
    """Add the next non-overlapping part, in descending order of magnitude, to the rounding state.

    After the first inexact addition, further parts accumulate only in ``remainder``.
    """
    is_exact, new_total = error == 0, total + part
    state = (
        when(is_exact, new_total).otherwise(total),
        when(is_exact, part - (new_total - total)).otherwise(error),
        when(is_exact, remainder).otherwise(remainder + part),
    )
    return dict(zip(_ROUNDING_STATE, state, strict=True))


def _round_to_nearest(total: Column, error: Column, remainder: Column) -> Column:
    """Round to the nearest double. ``remainder`` matters only if the first rounding was a tie (Shewchuk, 1997)."""
    candidate = total + 2 * error
    return when(
        (signum(error) * signum(remainder) == 1) & (candidate - total == 2 * error),
        candidate,
    ).otherwise(total)


def _split_carry(value: Column, bits: int) -> tuple[Column, Column]:
    """Split a digit sum into a digit and a carry, both with the sign of the sum."""
    digit = value % 2**bits
    return digit, shiftright(value - digit, bits)


def _place_value(place: Column) -> Column:
    return F.pow(2.0, 32 * place + _LOWEST)


def to_digits(cells: DataFrame) -> DataFrame:
    """Explode each finite ``v`` into one row per non-zero digit."""
    # Add 0.5 so that rounding in the logarithm cannot skip the most significant digit.
    with_top_place = cells.filter("v != 0").withColumn(
        "_top", expr("int(floor((log2(abs(v)) + 1074.5D) / 32))")
    )
    exploded = with_top_place.withColumn(
        "place", expr("explode(array(_top, _top - 1, _top - 2))")
    )
    place = col("place")
    digit = when(
        place >= 0,
        (col("v") % _place_value(place + 1) / _place_value(place)).cast("bigint"),
    )
    return exploded.withColumn("digit", digit).filter("digit != 0").drop("v", "_top")


def add_digits(digits: DataFrame) -> DataFrame:
    """Sum ``digit`` grouped by all other columns, dropping zero sums."""
    return (
        digits.groupBy(*digits.drop("digit").columns)
        .agg(F.sum("digit").alias("digit"))
        .filter("digit != 0")
    )


def _digits_to_double(digits: Column) -> Column:
    """Convert a map of place to digit sum to the nearest double: propagate carries, then sum from high to low."""

    def propagate_carry(state: Column, place: Column) -> Column:
        digit, carry = _split_carry(
            state["carry"] + coalesce(digits[place], lit(0)), 32
        )
        parts = when(digit == 0, state["parts"]).otherwise(
            array_prepend(state["parts"], digit * _place_value(place))
        )
        return struct(carry.alias("carry"), parts.alias("parts"))

    def to_struct(state: dict[str, Column]) -> Column:
        return struct(*(value.alias(name) for name, value in state.items()))

    places = sequence(array_min(map_keys(digits)), array_max(map_keys(digits)) + 1)
    return aggregate(
        aggregate(
            places,
            expr("struct(0L AS carry, cast(array() AS array<double>) AS parts)"),
            propagate_carry,
        )["parts"],
        to_struct(dict.fromkeys(_ROUNDING_STATE, lit(0.0))),
        lambda state, part: to_struct(
            _accumulate_part(*(state[name] for name in _ROUNDING_STATE), part)
        ),
        lambda state: _round_to_nearest(*(state[name] for name in _ROUNDING_STATE)),
    )


def collect_digits(sums: DataFrame) -> DataFrame:
    """Collect :func:`add_digits` output into one row per non-zero cell, with its rounded ``v`` and ``digits`` map."""
    keys = sums.drop("place", "digit").columns
    cells = sums.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("place", "digit"))).alias("digits")
    )
    return cells.select(
        *keys, evaluate_once(v=_digits_to_double(col("digits"))), "digits"
    ).filter("v != 0")


def from_digits(sums: DataFrame) -> DataFrame:
    """Round the output of :func:`add_digits` to one ``v`` per cell. Sums of exactly 0 are dropped."""
    return collect_digits(sums).drop("digits")


def sum_native(terms: DataFrame) -> DataFrame:
    """Sum ``v`` by all other columns with Spark's ``sum``, dropping zeros. Exact only if no intermediate sum rounds."""
    return (
        terms.groupBy(*terms.drop("v").columns)
        .agg(F.sum("v").alias("v"))
        .filter("v != 0")
    )


def _plan_digit_columns(span: TermSpan) -> tuple[int, int, int] | None:
    """Return the grain, bits per digit and digit count for a span, or None if it needs too many digit columns."""
    # Each digit must fit in a double, and each digit sum plus its carry must fit in a 64-bit integer.
    grain = max(span.grain, _LOWEST)
    bits = min(_PRECISION - 1, 62 - span.count.bit_length())
    n_digits = max(math.ceil((span.high - grain) / bits), 1)
    return (grain, bits, n_digits) if n_digits <= MAX_DIGIT_COLUMNS else None


def _sum_digit_columns(
    terms: DataFrame, grain: int, bits: int, n_digits: int, in_parts: bool = False
) -> DataFrame:
    """Sum multiples of 2**grain as ``n_digits`` columns of ``bits`` bits each, using codegen and a single shuffle."""
    keys = terms.drop("v").columns
    digit_cols = [f"_digit{place}" for place in range(n_digits + 1)]
    quotients = [
        *(rint(col("v") / 2.0 ** (grain + bits * place)) for place in range(n_digits)),
        lit(0.0),
    ]
    digits = (
        (current - higher * 2.0**bits).cast("bigint")
        for current, higher in itertools.pairwise(quotients)
    )
    sums = (
        terms.groupBy(*keys)
        .agg(*map(F.sum, digits), lit(0).cast("bigint"))
        .toDF(*keys, *digit_cols)
    )

    for current, higher in itertools.pairwise(digit_cols):
        digit, carry = _split_carry(col(current), bits)
        sums = sums.withColumns({current: digit, higher: col(higher) + carry})
    sums = sums.withColumns(dict.fromkeys(_ROUNDING_STATE, lit(0.0)))
    state = list(map(col, _ROUNDING_STATE))
    parts = [col(name) * 2.0 ** (bits * place) for place, name in enumerate(digit_cols)]
    for part in reversed(parts):
        sums = sums.withColumns(_accumulate_part(*state, part))
    if in_parts:
        compacted = when(col("_error") == 0, array("_total")).otherwise(array(*parts))
        return (
            sums.select(*keys, explode(compacted).alias("v"))
            .filter("v != 0")
            .withColumn("v", col("v") * 2.0**grain)
        )
    return sums.select(
        *keys, evaluate_once(v=_round_to_nearest(*state) * 2.0**grain)
    ).filter("v != 0")


def sum_exactly(terms: DataFrame, span: TermSpan | None = None) -> DataFrame:
    """Sum ``v`` grouped by all other columns, rounding once. Only sums of exactly 0 are dropped.

    Without a ``span``, all terms must be finite. With one, non-finite terms make their sums infinite or NaN.
    """
    if span is None:
        return from_digits(add_digits(to_digits(terms)))
    if not span.rounds:
        return sum_native(terms)
    if span.high >= _HIGHEST:
        finite = is_finite("v")
        return sum_native(
            sum_exactly(terms.filter(finite)).unionByName(terms.filter(~finite))
        )
    digit_plan = _plan_digit_columns(span)
    return _sum_digit_columns(terms, *digit_plan) if digit_plan else sum_exactly(terms)


def sum_in_parts(terms: DataFrame, span: TermSpan) -> DataFrame:
    """Like :func:`sum_exactly`, but unrounded: a sum not representable as a double takes up to ``MAX_PARTS`` rows."""
    if not span.rounds:
        return sum_native(terms)
    if span.high < _HIGHEST and (digit_plan := _plan_digit_columns(span)):
        return _sum_digit_columns(terms, *digit_plan, in_parts=True)
    finite, place, (digit, carry) = (
        is_finite("v"),
        col("place"),
        _split_carry(col("digit"), 32),
    )
    digit_and_carry = array(
        digit * _place_value(place), carry * _place_value(place) * 2.0**32
    )
    sums = add_digits(to_digits(terms.filter(finite)))
    parts = (
        sums.withColumn("v", explode(digit_and_carry))
        .drop("place", "digit")
        .filter("v != 0")
    )
    return (
        parts
        if span.high < _HIGHEST
        else parts.unionByName(sum_native(terms.filter(~finite)))
    )
