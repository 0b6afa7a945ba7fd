"""Helpers for incrementally loading daily data into a stored table."""

from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, to_date

# Maps each ISO date, in ascending order, to its row count and a checksum of its row ids.
type Deliveries = Mapping[str, list[int]]


class DailyBatch(NamedTuple):
    name: str
    rows: DataFrame
    items: Deliveries


def is_on_dates(df: DataFrame, column: str, dates: list[str]) -> Column:
    """Test whether a date or timestamp column falls on one of the sorted ISO dates, with range bounds for pushdown."""
    data_type = df.schema[column].dataType
    day_after = date.fromisoformat(dates[-1]) + timedelta(days=1)
    start = lit(dates[0]).cast(data_type)
    end = lit(day_after.isoformat()).cast(data_type)
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        (col(column) >= start)
        & (col(column) < end)
        & expr(f"date({column}) IN ({date_literals})")
    )


def find_pending_dates(
    applied: Deliveries, df: DataFrame, column: str, key: str
) -> Deliveries:
    """Return the dates in ``column`` that are not yet in ``applied``, with their row counts and checksums.

    Each date is processed only once. If an applied date's rows, identified by ``key``, have changed, new rows cannot
    be distinguished from old ones, so this raises ``ValueError`` to avoid data loss. An applied date may be absent.
    """
    digests_df = (
        df.filter(isnotnull(column))
        .groupBy(to_date(column))
        .agg(count("*"), F.sum(F.hash(key)))
    )
    digests_by_date = {
        day.isoformat(): list(digest) for day, *digest in sorted(digests_df.collect())
    }
    for day, digest in digests_by_date.items():
        if applied.get(day, digest) != digest:
            raise ValueError(
                f"the rows of {day} have changed since that date was applied: {applied[day][0]} then, {digest[0]} now"
            )
    return {
        day: digest for day, digest in digests_by_date.items() if day not in applied
    }


def iter_daily_batches(
    df: DataFrame, column: str, pending: Deliveries, n_batches: int
) -> Iterator[DailyBatch]:
    """Yield the rows of the ``pending`` dates, oldest first, in up to ``n_batches`` batches. Dates are never split."""
    if n_batches < 1:
        raise ValueError(f"the number of batches must be positive, not {n_batches}")
    for index in range(n_batches):
        if dates := list(pending)[
            len(pending) * index // n_batches : len(pending) * (index + 1) // n_batches
        ]:
            batch_df = df.filter(is_on_dates(df, column, dates))
            yield DailyBatch(
                f"{dates[0]}_{dates[-1]}",
                batch_df,
                {day: pending[day] for day in dates},
            )
