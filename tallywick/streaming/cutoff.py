"""Append-only candles, published once after a fixed grace period and never updated."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.clock import MINUTE_MS, to_millis
from tallywick.operators.market.candles import (
    CANDLE_SCHEMA,
    finalize_candles,
    partial_candles,
)
from tallywick.operators.market.trades import bucket_start, in_session, is_valid_trade
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import write_measured
from tallywick.sources.stored_table import pin_settings
from tallywick.sources.tables import read_parquet
from tallywick.streaming.runner import start

_LATE_SCHEMA = "deal_id bigint, symbol string, ts timestamp_ntz, price double, reported_at timestamp_ntz"
_STATE_SCHEMA = f"{_LATE_SCHEMA}, start timestamp_ntz, is_late boolean, is_new boolean, cutoff bigint"
_STATE_ORDER = ["is_late", "start"]
_DEAL_COLUMNS = ["deal_id", "symbol", "ts", "price", "reported_at"]


class _BatchProgress(NamedTuple):
    """The ID of a completed batch and the maximum ``reported_at`` (in milliseconds) seen so far."""

    number: int = -1
    clock: int = 0


def _deduplicate_and_sort(deals: DataFrame) -> DataFrame:
    """Deduplicate and order deals with a single sort. A deal is new only if all its duplicates are new."""
    dedup_window = Window.partitionBy(*_STATE_ORDER, *_DEAL_COLUMNS).orderBy("is_new")
    # Adding zero normalizes a price of -0.0 to 0.0.
    ranked_df = deals.withColumn("price", col("price") + 0.0).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return ranked_df.filter("copy = 1").drop("copy").sortWithinPartitions(*_STATE_ORDER)


class CutoffPublisher:
    """Appends candles to ``<path>/candles`` and late-arriving deals to ``<path>/late``.

    The input must arrive in ``reported_at`` order, as that column drives the job's clock. A deal is late if it was
    reported ``grace_ms`` or more after its candle's end, or arrives after that candle was published.

    A watermark would silently drop late deals, depend on batch boundaries and never emit the final candles.
    Instead, each batch persists the deals it processed, and the next batch carries over those still pending.
    The state is about one batch in size and alternates between two directories, so a replay finds its input intact.
    Open and late deals are sorted to the end of each state file, so only publishing has to read the bulk of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int = 5 * MINUTE_MS,
        grace_ms: int = 10 * MINUTE_MS,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._width_ms = width_ms
        self._grace_ms = grace_ms
        self._cutoff = to_millis("start") + (width_ms + grace_ms)

    def start(self, trades: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume publishing from a stream of trades."""
        self._pin_settings()
        # Rows that belong to no candle are kept with a null start, because they still advance the clock.
        bucket = when(
            is_valid_trade() & in_session(), bucket_start("ts", self._width_ms)
        )
        return start(
            trades.select(*_DEAL_COLUMNS, bucket.alias("start")),
            self._root.path,
            self._handle,
            interval,
        )

    def finish(self) -> None:
        """Publish the candles that are still open. Call this after the stream's last batch has succeeded."""
        self._pin_settings()
        latest_progress = max(self._progress(0), self._progress(1))
        (self._root / "ended").write_text("")
        self._publish(self._unsettled(latest_progress).filter("NOT is_late"), "final")

    def candles(self) -> DataFrame:
        """Return all candles published so far."""
        return self._read(self._root / "candles", f"{CANDLE_SCHEMA}, n_trades bigint")

    def late_deals(self) -> DataFrame:
        """Return the deduplicated deals that missed their candle's cutoff."""
        return self._read(self._root / "late", _LATE_SCHEMA)

    def _pin_settings(self) -> None:
        pin_settings(
            self._spark,
            self._root.path,
            job="cutoff",
            width_ms=self._width_ms,
            grace_ms=self._grace_ms,
        )

    def _handle(self, batch: DataFrame, number: int) -> None:
        if (self._root / "ended").exists():
            raise RuntimeError(
                "the last candles are published, so the feed cannot go on"
            )
        previous_progress = self._progress(number - 1)
        is_late = (
            greatest(to_millis("reported_at"), lit(previous_progress.clock))
            >= self._cutoff
        )
        incoming_df = batch.withColumns({"is_late": is_late, "is_new": lit(True)})
        combined_df = (
            self._unsettled(previous_progress)
            .withColumn("is_new", lit(False))
            .unionByName(incoming_df)
        )
        deals_df = _deduplicate_and_sort(combined_df).withColumn(
            "cutoff", coalesce(self._cutoff, lit(0))
        )

        state_dir = self._state(number)
        max_reported_ms = write_measured(
            deals_df,
            state_dir.path,
            "overwrite",
            latest=to_millis(F.max("reported_at")),
        )["latest"]
        current_progress = _BatchProgress(
            number, max(previous_progress.clock, max_reported_ms or 0)
        )
        state_df = self._deals(current_progress)
        self._publish(
            state_df.filter(~col("is_late") & (self._cutoff <= current_progress.clock)),
            str(number),
        )
        late_df = state_df.filter("is_late AND is_new").select(*_DEAL_COLUMNS)
        late_df.write.parquet(
            f"{self._root.path}/late/batch={number}", mode="overwrite"
        )
        (state_dir / "_progress.json").write_text(
            json.dumps(current_progress._asdict())
        )

    def _publish(self, deals: DataFrame, batch: str) -> None:
        candles_df = finalize_candles(
            partial_candles(deals, count("*").alias("n_trades"))
        )
        candles_df.write.parquet(
            f"{self._root.path}/candles/batch={batch}", mode="overwrite"
        )

    def _unsettled(self, progress: _BatchProgress) -> DataFrame:
        """Return deals in open candles, plus those at the latest ``reported_at``, which the next batch may duplicate."""
        may_have_duplicates = to_millis("reported_at") == progress.clock
        # Parquet page skipping works on the bigint cutoff but not on timestamp_ntz. State without cutoffs is read in full.
        candidates_df = (
            self._deals(progress)
            .filter(f"is_late OR cutoff > {progress.clock} OR cutoff IS NULL")
            .drop("cutoff")
        )
        return candidates_df.filter(
            (self._cutoff > progress.clock) | may_have_duplicates
        )

    def _deals(self, progress: _BatchProgress) -> DataFrame:
        paths = [self._state(progress.number).path] if progress.number >= 0 else []
        return read_parquet(self._spark, _STATE_SCHEMA, *paths)

    def _state(self, number: int) -> Location:
        return self._root / f"state/{number % 2}"

    def _progress(self, number: int) -> _BatchProgress:
        progress_file = self._state(number) / "_progress.json"
        return (
            _BatchProgress(**json.loads(progress_file.read_text()))
            if progress_file.exists()
            else _BatchProgress()
        )

    def _read(self, folder: Location, schema: str) -> DataFrame:
        paths = [folder.path] if folder.exists() else []
        return read_parquet(self._spark, schema, *paths).drop("batch")
