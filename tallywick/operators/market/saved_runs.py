"""Build candles for multiple saved parameter sets in a single pass over the trades."""

import functools
import itertools
import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, struct, when

from tallywick.functions.clock import MINUTE_MS
from tallywick.operators.market.candles import (
    PRICES,
    finalize_candles,
    merge_candles,
    partial_candles,
)
from tallywick.operators.market.settings import CandleSettings
from tallywick.operators.market.trades import (
    bucket_start,
    bucket_trades,
    matches_settings,
    is_valid_trade,
)
from tallywick.sources.scratch import snapshot

logger = logging.getLogger(__name__)

# Each setting becomes an expression. More in one projection would exceed the JVM's compilation size limit.
SETTINGS_PER_PASS = 4

type Numbered = tuple[int, CandleSettings]


def _log_rejected_setting(setting_id: int, reason: str) -> None:
    logger.warning("candle setting %s refused: %s", setting_id, reason)


def _iter_valid_settings(
    saved_settings: DataFrame, on_invalid: Callable[[int, str], None]
) -> Iterator[Numbered]:
    for row in saved_settings.toLocalIterator():
        overrides = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        setting_id = overrides.pop("setting_id")
        settings = CandleSettings(**overrides)
        try:
            settings.validate(saved_settings.sparkSession)
        except ValueError as error:
            on_invalid(setting_id, str(error))
        else:
            yield setting_id, settings


def _bucket_start_for_settings(settings: CandleSettings) -> Column:
    """Return the bucket start for a one-minute candle, or null if the settings exclude it."""
    return when(
        matches_settings("start", settings),
        bucket_start("start", settings.width_ms, settings.time_from),
    )


def _assign_to_settings(minutes: DataFrame, group: Sequence[Numbered]) -> DataFrame:
    """Explode each one-minute candle into one row per matching setting, with that setting's bucket start."""
    starts = array(
        *(
            struct(lit(setting_id), _bucket_start_for_settings(settings))
            for setting_id, settings in group
        )
    )
    typed_starts = starts.cast(
        "array<struct<setting_id: bigint, start: timestamp_ntz>>"
    )
    return minutes.select(inline(typed_starts), *minutes.drop("start").columns).filter(
        isnotnull("start")
    )


def candles_by_settings(
    trades: DataFrame,
    saved_settings: DataFrame,
    on_invalid: Callable[[int, str], None] = _log_rejected_setting,
) -> DataFrame:
    """Build candles for each row of ``saved_settings``, keyed by ``setting_id``.

    ``saved_settings`` has ``setting_id`` and the fields of :class:`CandleSettings`, where null selects the default.
    Its rows are job parameters, so they are read on the driver. Invalid rows are reported to ``on_invalid`` with the
    reason and skipped. All settings have minute resolution, so they share the same one-minute candles.
    """
    groups = list(
        itertools.batched(
            _iter_valid_settings(saved_settings, on_invalid), SETTINGS_PER_PASS
        )
    ) or [()]
    minutes = partial_candles(
        bucket_trades(trades.filter(is_valid_trade()), MINUTE_MS, time_from="0000")
    )
    if len(groups) > 1:
        minutes = snapshot(minutes).rows
    assigned = functools.reduce(
        lambda acc, df: acc.union(df), (_assign_to_settings(minutes, g) for g in groups)
    )
    merged = merge_candles(assigned, by=["setting_id"])
    return finalize_candles(merged).select("setting_id", "symbol", "start", *PRICES)
