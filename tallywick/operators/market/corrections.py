"""Trade amendments and cancellations, and the resulting candle restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from tallywick.functions.numbers import is_finite
from tallywick.operators.joins import lookup
from tallywick.operators.market.candles import (
    PRICES,
    finalize_candles,
    merge_candles,
    partial_candles,
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each corrected trade: ``(deal_id, kind, new_price)``.

    Only ``cancel``, and ``amend`` with a finite price, are valid. ``kind`` is null for a trade with neither.
    """
    kind = col("kind")
    is_valid = (kind == "cancel") | ((kind == "amend") & is_finite("new_price"))
    latest = F.max(
        when(is_valid, struct("issued_at", "correction_id", "kind", "new_price"))
    )
    latest_by_trade = corrections.groupBy("deal_id").agg(latest.alias("latest"))
    return latest_by_trade.select("deal_id", "latest.kind", "latest.new_price")


def isolate_corrected_trades(bucketed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build partial candles with a separate row per corrected trade, adding ``corrected_id, kind, new_price``.

    All other trades of a candle are aggregated into one row. The candles both before and after the corrections
    can be derived from this small result, so the trades are read only once.
    """
    latest = get_latest_corrections(corrections).withColumn(
        "corrected_id", col("deal_id")
    )
    with_corrections = lookup(bucketed, latest, ["deal_id"], "left")
    return partial_candles(with_corrections, by=["corrected_id", "kind", "new_price"])


def restate_candles(partials: DataFrame) -> DataFrame:
    """Recompute the candles that contain a corrected trade, from the output of :func:`isolate_corrected_trades`.

    ``status`` is ``removed`` (no trades remain and the prices are null), ``changed`` or ``same``.
    """
    original = finalize_candles(
        merge_candles(partials, count("corrected_id").alias("n_corrected"))
    )
    affected = original.filter("n_corrected > 0").select(
        "symbol", "start", struct(*PRICES).alias("before")
    )
    amended = partials.filter("kind IS DISTINCT FROM 'cancel'").withColumns(
        {
            "first": col("first").withField(
                "price", coalesce("new_price", "first.price")
            ),
            "high": coalesce("new_price", "high"),
            "low": coalesce("new_price", "low"),
            "last": col("last").withField("price", coalesce("new_price", "last.price")),
        }
    )
    joined = affected.join(
        finalize_candles(merge_candles(amended)), ["symbol", "start"], "left"
    )
    status = when(isnull("open"), "removed").when(
        struct(*PRICES) == col("before"), "same"
    )
    return joined.select(
        "symbol", "start", *PRICES, status.otherwise("changed").alias("status")
    )
