"""Models that forecast a symbol's next candle. Features use only preceding candles to avoid look-ahead bias."""

from collections.abc import Callable

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, isnotnull, lag, lit

from tallywick.functions.arrays import dot
from tallywick.operators.market.indicators import symbol_history_window
from tallywick.operators.market.trades import in_date_range
from tallywick.sources.scratch import snapshot

# The ridge penalty has the weight of this many training candles, so it matters only when data is scarce.
_PRIOR_CANDLES = 10


def _fit_and_score(
    examples: DataFrame, split_date: str, estimator_cls: Callable[..., Predictor]
) -> DataFrame:
    """Fit a linear model of ``label`` on ``features`` before ``split_date``; return the other rows with a ``score``."""
    is_training = in_date_range("start", None, split_date)
    materialized = snapshot(examples, n_training=count_if(is_training))
    score = lit(0.0)
    if n_training := materialized.measures["n_training"]:
        training = materialized.rows.filter(is_training).select(
            array_to_vector("features").alias("features"), "label"
        )
        model = estimator_cls(regParam=_PRIOR_CANDLES / n_training).fit(training)
        score = (
            dot("features", lit(model.coefficients.toArray().tolist()))
            + model.intercept
        )
    return materialized.rows.filter(~is_training).withColumn("score", score)


def forecast_ranges(candles: DataFrame, split_date: str) -> DataFrame:
    """Forecast ``actual = ln(high - low)`` for the candles on or after ``split_date`` (``yyyyMMdd``).

    One regression for all symbols is trained on the earlier candles. It predicts a candle's deviation from its
    symbol's baseline range, given the recent ranges and the hour of the day. Flat candles are excluded, as is
    each symbol's first candle.
    """

    def trailing_mean(n_candles: int) -> Column:
        return avg("actual").over(symbol_history_window().rowsBetween(-n_candles, -1))

    ranges = candles.filter("high > low").selectExpr(
        "symbol", "start", "ln(high - low) AS actual"
    )
    baseline = trailing_mean(80)
    hour = F.hour("start")
    features = array(
        *(trailing_mean(n_candles) - baseline for n_candles in (1, 3, 8)),
        hour,
        hour * hour,
    )
    examples = ranges.withColumns(
        {"usual": baseline, "features": features, "label": col("actual") - baseline}
    )
    scored = _fit_and_score(
        examples.filter(isnotnull("usual")), split_date, LinearRegression
    )
    return scored.selectExpr("symbol", "start", "actual", "usual + score AS forecast")


def forecast_directions(candles: DataFrame, split_date: str) -> DataFrame:
    """Forecast the probability of a rise, ``p_up``, for the candles on or after ``split_date`` (``yyyyMMdd``).

    One logistic regression for all symbols is trained on the earlier candles, using the directions of the two
    previous candles and the position of the previous close within its range. ``went_up`` holds the actual
    outcome. Candles that close at their open are excluded.
    """

    def lag_expr(expr: str, offset: int) -> Column:
        return lag(F.expr(expr), offset, 0.0).over(symbol_history_window())

    direction = "signum(close - open)"
    closing_strength = "(close - low) / (high - low) - 0.5"
    features = array(
        lag_expr(direction, 1),
        F.abs(lag_expr(direction, 1)),
        lag_expr(direction, 2),
        lag_expr(closing_strength, 1),
    )
    labelled = candles.filter("close != open").withColumn(
        "went_up", F.expr("close > open")
    )
    examples = labelled.select(
        "symbol",
        "start",
        "went_up",
        features.alias("features"),
        F.expr("double(went_up) AS label"),
    )
    # Clip the score: single-class training data makes it infinite, which would give a probability of exactly 0 or 1.
    p_up = F.expr("1 / (1 + exp(-least(greatest(score, -10), 10))) AS p_up")
    return _fit_and_score(examples, split_date, LogisticRegression).select(
        "symbol", "start", "went_up", p_up
    )
