"""Test sketches against exact counts and evaluate trained models on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest

from tallywick.operators.market.candles import CANDLE_SCHEMA
from tallywick.operators.market.forecasts import forecast_directions, forecast_ranges
from tallywick.operators.market.shapes import cluster_shapes
from tallywick.operators.matrix.factorization import LowRankModel, factor_non_negative
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.operators.text.classifier import SubjectModel
from tallywick.operators.text.sketches import find_frequent_words
from tallywick.operators.text.topics import extract_topics
from tallywick.plans import market, market_sql, matrices, text, text_sql
from tallywick.sources.tables import SCHEMAS
from tests.comparison import run_sql
from tests.helpers import at, make_cells_df, frame, collect_sorted_rows


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def query_hourly_candles(data_dir, condition):
    return run_sql(
        f"FROM ({market_sql.HOURLY_CANDLES}) WHERE {condition} ORDER BY 1, 2", data_dir
    ).to_pandas()


@pytest.fixture(params=["small_tables", "awkward_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_estimates_are_within_five_percent(spark, any_tables):
    words_sql = f"SELECT added_at::DATE AS day, word FROM ({text_sql.LINE_TOKENS}) JOIN text_files USING (file_id)"
    words = run_sql(words_sql, any_tables).to_pandas()
    estimates = collect_sorted_rows(text.approx_vocabulary_size(spark, any_tables))
    assert [row[:2] for row in estimates] == sorted(Counter(words.day).items())
    for day, _, daily_distinct, cumulative_distinct in estimates:
        assert daily_distinct == pytest.approx(
            words[words.day == day].word.nunique(), rel=0.05
        )
        assert cumulative_distinct == pytest.approx(
            words[words.day <= day].word.nunique(), rel=0.05
        )


def test_frequent_words_meet_error_bounds_with_limited_counters(spark, short_batches):
    rng = random.Random(0)
    lines = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(10)] for _ in range(1_000)
    ]
    counts = Counter(word for line in lines for word in line)
    rows = [(" ".join(line),) for line in lines] + [(None,), ("",)]
    result = find_frequent_words(
        frame(spark, "line string", rows), support=0.02, error=0.01
    ).collect()
    assert {word for word, n in counts.items() if n >= 200} <= {
        row.word for row in result
    }
    for word, estimate, n_tokens in result:
        assert (
            n_tokens == 10_000
            and counts[word] >= 100
            and 0 <= counts[word] - estimate <= 100
        )


def test_quantiles_are_traded_prices_within_rank_error(spark, any_tables):
    trades = run_sql(market_sql.SESSION_TRADES, any_tables).to_pandas()
    daily_prices = {
        key: group.to_numpy()
        for key, group in trades.groupby(["symbol", trades.ts.dt.date]).price
    }
    for symbol, day, n_trades, *quantiles in market.approx_price_quantiles(
        spark, any_tables
    ).collect():
        prices = daily_prices.pop((symbol, day))
        assert n_trades == len(prices)
        for probability, price in zip([0.05, 0.5, 0.95], quantiles, strict=True):
            assert price in prices
            assert (
                np.mean(prices < price) - 0.01
                <= probability
                <= np.mean(prices <= price) + 0.01
            )
    assert not daily_prices


def test_range_forecast_beats_previous_range_baseline(spark, small_tables):
    candles = query_hourly_candles(small_tables, "high > low").eval(
        "actual = log(high - low)"
    )
    candles["previous"] = candles.groupby("symbol").actual.shift()
    holdout = candles.dropna().query("start >= '2019-11-05'")
    result = (
        market.candle_range_forecast(spark, small_tables)
        .orderBy("symbol", "start")
        .toPandas()
    )
    np.testing.assert_allclose(result.actual, holdout.actual, atol=1e-12)
    assert root_mean_square(result.forecast - result.actual) <= 0.9 * root_mean_square(
        holdout.previous - holdout.actual
    )


def test_direction_model_is_no_worse_than_markov_baseline(spark, small_tables):
    candles = query_hourly_candles(small_tables, "close != open").eval(
        "up = close > open"
    )
    candles["previous"] = (candles.up * 1).groupby(candles.symbol).shift(fill_value=-1)
    groups = candles.query("start < '2019-11-05'").groupby("previous").up
    holdout = candles.query("start >= '2019-11-05'")
    baseline = holdout.previous.map((groups.sum() + 1) / (groups.count() + 2))
    result = (
        market.candle_direction_model(spark, small_tables)
        .orderBy("symbol", "start")
        .toPandas()
    )
    assert list(result.went_up) == list(holdout.up) and result.p_up.nunique() > 1
    assert (
        log_loss(result.went_up, result.p_up) <= log_loss(holdout.up, baseline) + 0.003
    )


@pytest.mark.parametrize(
    ("model", "column"), [(forecast_ranges, "forecast"), (forecast_directions, "p_up")]
)
def test_forecasts_have_no_target_leakage(spark, model, column):
    rng = random.Random(0)
    starts = [
        at(f"{hour}:00", f"2019-11-0{day}")
        for day in range(1, 5)
        for hour in range(10, 18)
    ]
    history = [
        ("AAA", start, 5.0, rng.uniform(7, 9), rng.uniform(1, 3), rng.uniform(3, 7))
        for start in starts
    ]

    def forecast(*prices):
        candles = frame(
            spark,
            CANDLE_SCHEMA,
            [*history, ("AAA", at("10:00", "2019-11-05"), *prices)],
        )
        return model(candles, "20191105").first()[column]

    assert forecast(5.0, 90.0, 5.0, 90.0) == pytest.approx(forecast(5.0, 5.0, 4.0, 4.0))


@pytest.mark.parametrize("n_training", [0, 1, 3])
def test_forecasts_handle_small_single_class_training_sets(spark, n_training):
    rising_rows = [
        ("A", at("10:00", f"2019-11-0{day}"), 1.0, 2.0, 1.0, 2.0) for day in range(1, 6)
    ]
    candles = frame(spark, CANDLE_SCHEMA, rising_rows)
    split_date = f"2019110{n_training + 1}"
    assert all(
        0 < row.p_up < 1 for row in forecast_directions(candles, split_date).collect()
    )
    assert all(
        abs(row.forecast) < 1e-9
        for row in forecast_ranges(candles, split_date).collect()
    )


def test_shape_clusters_converge_with_low_inertia(spark, small_tables):
    result = market.candle_shape_clusters(spark, small_tables).toPandas()
    points = result[["open_pos", "close_pos"]]
    centroids = points.groupby(result.cluster).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert distances[result.index, result.cluster].sum() <= 0.15 * points.var(
        ddof=0
    ).sum() * len(points)
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.95


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    prices = [
        (1.0, 2.0, 1.0, 2.0),
        (3.0, 7.0, 3.0, 7.0),
        (2.0, 2.0, 1.0, 1.0),
        (1.0, 1.0, 1.0, 1.0),
    ]
    candles = frame(
        spark,
        CANDLE_SCHEMA,
        [
            (symbol, at("10:00"), *row)
            for symbol, row in zip("abcd", prices, strict=True)
        ],
    )
    assert collect_sorted_rows(cluster_shapes(candles).select("symbol", "cluster")) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_completion_beats_mean_baseline_on_held_out_cells(spark, small_tables):
    result = matrices.matrix_completion(spark, small_tables).toPandas()
    assert len(result) > 100 and ((result.i + result.j) % 10 == 0).all()
    assert root_mean_square(
        result.predicted - result.actual
    ) <= 0.6 * result.actual.std(ddof=0)


def test_completion_predicts_mean_for_unseen_rows_and_columns(spark):
    model = LowRankModel.fit(make_cells_df(spark, [[1, 2], [3, 6]]), tolerance=1)
    assert collect_sorted_rows(
        model.predict(frame(spark, "i bigint, j bigint", [(7, 2**40)]))
    ) == [(7, 2**40, 3.0)]


@pytest.fixture
def low_rank():
    rng = np.random.default_rng(0)
    return rng.random((40, 3)) ** 3 @ rng.random((3, 30)) ** 3 + 0.02 * rng.random(
        (40, 30)
    )


def assert_converged(losses, true_loss, tolerance):
    assert losses[-1] == pytest.approx(true_loss, abs=tolerance)
    assert (
        abs(losses[len(losses) // 2 - 1] - losses[-1])
        <= tolerance
        < losses[0] - losses[-1]
    )


def test_completion_converges_within_tolerance(spark, low_rank):
    model = LowRankModel.fit(make_cells_df(spark, low_rank), rank=3, tolerance=0.002)
    errors = (
        model.predict(make_cells_df(spark, low_rank)).toPandas().eval("predicted - v")
    )
    assert_converged(model.losses, np.mean(errors**2) / low_rank.var(), 0.002)


def test_non_negative_factorization_converges_within_tolerance(spark, low_rank):
    *factors, losses = factor_non_negative(
        make_cells_df(spark, low_rank), 3, tolerance=0.001
    )
    row_factors, column_factors = (
        np.array([x for _, x in collect_sorted_rows(factor_df)])
        for factor_df in factors
    )
    assert_converged(
        losses,
        np.sum((row_factors @ column_factors.T - low_rank) ** 2) / np.sum(low_rank**2),
        0.001,
    )


@pytest.mark.parametrize("factor", [LowRankModel.fit, factor_non_negative])
def test_factorization_raises_when_not_converged(spark, low_rank, factor):
    with pytest.raises(NotConvergedError):
        factor(make_cells_df(spark, low_rank), 3, max_sweeps=2)


def test_classifier_meets_accuracy_threshold_on_held_out_files(spark, small_tables):
    result = text.file_subject_classifier(spark, small_tables).toPandas()
    assert result.file_id.is_unique and result.predicted.notna().all()
    labelled = result.dropna()
    assert (labelled.file_id % 5 == 0).all() and np.mean(
        labelled.subject == labelled.predicted
    ) >= 0.75


def test_classifier_predicts_majority_class_for_files_without_known_words(spark):
    words = [
        (1, "court", 3),
        (2, "tune", 3),
        (3, "tune", 1),
        (4, "court", 1),
        (5, "unseen", 1),
    ]
    counts = frame(spark, "file_id bigint, word string, n bigint", words)
    labels = frame(
        spark,
        "file_id bigint, subject string",
        [(1, "law"), (2, "music"), (3, "music")],
    )
    files = frame(spark, "file_id bigint", [(4,), (5,), (6,)])
    model = SubjectModel.train(counts, labels)
    assert collect_sorted_rows(model.predict(counts, files)) == [
        (4, "law"),
        (5, "music"),
        (6, "music"),
    ]
    untrained = SubjectModel.train(counts, labels.limit(0))
    assert collect_sorted_rows(untrained.predict(counts, files)) == [
        (4, None),
        (5, None),
        (6, None),
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    true_topics = ["sea", "law", "art"]
    lines = [
        (
            file_id,
            1,
            "the "
            + " ".join(
                f"{true_topics[file_id % 3]}{rng.randrange(8)}" for _ in range(20)
            ),
        )
        for file_id in range(30)
    ]
    result = extract_topics(
        frame(spark, SCHEMAS["text_lines"], [*lines, (99, 1, None)]),
        n_topics=3,
        n_words=5,
    ).toPandas()
    words = result.query("kind == 'word'")
    files = result.query("kind == 'file'")
    topic_labels = words.groupby("topic").word.agg(
        lambda top_words: "/".join({word[:3] for word in top_words})
    )
    assert len(words) == 15 and sorted(topic_labels) == sorted(true_topics)
    np.testing.assert_allclose(files.groupby("file_id").weight.sum(), np.ones(30))
    dominant_topics = files.query("weight > 0.8").sort_values("file_id")
    assert list(topic_labels[dominant_topics.topic]) == true_topics * 10
