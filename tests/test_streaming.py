"""Tests for streaming jobs, including checkpoint recovery and micro-batch replay."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallywick.cli import main
from tallywick.jobs.stored_product import NAMED_CELL_SCHEMA
from tallywick.session import STATE_STORE_PROVIDER_KEY
from tallywick.sources.tables import SCHEMAS
from tallywick.streaming import cutoff, market, matrices, text
from tallywick.streaming.cutoff import CutoffPublisher
from tallywick.streaming.runner import read_feed
from tests.helpers import (
    at,
    make_cells_df,
    frame,
    get_query_plan,
    collect_sorted_rows,
    trade,
    write_file,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a table's feed and run a job to completion. With ``replay``, reprocess the last batch."""

    def run(table, job, rows, replay=False):
        feed_path = str(tmp_path / "feed")
        frame(spark, SCHEMAS[table], rows).coalesce(1).write.parquet(
            feed_path, mode="append"
        )
        job(read_feed(spark, feed_path, table)).awaitTermination()
        if replay:
            # Delete the commit marker to simulate a crash just after the batch was written.
            commit_marker = max(
                (tmp_path / "output" / "checkpoint" / "commits").glob("[0-9]")
            )
            commit_marker.unlink()
            commit_marker.with_name(f".{commit_marker.name}.crc").unlink(
                missing_ok=True
            )
            job(read_feed(spark, feed_path, table)).awaitTermination()

    return run


def test_live_candles_include_late_trades_and_ignore_duplicates(spark, deliver, output):
    def job(stream_df):
        return market.stream_candles(stream_df, output)

    first_trade = trade(2, at("10:00:30"), 5.0)
    late_trade = trade(1, at("10:00:10"), 9.0)
    deliver("trades", job, [first_trade, first_trade])
    deliver("trades", job, [late_trade, first_trade], replay=True)
    deliver("trades", job, [late_trade])
    assert collect_sorted_rows(market.read_live_candles(spark, output)) == [
        ("AAA", at("10:00"), 9.0, 9.0, 5.0, 5.0, 2)
    ]


def test_trades_are_deduplicated_before_state_store(spark, tmp_path, output):
    feed_path = str(tmp_path / "feed")
    rows = [trade(1, at("10:00"), 5.0)] * 3_000 + [trade(2, at("10:00:01"), 6.0)]
    frame(spark, SCHEMAS["trades"], rows).repartition(3).write.parquet(feed_path)
    query = market.stream_candles(read_feed(spark, feed_path, "trades"), output)
    query.awaitTermination()
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        <= 2
    )
    assert "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert collect_sorted_rows(market.read_live_candles(spark, output)) == [
        ("AAA", at("10:00"), 5.0, 6.0, 5.0, 6.0, 2)
    ]


def test_candles_are_published_once_after_cutoff(spark, deliver, output):
    publisher = CutoffPublisher(spark, output)
    on_time_trade = trade(2, at("10:04"), 6.0, reported_at=at("10:14:59.999"))
    late_trade = trade(3, at("10:02"), 99.0, reported_at=at("10:15"))
    first_candle = ("AAA", at("10:00"), 5.0, 6.0, 5.0, 6.0, 2)

    deliver("trades", publisher.start, [trade(1, at("10:00"), 5.0), on_time_trade])
    assert collect_sorted_rows(publisher.candles()) == []
    deliver("trades", publisher.start, [on_time_trade, late_trade], replay=True)
    assert collect_sorted_rows(publisher.candles()) == [first_candle]
    out_of_order_trade = trade(4, at("10:01"), 77.0)
    deliver(
        "trades",
        publisher.start,
        [late_trade, out_of_order_trade, trade(5, at("10:20"), 7.0)],
    )
    for _ in range(2):
        publisher.finish()
    assert collect_sorted_rows(publisher.candles()) == [
        first_candle,
        ("AAA", at("10:20"), 7.0, 7.0, 7.0, 7.0, 1),
    ]
    assert collect_sorted_rows(publisher.late_deals().select("deal_id")) == [(3,), (4,)]
    with pytest.raises(StreamingQueryException, match="cannot go on"):
        deliver("trades", publisher.start, [trade(6, at("10:21"), 8.0)])


def test_trades_outside_session_advance_watermark(spark, deliver, output):
    publisher = CutoffPublisher(spark, output)
    deliver(
        "trades",
        publisher.start,
        [trade(1, at("17:59"), 5.0), trade(2, at("18:10"), 6.0)],
    )
    assert collect_sorted_rows(publisher.candles()) == [
        ("AAA", at("17:55"), 5.0, 5.0, 5.0, 5.0, 1)
    ]


def count_scanned_rows(df):
    """Return the number of rows output by the file scan of an already collected DataFrame."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_pending_and_late_trade_scans_skip_finalized_trades(
    spark, deliver, output, set_conf
):
    set_conf("parquet.page.row.count.limit", "100")
    publisher = CutoffPublisher(spark, output)
    finalized_trades = [
        trade(deal_id, at("10:00" if deal_id % 4 else "09:00"), 5.0)
        for deal_id in range(2, 4_000)
    ]
    late_trade = trade(0, at("10:01"), 9.0, reported_at=at("10:30"))
    pending_trade = trade(1, at("11:00"), 6.0)
    deliver("trades", publisher.start, [late_trade, pending_trade, *finalized_trades])
    pending_df = publisher._unsettled(publisher._progress(0))
    late_df = spark.read.parquet(f"{output}/state/0").filter("is_late")
    for trades_df, deal_id in (pending_df, 1), (late_df, 0):
        assert [row.deal_id for row in trades_df.collect()] == [deal_id]
        assert count_scanned_rows(trades_df) <= 400


def test_publisher_deduplicates_trades_before_shuffle(
    spark, deliver, output, monkeypatch, capsys
):
    original_write, plans = cutoff.write_measured, []

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_query_plan(df, capsys).split("\n\n")[0])
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(cutoff, "write_measured", capture_plan_and_write)
    deliver(
        "trades", CutoffPublisher(spark, output).start, [trade(1, at("10:00"), 5.0)] * 3
    )
    post_shuffle_plan, pre_shuffle_plan = plans[0].split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert (
        post_shuffle_plan.count("Sort") == 1
        and "HashAggregate" not in post_shuffle_plan
    )


def test_candles_ignore_empty_batches_invalid_rows_and_duplicates(
    spark, deliver, output
):
    publisher = CutoffPublisher(spark, output)
    first_trade = trade(1, at("10:00"), -0.0)
    second_trade = trade(2, at("10:03"), 6.0)
    for rows in [], [first_trade, first_trade, second_trade], [], [first_trade]:
        deliver("trades", publisher.start, rows)
    assert collect_sorted_rows(publisher.candles()) == []
    null_time_trade = trade(5, None, 7.0, reported_at=at("10:15"))
    deliver(
        "trades",
        publisher.start,
        [
            trade(3, at("10:04"), None),
            trade(4, at("10:04"), 7.0, symbol=None),
            null_time_trade,
        ],
    )
    assert repr(collect_sorted_rows(publisher.candles())) == repr(
        [("AAA", at("10:00"), 0.0, 6.0, 0.0, 6.0, 2)]
    )
    publisher.finish()
    assert (
        publisher.candles().count() == 1
        and collect_sorted_rows(publisher.late_deals()) == []
    )


def test_publisher_resumes_from_state_without_cutoff_column(
    spark, deliver, output, monkeypatch
):
    publisher = CutoffPublisher(spark, output)
    original_write = cutoff.write_measured
    first_trade = trade(1, at("10:00"), 5.0)
    with monkeypatch.context() as patch:
        patch.setattr(
            cutoff,
            "write_measured",
            lambda df, *args, **kwargs: original_write(
                df.drop("cutoff"), *args, **kwargs
            ),
        )
        deliver("trades", publisher.start, [first_trade])
    deliver("trades", publisher.start, [trade(2, at("10:01"), 6.0)])
    publisher.finish()
    assert collect_sorted_rows(publisher.candles()) == [
        ("AAA", at("10:00"), 5.0, 6.0, 5.0, 6.0, 2)
    ]


def test_watched_trade_files_are_ingested_once(spark, tmp_path, output):
    # The trades and the malformed line are synthetic test data.
    write_file(
        tmp_path / "in" / "1.csv", "header", "AAA,F,20191021101000000,2,5", "broken"
    )
    assert main(["watch-trades", str(tmp_path / "in"), output]) == 0
    write_file(
        tmp_path / "in" / "2.csv",
        "AAA,F,20191021100000000,0,1",
        "AAA,F,20191021100500000,1,9",
    )
    assert main(["watch-trades", str(tmp_path / "in"), output]) == 0
    assert collect_sorted_rows(market.read_watched_candles(spark, output)) == [
        ("AAA", at("10:00"), 9.0, 9.0, 5.0, 5.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").select("line")
    ) == [("broken",)]


def test_late_trade_does_not_overwrite_newer_last_price(spark, deliver, output):
    def job(stream_df):
        return market.stream_price_board(stream_df, output)

    deliver("trades", job, [trade(5, at("23:00"), 5.0)])
    deliver(
        "trades",
        job,
        [trade(6, at("01:00"), 9.0), trade(7, at("12:00", "2019-10-20"), 1.0)],
    )
    assert collect_sorted_rows(market.read_price_board(spark, output)) == [
        ("AAA", at("23:00"), 5, 5.0, 9.0, 9.0, 5.0)
    ]


def test_word_counts_are_idempotent_on_batch_replay(spark, deliver, output):
    def job(stream_df):
        return text.stream_word_count(stream_df, output)

    deliver("text_lines", job, [(1, 1, None)])
    deliver("text_lines", job, [(1, 2, "a b a")], replay=True)
    deliver("text_lines", job, [(1, 3, "a")])
    assert collect_sorted_rows(text.word_count_table(spark, output).read()) == [
        ("a", 3),
        ("b", 1),
    ]


def test_lines_with_unmatched_file_id_have_null_date(spark, deliver, output):
    files_df = frame(spark, SCHEMAS["text_files"], [(1, "a", None, at("10:00"), None)])

    def job(stream_df):
        return text.stream_daily_word_lengths(stream_df, files_df, output)

    deliver("text_lines", job, [(1, 1, "ab"), (2, 1, "ab")])
    deliver("text_lines", job, [(2, 2, "cd")])
    assert collect_sorted_rows(text.get_daily_length_table(spark, output).read()) == [
        (date(2019, 10, 21), 2, 1),
        (None, 2, 2),
    ]


def test_zero_sum_cell_is_deleted_and_can_be_reinserted(spark, deliver, output):
    cells_df = frame(spark, NAMED_CELL_SCHEMA, [("a", 0, 0, 1.0), ("other", 0, 0, 1.0)])
    table = matrices.cell_sum_table(spark, output)

    def job(stream_df):
        return matrices.stream_cell_sums(stream_df, cells_df, ["a"], output)

    offsetting_delta = (1, "a", 0, 0, -1.0, at("10:00"))
    deliver("cell_deltas", job, [offsetting_delta], replay=True)
    assert collect_sorted_rows(table.read()) == []
    deliver("cell_deltas", job, [offsetting_delta, (2, "a", 0, 0, 0.5, at("10:00"))])
    assert collect_sorted_rows(table.read()) == [("a", 0, 0, 0.5)]


def test_streaming_product_updates_incrementally(spark, deliver, output):
    def job(stream_df):
        return matrices.stream_matrix_product(
            stream_df, make_cells_df(spark, [[1, 2], [-1, 0]]), output
        )

    deliver("matrix_cells", job, [("a", 0, 0, 3.0)])
    assert collect_sorted_rows(matrices.product_table(spark, output).read()) == [
        (0, 0, 3.0),
        (0, 1, 6.0),
    ]
    deliver("matrix_cells", job, [("a", 0, 0, 3.0), ("a", 0, 1, 3.0)], replay=True)
    assert collect_sorted_rows(matrices.product_table(spark, output).read()) == [
        (0, 1, 6.0)
    ]


BATCH_SPLITS = pytest.mark.parametrize(
    "batches", [[(0, 1, 2)], [(2,), (1, 0)], [(0,), (1,), (2,)]], ids=["1", "2", "3"]
)


@BATCH_SPLITS
def test_cell_sums_are_independent_of_batching(spark, deliver, output, batches):
    cells_df = frame(spark, NAMED_CELL_SCHEMA, [("a", 0, 0, 0.1), ("a", 0, 1, 0.1)])
    deltas_by_step = [(0.2, 1e17), (-0.2, 0.7), (-0.1, -1e17)]
    for batch in batches:
        rows = [
            (2 * step + j, "a", 0, j, deltas_by_step[step][j], at("10:00"))
            for step in batch
            for j in range(2)
        ]
        deliver(
            "cell_deltas",
            lambda stream_df: matrices.stream_cell_sums(
                stream_df, cells_df, ["a"], output
            ),
            rows,
        )
    assert collect_sorted_rows(matrices.cell_sum_table(spark, output).read()) == [
        ("a", 0, 1, 0.1 + 0.7)
    ]


@BATCH_SPLITS
def test_streaming_product_is_independent_of_batching(spark, deliver, output, batches):
    right_df = make_cells_df(spark, [[1, 1e18], [1, 3], [-1, 0], [-1, -1e18]])
    cells_by_step = [[(0, 0.1), (1, 0.2)], [(2, 0.2)], [(3, 0.1)]]
    for batch in batches:
        rows = [("a", 0, k, v) for step in batch for k, v in cells_by_step[step]]
        deliver(
            "matrix_cells",
            lambda stream_df: matrices.stream_matrix_product(
                stream_df, right_df, output
            ),
            rows,
        )
    assert collect_sorted_rows(matrices.product_table(spark, output).read()) == [
        (0, 1, 0.2 * 3)
    ]


def test_rejects_resuming_with_different_width_or_job(spark, deliver, output):
    with pytest.raises(ValueError, match="positive"):
        deliver(
            "trades",
            lambda stream_df: market.stream_candles(stream_df, output, width_ms=0),
            [trade(1, at("10:00"), 5.0)],
        )
    deliver("trades", lambda stream_df: market.stream_candles(stream_df, output), [])
    for job in (
        lambda stream_df: market.stream_candles(stream_df, output, 300_000),
        CutoffPublisher(spark, output).start,
    ):
        with pytest.raises(ValueError, match="was built with"):
            deliver("trades", job, [trade(2, at("10:01"), 6.0)])
    assert collect_sorted_rows(market.read_live_candles(spark, output)) == [
        ("AAA", at("10:00"), 5.0, 5.0, 5.0, 5.0, 1)
    ]
