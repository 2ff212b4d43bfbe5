"""Landing, merging and round trips on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import rows_of_spark, same_rows
from fxlake.plans import history, market, positions
from fxlake.sources import bar_files, candles
from fxlake.sources.tables import read_raw


def test_merged_history_equals_backfill(spark, sf001):
    ok, msg = same_rows(rows_of_spark(history.merge_candle_history(spark, sf001, batches=3)),
                        rows_of_spark(history.backfill_candle_history(spark, sf001)))
    assert ok, msg


def test_merge_is_idempotent(spark, sf0001, tmp_path):
    pages = read_raw(spark, sf0001, "candle_pages")
    path = str(tmp_path / "h")
    candles.merge_pages(spark, path, pages)
    first = rows_of_spark(candles.read_history(spark, path))
    candles.merge_pages(spark, path, pages)
    ok, msg = same_rows(rows_of_spark(candles.read_history(spark, path)), first)
    assert ok, msg


def test_export_round_trip(spark, sf001):
    h = history.backfill_candle_history(spark, sf001).filter("granularity = 'H1' AND component = 'mid'")
    ok, msg = same_rows(rows_of_spark(history.export_history(spark, sf001)), rows_of_spark(h), rel=0, abs_tol=0)
    assert ok, msg


def test_one_day_read_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "bars")
    history.store_bar_exports(spark, sf001, path)
    day = bar_files.read_day(spark, path, "2024-03-21")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-03-21" in plan
    all_bars = history.ingest_bar_exports(spark, sf001)
    want = all_bars.filter((F.col("ts") >= "2024-03-21") & (F.col("ts") < "2024-03-22")).drop("date")
    ok, msg = same_rows(rows_of_spark(day.select(*want.columns)), rows_of_spark(want))
    assert ok, msg


def test_merged_positions_equal_latest_poll(spark, sf001):
    got = rows_of_spark(positions.merge_open_positions(spark, sf001, batches=3))
    polls = positions.rest_polls(spark, sf001)
    latest = polls.groupBy("account_id").agg(F.max_by("poll_id", F.struct("snapshot_ts", "poll_id")).alias("poll_id"))
    want = positions.rest_positions(spark, sf001).join(latest.select("poll_id"), "poll_id").select(
        "account_id", "ticket", "poll_id", "snapshot_ts", "symbol", "side", "units", "open_ts", "open_price", "profit")
    ok, msg = same_rows(got, rows_of_spark(want))
    assert ok, msg


def test_quarantine_and_ticks_partition_the_log(spark, sf001):
    from fxlake.sources import quotes
    raw = read_raw(spark, sf001, "fx_quotes")
    dim = market.symbols_dim(spark, sf001)
    n_distinct = raw.select("quote_id").distinct().count()
    assert quotes.clean_ticks(raw, dim).count() + quotes.quarantine(raw, dim).count() == n_distinct
    reasons = {r.reason for r in quotes.quarantine(raw, dim).select("reason").distinct().collect()}
    assert reasons <= {"unknown_symbol", "bad_time", "bad_price", "crossed"} and len(reasons) == 4


def test_written_ticks_read_back(spark, sf0001, tmp_path):
    from fxlake.sources.quotes import write_ticks
    t = market.ingest_quotes(spark, sf0001)
    path = str(tmp_path / "ticks")
    write_ticks(t, path)
    back = spark.read.parquet(path).select(*t.columns)
    ok, msg = same_rows(rows_of_spark(back), rows_of_spark(t), rel=0, abs_tol=0)
    assert ok, msg
    assert os.path.isdir(os.path.join(path, "date=2024-03-04"))
