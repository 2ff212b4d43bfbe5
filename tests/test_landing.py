"""Landing jobs write what later jobs read back unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import rows_of_spark, same_rows
from fxlake.operators import frames as fr
from fxlake.plans import bars, land, market, signals


def test_land_quotes_splits_clean_and_quarantine(spark, sf0001, tmp_path):
    paths = land.land_quotes(spark, sf0001, str(tmp_path))
    ticks = spark.read.parquet(paths["ticks"]).select(*market.TICK_OUT)
    ok, msg = same_rows(rows_of_spark(ticks), rows_of_spark(market.ingest_quotes(spark, sf0001)), 0, 0)
    assert ok, msg
    q = spark.read.parquet(paths["quarantine"])
    assert q.count() > 0 and q.filter(F.col("reason").isNull()).count() == 0


def test_land_positions_keeps_flat_polls(spark, sf0001, tmp_path):
    out = land.land_rest_positions(spark, sf0001, str(tmp_path / "rest"))
    polls = spark.read.parquet(os.path.join(out, "polls"))
    pos = spark.read.parquet(os.path.join(out, "positions"))
    assert polls.filter("flat").count() > 0
    assert pos.join(polls.filter("flat"), "poll_id", "left_semi").count() == 0


def test_backtest_report_writes_both(spark, sf0001, tmp_path):
    paths = land.backtest_report(spark, sf0001, str(tmp_path))
    ok, msg = same_rows(rows_of_spark(spark.read.parquet(paths["summary"])),
                        rows_of_spark(bars.crossover_backtest(spark, sf0001)))
    assert ok, msg


def test_order_intents_append(spark, sf0001, tmp_path):
    path = str(tmp_path / "intents")
    land.write_order_intents(signals.three_candle_bracket_orders(spark, sf0001).withColumn("rule", F.lit("three_candle")), path)
    land.write_order_intents(signals.bollinger_orders(spark, sf0001).withColumn("rule", F.lit("bollinger")), path)
    back = spark.read.parquet(path)
    assert {r.rule for r in back.select("rule").distinct().collect()} <= {"three_candle", "bollinger"}
    assert back.count() == signals.three_candle_bracket_orders(spark, sf0001).count() + \
        signals.bollinger_orders(spark, sf0001).count()


def test_row_slice_and_append(spark):
    morning = spark.createDataFrame([(60, "EURUSD"), (0, "USDJPY")], "second int, symbol string")
    evening = spark.createDataFrame([(180, "GBPUSD"), (120, "AUDUSD"), (240, "NZDUSD")], "second int, symbol string")
    rows = fr.append_rows(morning, evening).withColumn("ts", F.timestamp_seconds("second"))
    page = fr.row_slice(rows, "ts", 1, 3)
    assert [r.symbol for r in page.orderBy("no").collect()] == ["EURUSD", "AUDUSD", "GBPUSD"]


def test_conform_selects_renames_and_casts(spark):
    df = spark.createDataFrame([("1", "2", "3"), ("4", "5", "x"), ("7", "8", "9")], "a string, b string, c string")
    out = fr.conform(df, {"a": "int", "c": "int"}, {"c": "cc"}, {"src": "test"})
    assert [tuple(r) for r in out.collect()] == [(1, 3, "test"), (4, None, "test"), (7, 9, "test")]


def test_local_time_calendar_and_latest_value(spark):
    from datetime import date, datetime
    df = spark.createDataFrame([("X", datetime(2024, 3, 4, 15, 30), 1.0), ("X", datetime(2024, 3, 4, 16, 0), 2.0),
                                ("Y", datetime(2024, 3, 4, 1, 0), 3.0)], "symbol string, ts timestamp, close double")
    labels = [r[0] for r in df.select(fr.local_time(F.col("ts"), fmt="yyyy/MM/dd HH:mm")).collect()]
    assert labels == ["2024/03/05 00:30", "2024/03/05 01:00", "2024/03/04 10:00"]
    assert [r.date for r in fr.calendar_days(spark, "2024-02-28", 3).collect()] == \
        [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    last = {r.symbol: r.close for r in fr.latest_value(df, ["close"]).collect()}
    assert last == {"X": 2.0, "Y": 3.0}
    top = fr.latest_n(df, 1).collect()
    assert sorted((r.symbol, r.close, r["rank"]) for r in top) == [("X", 2.0, 1), ("Y", 3.0, 1)]


def test_daily_ledger_job_writes_one_folder_per_day(spark, sf0001, tmp_path):
    from fxlake.plans.ledgers import daily_grid_ledger, daily_grid_ledger_job
    path = daily_grid_ledger_job(spark, sf0001, str(tmp_path / "ledger"))
    days = sorted(d for d in os.listdir(path) if d.startswith("date="))
    want = sorted(f"date={r.date}" for r in daily_grid_ledger(spark, sf0001).select("date").distinct().collect())
    assert days == want and days
