"""Strict limits at values where float rounding would tip the decision, and
malformed quotes that must reach the quarantine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fxlake.functions.prices import divide_half_even
from fxlake.sources.quotes import parse_quotes

START = datetime(2024, 3, 4)


def test_minutes_round_half_to_even(spark):
    ages = spark.createDataFrame([(a,) for a in (89_999_990, 90_000_000, 150_000_000, 150_000_010, 30_000_000, 0)], "a bigint")
    assert [r[0] for r in ages.select(divide_half_even(F.col("a"), 60_000_000)).collect()] == [1, 2, 2, 3, 0, 0]


def test_malformed_quotes_are_judged_not_fatal(spark):
    good = ("rest", "USD_JPY", "2024-03-04T00:00:00.000000000Z", None, "130.0", "130.1", True, START)
    change = lambda **new: tuple(new.get(k, v) for k, v in zip(("feed", "instrument", "time", "msc", "bid", "ask"), good)) + good[6:]
    rows = [good, change(ask="Infinity"), change(bid="130.0d"), change(ask="1e400"), change(ask="9" * 400), change(time=None, msc=2**62),
            change(bid="2000000000", ask="2000000001"), change(bid="1" + "0" * 17, ask="1" + "0" * 17)]
    raw = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "quote_id bigint, feed string, instrument string, time string, "
                                "time_msc bigint, bid string, ask string, tradeable boolean, received_ts timestamp")
    symbols = spark.createDataFrame([("USD_JPY", 3, 1000.0)], "symbol string, digits int, pts_per_unit double")
    got = [r.outcome for r in parse_quotes(raw, symbols).orderBy("quote_id").collect()]
    assert got == ["clean", "bad_price", "bad_price", "bad_price", "bad_price", "bad_time", "clean", "bad_price"]
