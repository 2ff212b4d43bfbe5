"""Small hand-built inputs for operator tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

T0 = datetime(2024, 3, 4, 0, 0, 0)

TICK_SCHEMA = ("quote_id long, symbol string, ts timestamp, bid double, ask double, bid_pts long, "
               "ask_pts long, tradeable boolean, feed string, received_ts timestamp")


def tick(qid, seconds, bid_pts, ask_pts, symbol="USD_JPY", ppu=1000, tradeable=True):
    ts = T0 + timedelta(seconds=seconds)
    return (qid, symbol, ts, bid_pts / ppu, ask_pts / ppu, bid_pts, ask_pts, tradeable, "rest", ts)


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, TICK_SCHEMA)
