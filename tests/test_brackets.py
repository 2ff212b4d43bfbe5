"""Bracket orders replayed tick by tick against the first-crossing search, and the minute history of several sources."""

from __future__ import annotations

import random
from datetime import timedelta

from builders import T0, tick, ticks_df
from pyspark.sql import functions as F

from fxlake.operators import minute_history
from fxlake.operators.snapshots import closing_quotes
from fxlake.plans import backtests, signals
from fxlake.plans.backtests import bracket_results
from fxlake.session import shared_dir
from fxlake.sources.schemas import RAW

INTENTS = "rule string, symbol string, ts timestamp, side int, price double, tp double, sl double"
DIM = "symbol string, digits int, pts_per_unit bigint"


def replay(intents, ticks):
    """Every order against every later tick of its symbol."""
    out = {}
    for rule, symbol, ts, side, price, tp, sl in intents:
        if tp is None or sl is None:
            continue
        price, tp, sl = (round(p * 1000) for p in (price, tp, sl))
        later = sorted((t[2], t[0], t[5] if side > 0 else t[6], t[7]) for t in ticks if t[1] == symbol)
        close = next((p for when, _, p, open_ in later if open_ and when > ts and (side * (p - tp) >= 0 or side * (p - sl) <= 0)), None)
        row = out.setdefault((rule, symbol), [0] * 6)
        row[0] += 1
        if close is None:
            row[3] += 1
            row[5] += side * (later[-1][2] - price)
        else:
            row[1 if side * (close - tp) >= 0 else 2] += 1
            row[4] += side * (close - price)
    return {(*key, *row) for key, row in out.items()}


def test_brackets_equal_a_replay_on_a_random_walk(spark):
    rng, ticks, price = random.Random(3), [], 130_000
    at = 0
    for n in range(4000):
        at += rng.choice([1, 5, 40, 40, 300]) if n % 700 else 200_000  # days without quotes lie between
        price += rng.choice([-9, -4, -1, 0, 1, 4, 9]) + (rng.choice([-150, 150]) if n % 500 == 0 else 0)
        ticks.append(tick(n, at, price, price + rng.randint(1, 6), tradeable=rng.random() > 0.1))
    intents = []
    for n in range(300):
        t = rng.choice(ticks)
        side, far = rng.choice([1, -1]), rng.choice([5, 30, 120, 2000])
        entry = t[6] if side > 0 else t[5]
        intents.append((rng.choice("ab"), "USD_JPY", t[2], side, entry / 1000, (entry + side * far) / 1000, (entry - side * far) / 1000))
    intents += intents[:20] + [("a", "USD_JPY", ticks[0][2], 1, 130.0, None, 129.0)]
    dim = spark.createDataFrame([("USD_JPY", 3, 1000)], DIM)
    got = {tuple(r) for r in bracket_results(spark.createDataFrame(intents, INTENTS), ticks_df(spark, ticks), dim).collect()}
    assert got == replay(intents, ticks)


def test_exact_touch_gap_and_same_time(spark):
    ticks = [tick(1, 0, 130_000, 130_002), tick(2, 400, 130_099, 130_101), tick(3, 90_000, 130_102, 130_104), tick(4, 90_001, 129_000, 129_002)]
    order = lambda side, tp, sl: ("r", "USD_JPY", T0, side, 130.002, tp, sl)
    intents = [order(1, 130.102, 129.0), order(1, 130.1, 129.5), order(-1, 129.002, 131.0), order(1, 131.0, 128.0)]
    dim = spark.createDataFrame([("USD_JPY", 3, 1000)], DIM)
    row = bracket_results(spark.createDataFrame(intents, INTENTS), ticks_df(spark, ticks), dim).first()
    # touched exactly a day later, passed by two points, touched exactly by the ask, never reached
    assert tuple(row)[2:] == (4, 3, 0, 1, 100 + 100 + 1000, -1002)


BAR = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint"


def bars_df(spark, rows):
    return spark.createDataFrame([("USD_JPY", T0 + timedelta(minutes=m), o, o + 1, o - 1, c, v) for m, o, c, v in rows], BAR)


def test_best_source_wins_and_may_arrive_later(spark, tmp_path):
    dim = spark.createDataFrame([("USD_JPY", 3, 1000)], DIM)
    sources = {"quotes": bars_df(spark, [(0, 130.0, 130.0005, 7), (1, 130.0, 130.0015, 3), (2, 130.0, 130.1, 1)]),
               "export": bars_df(spark, [(0, 131.0, 130.003, 9), (1, 131.0, None, 9)]),
               "terminal": bars_df(spark, [(1440, 129.0, 129.5, 2)])}
    path = str(tmp_path / "minutes")
    minute_history.write_minutes(minute_history.combine(sources), path)

    def read():
        rows = minute_history.history(spark.read.parquet(path), dim).orderBy("ts").collect()
        return [(r["open"], r["volume"], r["source"], r["sources"], r["close_gap_pts"]) for r in rows]

    # a gap of 2.5 points is rounded to the even 2
    before = [(131.0, 9, "export", 2, 2), (130.0, 3, "quotes", 1, 0), (130.0, 1, "quotes", 1, 0), (129.0, 2, "terminal", 1, 0)]
    assert read() == before
    better = minute_history.combine({"candles": bars_df(spark, [(1, 140.0, 130.005, 5), (3, 141.0, 141.0, 6)]), "export": bars_df(spark, [(0, 132.0, 130.004, 8)])})
    for _ in range(2):
        minute_history.merge_minutes(spark, path, better)
        assert read() == [(132.0, 8, "export", 2, 4), (140.0, 5, "candles", 2, 4), before[2], (141.0, 6, "candles", 1, 0), before[3]]
    assert spark.read.parquet(path).select(F.countDistinct("date")).first()[0] == 2


def readings(spark, df, table):
    """How often the plan of ``df`` reads a stored table."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        return df._jdf.queryExecution().executedPlan().toString().count(f"/{table}-")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_rules_share_one_reading_of_the_quote_log(spark, tmp_path):
    """Made-up quotes: every rule reads the stored clean ticks, not the raw log."""
    quotes = [(n, "rest", "USD_JPY", f"2024-03-04T00:{n:02d}:00.000000000Z", None, f"{130 + n / 10:.3f}", f"{130.003 + n / 10:.3f}", True, T0 + timedelta(minutes=n)) for n in range(9)]
    symbol = ("USDJPY", "USD_JPY", "", "", "USD", "JPY", 3, 0.001, 3, 100000.0, 0.01, 0.01, True, None)
    for name, rows in (("fx_quotes", quotes + quotes[:2]), ("instruments", [symbol])):
        spark.createDataFrame(rows, RAW[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (signals.all_order_intents, backtests.bracket_order_backtest, backtests.entry_rule_markouts):
        assert not [file for file in query(spark, str(tmp_path)).inputFiles() if "fx_quotes" in file]
    intents = signals.all_order_intents(spark, str(tmp_path))
    momentum = intents.where("rule = 'momentum'").orderBy("ts").collect()
    assert [(r.ts, r.side, r.price) for r in momentum] == [(T0 + timedelta(minutes=n), 1, round(130.003 + n / 10, 3)) for n in (3, 6)]
    # bars, closing quotes and moves are stored, so that only the two steps of the snapshots still read all ticks
    assert readings(spark, intents, "clean-ticks") == 2


def test_brackets_read_all_ticks_only_where_orders_close(spark):
    rows = [tick(n, 40 * n, 130_000 + 7 * (n % 50), 130_003 + 7 * (n % 50)) for n in range(400)]
    path = shared_dir(spark, "all-ticks")
    ticks_df(spark, rows).write.parquet(path)
    ticks, dim = spark.read.parquet(path), spark.createDataFrame([("USD_JPY", 3, 1000)], DIM)
    intents = [("a", "USD_JPY", rows[n][2], 1, 130.1, 130.1 + far, 130.1 - far) for n in (0, 90, 250) for far in (0.05, 0.2, 9.0)]
    got = bracket_results(spark.createDataFrame(intents, INTENTS), ticks, dim, closing_quotes(ticks_df(spark, rows)))
    assert readings(spark, got, "all-ticks") == 1
    assert {tuple(r) for r in got.collect()} == replay(intents, rows)


def test_markouts_read_all_ticks_once(spark):
    rows = [tick(n, 47 * n if n < 300 else 47 * n + 9000, 130_000 + 7 * (n % 50), 130_003 + 7 * (n % 50)) for n in range(400)]
    path = shared_dir(spark, "all-ticks")
    ticks_df(spark, rows).write.parquet(path)
    ticks, dim = spark.read.parquet(path), spark.createDataFrame([("USD_JPY", 3, 1000)], DIM)
    # horizons fall on ticks, between them, into hours without any and beyond the last one
    intents = spark.createDataFrame([("a", "USD_JPY", rows[n][2], side, 130.1, None, None) for n in range(0, 400, 9) for side in (1, -1)], INTENTS)
    got = backtests.markouts(intents, ticks, dim, closes=closing_quotes(ticks_df(spark, rows)))
    assert readings(spark, got, "all-ticks") == 1
    assert sorted(got.collect()) == sorted(backtests.markouts(intents, ticks, dim).collect())
