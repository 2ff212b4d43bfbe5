"""Hand-worked cases for the single-step rules."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from builders import T0, tick, ticks_df
from fxlake.functions.symbols import group_predicate, normalize_instrument
from fxlake.functions.times import iso_time
from fxlake.operators import indicators as ind
from fxlake.operators import quality
from fxlake.operators.asof import asof_quote
from fxlake.operators.bars import GRANULARITY_SECONDS, last_tick_time, resample, roll_up
from fxlake.operators.snapshots import closing_quotes
from fxlake.plans.positions import stale_closes
from fxlake.plans.signals import jump_orders
from fxlake.sources.bar_files import fill_forward


def test_normalize_instrument_spellings(spark):
    raw = [(" usd_jpy ",), ("USD/JPY",), ("USDJPY",), ("eurusd",), ("BTC_JPY",), (None,)]
    got = [r[0] for r in spark.createDataFrame(raw, "i string").select(normalize_instrument(F.col("i"))).collect()]
    assert got == ["USD_JPY", "USD_JPY", "USD_JPY", "EUR_USD", "BTC_JPY", None]


def test_iso_time_cuts_nanoseconds_and_rejects_garbage(spark):
    raw = [("2024-03-04T00:07:28.669579618Z",), ("2024-03-08T08:59:24",), ("2024-03-0TT15:31:50.6Z",), ("",)]
    got = [r[0] for r in spark.createDataFrame(raw, "t string").select(iso_time(F.col("t"))).collect()]
    assert got[0] == T0.replace(minute=7, second=28, microsecond=669579)
    assert got[1].hour == 8 and got[2] is None and got[3] is None


def test_symbol_group_patterns(spark):
    names = [("USDJPY",), ("TRYJPY",), ("ZARJPY",), ("EURUSD",), ("usdjpy",), ("US_JPY",)]
    df = spark.createDataFrame(names, "name string")
    kept = [r[0] for r in df.filter(group_predicate(F.col("name"), "*JPY,!TRY*,!ZAR*")).collect()]
    assert kept == ["USDJPY", "usdjpy", "US_JPY"]
    # '_' and '%' match only themselves
    assert df.filter(group_predicate(F.col("name"), "US_JPY")).count() == 1


def test_spread_gate_boundaries(spark):
    t = ticks_df(spark, [tick(1, 0, 130000, 130019), tick(2, 1, 130000, 130020),
                         tick(3, 2, 130000, 130001, tradeable=False)])
    got = {r.quote_id: r.gate for r in quality.spread_gate(t).collect()}
    assert got == {1: "GO", 2: "SKIP", 3: "CLOSED"}


def test_asof_hand_case(spark):
    t = ticks_df(spark, [tick(1, 10, 130000, 130010), tick(2, 20, 130100, 130110)])
    probes = spark.createDataFrame([(i, "USD_JPY", T0 + timedelta(seconds=s)) for i, s in ((1, 5), (2, 10), (3, 19))],
                                   "id int, symbol string, ts timestamp")
    got = {r.id: r.q_quote_id for r in asof_quote(probes, t, "ts", bucket_seconds=7).collect()}
    assert got == {1: None, 2: 1, 3: 1}


def test_asof_matches_brute_force_across_buckets(spark):
    import random
    rnd = random.Random(7)
    rows, qid = [], 0
    for sym in ("USD_JPY", "EUR_JPY"):
        for _ in range(300):
            qid += 1
            s = rnd.choice([rnd.randint(0, 5000), 1000, 1000])     # repeated times test the tie rule
            rows.append(tick(qid, s, 130000 + qid, 130005 + qid, symbol=sym))
    t = ticks_df(spark, rows)
    probes = [(i, rnd.choice(["USD_JPY", "EUR_JPY", "GBP_JPY"]), T0 + timedelta(seconds=rnd.randint(-10, 5100)))
              for i in range(200)] + [(1000, "USD_JPY", T0 + timedelta(seconds=1000))]
    p = spark.createDataFrame(probes, "id int, symbol string, ts timestamp")
    got = {r.id: r.q_quote_id for r in asof_quote(p, t, "ts", bucket_seconds=60).collect()}
    for pid, sym, ts in probes:
        cands = [r for r in rows if r[1] == sym and r[2] <= ts]
        want = max(cands, key=lambda r: (r[2], r[0]))[0] if cands else None
        assert got[pid] == want, pid


def test_rolling_mean_and_deviation(spark):
    bars = spark.createDataFrame([("X", T0 + timedelta(hours=i), float(v)) for i, v in enumerate([1, 2, 3, 4])],
                                 "symbol string, ts timestamp, close double")
    out = bars.select("ts", ind.sma("close", 3).alias("m"), ind.rolling_std("close", 3).alias("s")).orderBy("ts")
    rows = out.collect()
    assert [r.m for r in rows] == [None, None, 2.0, 3.0]
    assert [r.s for r in rows] == [None, None, 1.0, 1.0]


def test_bollinger_fires_only_after_warmup(spark):
    closes = [100.0] * 100 + [99.0]
    bars = spark.createDataFrame([("X", T0 + timedelta(hours=i), c) for i, c in enumerate(closes)],
                                 "symbol string, ts timestamp, close double")
    rows = ind.bollinger(bars).orderBy("ts").collect()
    assert [r.bar_no for r in rows if r.signal != 0] == [101]
    last = rows[-1]
    assert last.signal == 1
    assert last.mid == pytest.approx(99.961538, abs=1e-6)
    assert (last.upper - last.mid) / 2 == pytest.approx(0.196116, abs=1e-6)


def _bars(spark, closes, opens=None, digits=3):
    opens = opens or closes
    rows = [("USD_JPY", T0 + timedelta(hours=i), T0 + timedelta(hours=i + 1), o, c, 2 * round(o * 10 ** digits),
             2 * round(c * 10 ** digits), digits) for i, (o, c) in enumerate(zip(opens, closes))]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, end_ts timestamp, open double, close double, "
                                       "open2 long, close2 long, digits int")


def test_mean_slope_tie_sells(spark):
    d = ind.mean_slope(_bars(spark, [130.000, 130.000, 130.000, 130.003]))
    assert [r.slope for r in d.orderBy("ts").collect()] == [None, None, None, -1]


def test_three_candle_refires(spark):
    # directions +, +, +, +, 0, -, -, -
    opens = [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0]
    closes = [2.0, 2.0, 2.0, 2.0, 1.0, 1.0, 1.0, 1.0]
    d = ind.three_candle(ind.direction(_bars(spark, closes, opens)))
    assert [r.three for r in d.orderBy("ts").collect()] == [0, 0, 1, 1, 0, 0, 0, -1]


def test_crossover_matches_exact_fractions(spark):
    import random
    from fractions import Fraction
    rnd = random.Random(3)
    pts = [130000]
    for _ in range(300):
        pts.append(pts[-1] + rnd.choice([-20, -10, 0, 10, 20]))
    closes = [p / 1000 for p in pts]
    got = {r.ts: r.side for r in ind.sma_crossover(_bars(spark, closes)).filter(F.col("side").isNotNull()).collect()}

    def sign(i):
        if i < 19:
            return None
        fast = Fraction(sum(pts[i - 9:i + 1]), 10)
        slow = Fraction(sum(pts[i - 19:i + 1]), 20)
        return (fast > slow) - (fast < slow)
    want = {}
    for i in range(1, len(pts)):
        a, b = sign(i - 1), sign(i)
        if a is not None and b is not None and a * b == -1:
            want[T0 + timedelta(hours=i)] = b
    assert got == want and want


def test_breakout_rule(spark):
    rows = [("X", T0, 130.0, 130.1, 130.0, 130.0), ("X", T0 + timedelta(minutes=1), 130.0, 130.099, 130.0, 130.05)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double")
    df = df.select("*", *[(F.round(F.col(c) * 1000) * 2).cast("long").alias(f"{c}2")
                          for c in ("open", "high", "low", "close")])
    assert [r.breakout for r in ind.breakout(df).orderBy("ts").collect()] == [-1, 0]


def test_stale_closes_age_and_profit(spark):
    snap = T0 + timedelta(days=2)
    rows = [(1, 10, snap, 1, "USD_JPY", 1, 5, snap - timedelta(seconds=3599), 130.0, 0.30),
            (1, 10, snap, 2, "USD_JPY", -1, 5, snap - timedelta(seconds=3600), 130.0, -1.0),
            (1, 10, snap, 3, "USD_JPY", 1, 5, snap - timedelta(seconds=1), 130.0, 0.31),
            (1, 10, snap, 4, "USD_JPY", 1, 5, snap - timedelta(seconds=150), 130.0, None),
            (1, 10, snap, 5, "USD_JPY", 1, 5, snap - timedelta(hours=24, minutes=10), 130.0, None)]
    pos = spark.createDataFrame(rows, "account_id long, poll_id long, snapshot_ts timestamp, ticket long, symbol string,"
                                      " side int, units long, open_ts timestamp, profit_dummy double, profit double")
    t = ticks_df(spark, [tick(1, 100, 130000, 130010)])
    got = {r.ticket: (r.reason, r.age_min, r.side, r.price) for r in stale_closes(pos, t).collect()}
    assert got == {2: ("age", 60, 1, 130.01), 3: ("profit", 0, -1, 130.0), 5: ("age", 1450, -1, 130.0)}


def test_jump_choice_gbp_up_usd_down_sells_gbp(spark):
    e = T0 + timedelta(seconds=5)
    snaps = spark.createDataFrame([(e, "GBP_JPY", 100, 190.1, 190.09, 190100, 190090),
                                   (e, "EUR_JPY", 0, 163.0, 162.99, 163000, 162990),
                                   (e, "USD_JPY", -100, 149.9, 149.89, 149900, 149890)],
                                  "snap_end timestamp, symbol string, move_pts long, ask double, bid double, "
                                  "ask_pts long, bid_pts long")
    dim = spark.createDataFrame([(s, 3, 1000) for s in ("GBP_JPY", "EUR_JPY", "USD_JPY")],
                                "symbol string, digits int, pts_per_unit long")
    r = jump_orders(snaps, dim).collect()
    assert [(x.symbol, x.side, x.move_pts, x.price, x.tp, x.sl) for x in r] == \
        [("GBP_JPY", -1, 100, 190.09, 189.79, 190.39)]


def test_fill_forward_keeps_leading_nulls(spark):
    rows = [("X", T0 + timedelta(days=i), v) for i, v in enumerate([None, 1.0, None, 2.0, None])]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double")
    got = [r.open for r in fill_forward(df, ["open"], bucket="day").orderBy("ts").collect()]
    assert got == [None, 1.0, 1.0, 2.0, 2.0]


def test_entry_cadence_hand_case(spark):
    from fxlake.plans.positions import entry_cadence
    # 25 polls, flat only at poll 3, spread over several days
    rows = [(1, i, T0 + timedelta(hours=7 * i), i == 3) for i in range(1, 26)]
    polls = spark.createDataFrame(rows, "account_id long, poll_id long, snapshot_ts timestamp, flat boolean")
    due = [r.poll_id for r in entry_cadence(polls).filter("due").orderBy("poll_id").collect()]
    assert due == [3, 13, 23]


def test_next_after_matches_brute_force(spark):
    import random
    from fxlake.operators.asof import next_after
    rnd = random.Random(11)
    polls = [(a, i, T0 + timedelta(seconds=rnd.randint(0, 20000))) for i, a in
             enumerate(rnd.choice([1, 2, 3]) for _ in range(300))]
    probes = [(i, rnd.choice([1, 2, 3, 4]), T0 + timedelta(seconds=rnd.randint(-100, 20100))) for i in range(150)]
    probes += [(1000 + i, p[0], p[2]) for i, p in enumerate(polls[:20])]      # exactly at a poll time
    pl = spark.createDataFrame(polls, "account_id long, poll_id long, snapshot_ts timestamp")
    pr = spark.createDataFrame(probes, "id long, account_id long, t timestamp")
    got = {r.id: r.n_snapshot_ts for r in next_after(pr, pl, "account_id", "t", "account_id", "snapshot_ts",
                                                      "poll_id", ["snapshot_ts"], bucket_seconds=600).collect()}
    for pid, acct, t in probes:
        later = [p[2] for p in polls if p[0] == acct and p[2] > t]
        assert got[pid] == (min(later) if later else None), pid


def test_payloads_leave_out_absent_members(spark):
    import json
    from fxlake.operators.orders import market_payload, terminal_payload
    df = spark.createDataFrame([("USD_JPY", "USDJPY", 1, 10, 130.31, 0.37, None)],
                               "symbol string, alias string, side int, centilots long, price double, d double, "
                               "t long")
    dtext = F.format_string("%.3f", F.col("d"))
    row = df.select(market_payload(F.col("symbol"), F.col("side") * 1, dtext, F.lit(None).cast("string")).alias("m"),
                    terminal_payload(F.col("alias"), F.col("side"), F.col("centilots"), F.col("price"),
                                     F.lit(None).cast("double"), F.lit(130.68), F.col("t")).alias("f")).first()
    m, f = json.loads(row.m), json.loads(row.f)
    assert m == {"order": {"type": "MARKET", "instrument": "USD_JPY", "units": "1",
                           "takeProfitOnFill": {"distance": "0.370"}}}
    assert f == {"action": 1, "symbol": "USDJPY", "volume": 0.1, "type": 0, "price": 130.31, "tp": 130.68}


def test_bars_of_all_granularities_come_from_one_shuffle_of_the_ticks(spark):
    ticks = ticks_df(spark, [tick(i, 1700 * i, 150000 + i % 7, 150003 + i % 7) for i in range(60)])
    together = resample(ticks)
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "S5" not in plan[plan.index("Exchange"):]          # a tick is shuffled before it is expanded
    apart = [tuple(r) for g in GRANULARITY_SECONDS for r in resample(ticks, (g,)).collect()]
    assert sorted(tuple(r) for r in together.collect()) == sorted(apart)


def _uneven_ticks(spark):
    """Two symbols with ticks on whole minutes, several at one time, and hours without any."""
    rng, rows, at = random.Random(11), [], 0
    for n in range(600):
        at += rng.choice([0, 7, 60 - at % 60, 60, 900]) if n % 150 else 30_000
        price = 130_000 + rng.randint(-200, 200)
        rows.append(tick(n, at, price, price + rng.randint(1, 9), symbol=rng.choice(["USD_JPY", "EUR_JPY"]), tradeable=n % 5 > 0))
    return ticks_df(spark, rows)


def test_longer_bars_roll_up_from_minute_bars(spark):
    t = _uneven_ticks(spark)
    cutoff = last_tick_time(t)
    minutes = resample(t, ("M1",), ("bid", "mid"), cutoff=cutoff)
    for granularity in ("M5", "H1", "H8"):
        want = resample(t, (granularity,), ("bid", "mid"), cutoff=cutoff)
        got = roll_up(minutes, granularity, cutoff)
        assert got.columns == want.columns
        assert sorted(got.collect()) == sorted(want.collect())


def test_closing_quotes_price_whole_minutes_as_all_ticks_do(spark):
    t = _uneven_ticks(spark)
    minutes = spark.range(0, 4000).select(F.explode(F.array(F.lit("USD_JPY"), F.lit("EUR_JPY"))).alias("symbol"), F.timestamp_seconds(F.unix_seconds(F.lit(T0)) + F.col("id") * 60).alias("ts"))
    closes = closing_quotes(t)
    assert closes.count() < t.count()
    assert sorted(asof_quote(minutes, closes).collect(), key=str) == sorted(asof_quote(minutes, t).collect(), key=str)
    assert closes.agg(F.max("ts")).first() == t.agg(F.max("ts")).first()
