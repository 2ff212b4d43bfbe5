"""Stretches of missing bars, basket episodes, correlations and markouts against plain loops."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from builders import T0, tick, ticks_df

from fxlake.operators.comovement import correlations
from fxlake.operators.runs import missing_stretches
from fxlake.operators.views import basket_episodes
from fxlake.plans.backtests import markouts

BAR = "symbol string, granularity string, ts timestamp, end_ts timestamp"
VIEW = "account_id bigint, channel string, view_id bigint, snapshot_ts timestamp"


def test_missing_stretches_equal_reading_bars_in_order(spark):
    rng, minute, want, bars = random.Random(4), timedelta(minutes=1), [], []
    for symbol in ("EUR_USD", "USD_JPY"):
        at, start, held = T0, None, False
        for _ in range(900):
            at += minute * rng.choice([1, 1, 1, 2, 60])
            held = rng.random() < (0.02 if held is False else 0.5)
            bars.append((symbol, "M1", at, at + minute, held))
            if held:
                start = None
                continue
            if start is None:
                start, piece = at, None
            if (at - start) // (50 * minute) != piece:
                piece = (at - start) // (50 * minute)
                want.append([symbol, at, None, 0])
            want[-1][2:] = [at + minute, want[-1][3] + 1]
    needed = spark.createDataFrame([b[:4] for b in bars], BAR)
    held = spark.createDataFrame([b[:4] for b in bars if b[4]] + [("USD_JPY", "M5", *bars[-1][2:4])], BAR)
    got = [list(r) for r in missing_stretches(needed, held, 50).select("symbol", "from_ts", "to_ts", "missing").collect()]
    assert sorted(got) == sorted(want) and len(want) > 30


def test_episodes_equal_reading_views_in_order(spark):
    """Made-up accounts whose tickets come and go over several days."""
    rng, views, held = random.Random(8), [], []
    for account in (1, 2):
        at, tickets, new = T0, {}, 0
        for n in range(150):
            at += timedelta(seconds=rng.choice([0, 60, 7200, 100_000]))
            tickets = {t: b for t, b in tickets.items() if rng.random() < 0.7}
            for _ in range(rng.choice([0, 0, 1, 2])):
                new += 1
                tickets[new] = (rng.choice(["EUR_USD", "USD_JPY"]), rng.choice([1, -1]))
            view = (account, "terminal", 1000 * account + n, at)
            views.append(view)
            held += [(*view, t, *b, 10, rng.choice([None, 0.1, -0.3])) for t, b in tickets.items()]
    want = []
    for account in (1, 2):
        open_, mine = {}, [v for v in views if v[0] == account]
        for n, view in enumerate(mine):
            baskets = {}
            for p in held:
                if p[2] == view[2]:
                    baskets.setdefault(p[5:7], {})[p[4]] = p[8] or 0
            following = mine[n + 1][3] if n + 1 < len(mine) else None
            for key, now in baskets.items():
                if not (key in open_ and open_[key]["last"] & now.keys()):
                    open_[key] = {"first": view, "seen": set(), "sums": [], "most": 0}
                    want.append((account, key, open_[key]))
                e = open_[key]
                e |= {"last": set(now), "seen": e["seen"] | now.keys(), "most": max(e["most"], len(now)), "closed": following, "ts": view[3]}
                e["sums"].append(round(sum(now.values()), 6))
            open_ = {k: e for k, e in open_.items() if k in baskets}
    want = {(a, *key, e["first"][2]): (e["first"][3], e["ts"], e["closed"], len(e["sums"]), len(e["seen"]), e["most"], 10 * e["most"], min(e["sums"]), e["sums"][-1])
            for a, key, e in want}
    rows = basket_episodes(spark.createDataFrame(held, VIEW + ", ticket bigint, symbol string, side int, centilots bigint, profit double"),
                           spark.createDataFrame(views, VIEW)).collect()
    got = {(r.account_id, r.symbol, r.side, r.first_view): (r.first_ts, r.last_ts, r.closed_ts, r.views, r.tickets, r.most_positions, r.most_centilots,
                                                            r.worst_profit, r.last_profit) for r in rows}
    assert got == want and len(rows) == len(want) > 50


def test_correlation_needs_moves_that_both_share(spark):
    closes = {"A": {0: 1.0, 1: 2.0, 2: 1.0, 3: 4.0}, "B": {0: 3.0, 1: 6.0, 2: 3.0, 3: 12.0}, "C": {0: 5.0, 1: 5.0, 2: 5.0, 3: 5.0},
              "D": {0: 4.0, 1: 2.0, 3: 1.0}, "E": {9: 1.0}}
    bars = spark.createDataFrame([(s, T0 + timedelta(hours=h), c) for s, hours in closes.items() for h, c in hours.items()], "symbol string, ts timestamp, close double")
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in correlations(bars).collect()}
    assert got.pop(("A", "B")) == (4, pytest.approx(1.0))
    assert got == {("A", "C"): (4, None), ("A", "D"): (3, None), ("B", "C"): (4, None), ("B", "D"): (3, None), ("C", "D"): (3, None)}


def test_markouts_take_the_last_quote_by_the_horizon(spark):
    ticks = ticks_df(spark, [tick(1, 0, 130_000, 130_002), tick(2, 60, 130_010, 130_012), tick(3, 61, 130_500, 130_502), tick(4, 400, 129_000, 129_002)])
    order = lambda side, price: ("r", "USD_JPY", T0, side, price)
    intents = spark.createDataFrame([order(1, 130.002), order(1, 130.002), order(-1, 130.0)], "rule string, symbol string, ts timestamp, side int, price double")
    dim = spark.createDataFrame([("USD_JPY", 3, 1000)], "symbol string, digits int, pts_per_unit bigint")
    got = {r.minutes: tuple(r)[3:] for r in markouts(intents, ticks, dim).collect()}
    assert got == {1: (3, 0, 2, 8 + 8 - 12, -12, 8), 5: (3, 0, 2, 498 + 498 - 502, -502, 498), 60: (3, 3, 0, None, None, None), 480: (3, 3, 0, None, None, None)}
