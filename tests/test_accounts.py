"""Account statements, flat spans and execution costs against reading all views in order."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from builders import T0, tick, ticks_df

from fxlake.operators.views import daily_positions, flat_spans
from fxlake.plans.accounts import requests_for_flat_accounts, slippage

VIEW = "account_id bigint, channel string, view_id bigint, snapshot_ts timestamp"


def random_views(seed: int):
    """Made-up accounts whose positions come and go; some views share a time."""
    rng, views, at = random.Random(seed), [], {}
    for n in range(400):
        account = rng.choice([1, 1, 1, 2, 3])
        at[account] = at.get(account, 0) + rng.choice([0, 60, 3600, 30_000, 200_000])
        held = {rng.randrange(n // 8, n // 8 + 4): rng.choice([None, 1.1, -2.2]) for _ in range(rng.choice([0, 0, 1, 3]))}
        views.append((account, "rest", n, T0 + timedelta(seconds=at[account]), held))
    return views


def test_daily_positions_equal_reading_views_in_order(spark):
    views, want = random_views(1), {}
    for account in (1, 2, 3):
        mine = sorted((v for v in views if v[0] == account), key=lambda v: (v[3], v[2]))
        for v in mine:
            want[account, v[3].date()] = [0, 0, len(v[4]), round(sum(p or 0 for p in v[4].values()), 6)]
        for t in {t for v in mine for t in v[4]}:
            seen = [n for n, v in enumerate(mine) if t in v[4]]
            want[account, mine[seen[0]][3].date()][0] += 1
            if seen[-1] + 1 < len(mine):
                want[account, mine[seen[-1] + 1][3].date()][1] += 1
    v = spark.createDataFrame([x[:4] for x in views], VIEW)
    p = spark.createDataFrame([(*x[:4], t, profit) for x in views for t, profit in x[4].items()], VIEW + ", ticket bigint, profit double")
    got = {(r["account_id"], r["date"]): [r["opened"], r["closed"], r["open_positions"], round(r["floating_profit"], 6)] for r in daily_positions(p, v).collect()}
    assert got == want


def test_requests_go_to_accounts_that_are_flat(spark):
    views, rng = random_views(2), random.Random(5)
    orders = [("USD_JPY", T0 + timedelta(seconds=rng.randrange(12_000_000)), rng.choice([1, -1]), 10, 130.1804, 130.48, 129.88) for _ in range(60)]
    orders += [("USD_JPY", views[7][3], 1, 10, 130.18, 130.48, 129.88)]
    want = set()
    for o in orders:
        for account in (1, 2, 3):
            seen = [v for v in views if v[0] == account and v[3] <= o[1]]
            if seen and not max(seen, key=lambda v: (v[3], v[2]))[4]:
                want.add((account, o[1], max(seen, key=lambda v: (v[3], v[2]))[2]))
    o = spark.createDataFrame(orders, "symbol string, ts timestamp, side int, centilots bigint, price double, tp double, sl double")
    v = spark.createDataFrame([(*x[:4], not x[4]) for x in views], VIEW + ", flat boolean")
    dim = spark.createDataFrame([("USD_JPY", "USDJPY", 3)], "symbol string, alias string, digits int")
    rows = requests_for_flat_accounts(o, v, dim).collect()
    assert {(r["account_id"], r["ts"], r["snapshot_id"]) for r in rows} == want and len(rows) == len(want) > 20
    request = json.loads(next(r["request"] for r in rows if r["side"] == 1))
    assert {k: v for k, v in request.items() if k != "comment"} == {
        "action": 1, "symbol": "USDJPY", "volume": 0.1, "type": 0, "price": 130.18, "sl": 129.88, "tp": 130.48,
        "deviation": 20, "magic": 234000, "type_time": 0, "type_filling": 1}


def test_flat_spans_end_with_the_next_view(spark):
    hours = [(0, True), (1, True), (2, False), (30, True)]
    v = spark.createDataFrame([(1, "terminal", n, T0 + timedelta(hours=h), flat) for n, (h, flat) in enumerate(hours)], VIEW + ", flat boolean")
    got = {(r["view_id"], r["end"]) for r in flat_spans(v).collect()}
    assert got == {(0, T0 + timedelta(hours=1)), (1, T0 + timedelta(hours=2)), (3, None)}


def test_slippage_of_unreadable_answers_is_null(spark):
    at = lambda s: T0 + timedelta(seconds=s)
    rows = [(1, 9, "USD_JPY", at(10), "1000", "130.005"), (2, 9, "USD_JPY", at(10), "-1000", "130.005"), (3, 9, "USD_JPY", at(10), "x", "130.005"),
            (4, 9, "USD_JPY", at(10), "5", None), (5, 9, None, at(10), "5", "130.0"), (6, 9, "USD_JPY", at(-1), "5", "130.0")]
    fills = spark.createDataFrame(rows, "response_id bigint, account_id bigint, symbol string, sent_ts timestamp, units_text string, price_text string")
    dim = spark.createDataFrame([("USD_JPY", 3, 1000)], "symbol string, digits int, pts_per_unit bigint")
    ticks = ticks_df(spark, [tick(1, 0, 130_000, 130_002), tick(2, 10, 130_001, 130_003), tick(3, 11, 131_000, 131_002)])
    got = {r["response_id"]: (r["side"], r["units"], r["fill_price"], r["quote_price"], r["slippage_pts"]) for r in slippage(fills, ticks, dim).collect()}
    assert got == {1: (1, 1000, 130.005, 130.003, 2), 2: (-1, 1000, 130.005, 130.001, -4), 3: (None, None, 130.005, None, None),
                   4: (1, 5, None, 130.003, None), 5: (1, 5, 130.0, None, None), 6: (1, 5, 130.0, None, None)}
