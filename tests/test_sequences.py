"""Bucketed ordered scans equal their plain per-symbol definitions."""

from __future__ import annotations

import random

from builders import tick, ticks_df
from fxlake.operators.momentum import momentum_streaks
from fxlake.operators.sequence import lags_across_buckets


def _walk(seed, n=400, symbols=("USD_JPY", "EUR_JPY")):
    rnd = random.Random(seed)
    rows, qid = [], 0
    for sym in symbols:
        p, s = 130000, 0
        for _ in range(n):
            qid += 1
            s += rnd.choice([0, 1, 2, 7, 40, 300])        # same-second ticks and long gaps
            p += rnd.choice([-120, -60, -51, -50, 0, 50, 51, 60, 120])
            rows.append(tick(qid, s, p, p + 3, symbol=sym))
    return rows


def _ordered(rows, sym):
    return sorted((r for r in rows if r[1] == sym), key=lambda r: (r[2], r[0]))


def test_lags_equal_plain_lag(spark):
    rows = _walk(1)
    out = lags_across_buckets(ticks_df(spark, rows), ["ask_pts"], 3, bucket_seconds=60).collect()
    got = {r.quote_id: (r.ask_pts_lag1, r.ask_pts_lag2, r.ask_pts_lag3) for r in out}
    for sym in ("USD_JPY", "EUR_JPY"):
        seq = _ordered(rows, sym)
        for i, r in enumerate(seq):
            want = tuple(seq[i - k][6] if i - k >= 0 else None for k in (1, 2, 3))
            assert got[r[0]] == want


def _brute_momentum(seq, min_pts=50, n=3):
    fires, prev_cls, run = {}, None, 0
    for i, r in enumerate(seq):
        move = r[6] - seq[i - 1][6] if i else None
        cls = 0 if move is None else (1 if move > min_pts else -1 if move < -min_pts else 0)
        run = run + 1 if (prev_cls is not None and cls == prev_cls) else 1
        if cls != 0 and run % n == 0:
            fires[r[0]] = (cls, seq[i - n][4] if i >= n else None)
        prev_cls = cls if move is not None else None
    return fires


def test_momentum_equals_brute_force(spark):
    rows = _walk(2, n=600)
    out = momentum_streaks(ticks_df(spark, rows), bucket_seconds=30).filter("fire").collect()
    got = {r.quote_id: (r.cls, r.ask_lag3) for r in out}
    want = {}
    for sym in ("USD_JPY", "EUR_JPY"):
        want.update(_brute_momentum(_ordered(rows, sym)))
    assert got == want and want


def test_momentum_hand_cases(spark):
    # 130.000 then six moves of +0.060: fires at the 3rd and 6th move
    rows = [tick(i + 1, i * 10, 130000 + 60 * i - 3, 130000 + 60 * i) for i in range(7)]
    out = momentum_streaks(ticks_df(spark, rows), bucket_seconds=25).filter("fire").orderBy("ts").collect()
    assert [(r.ask, r.ask_lag3) for r in out] == [(130.18, 130.0), (130.36, 130.18)]
    # +0.060, +0.060, +0.050, +0.060: the exact five-pip move breaks the run
    asks = [130000, 130060, 130120, 130170, 130230]
    rows = [tick(i + 1, i * 10, a - 3, a) for i, a in enumerate(asks)]
    assert momentum_streaks(ticks_df(spark, rows)).filter("fire").count() == 0
