"""Properties of the ordered rules: input order, partitioning and bucket
width do not change results; later rows do not change earlier signals; one
symbol does not affect another."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tick, ticks_df
from fxlake.operators.asof import asof_quote
from fxlake.operators.momentum import momentum_streaks


def _rows(seed, n=250, symbols=("USD_JPY", "EUR_JPY")):
    rnd = random.Random(seed)
    rows, qid = [], 0
    for sym in symbols:
        p, s = 130000, 0
        for _ in range(n):
            qid += 1
            s += rnd.choice([0, 1, 5, 40, 200])
            p += rnd.choice([-70, -60, 0, 60, 70])
            rows.append(tick(qid, s, p, p + 2, symbol=sym))
    return rows


def _fires(df):
    return sorted((r.quote_id, r.cls, r.ask_lag3) for r in df.filter("fire").collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), bucket=st.sampled_from([7, 60, 3600]), parts=st.integers(1, 7))
def test_momentum_invariant_to_order_partitions_and_buckets(spark, seed, bucket, parts):
    rows = _rows(seed)
    base = _fires(momentum_streaks(ticks_df(spark, rows), bucket_seconds=300))
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    df = ticks_df(spark, shuffled).repartition(parts)
    assert _fires(momentum_streaks(df, bucket_seconds=bucket)) == base


def test_later_rows_do_not_change_earlier_signals(spark):
    rows = _rows(5)
    cut = max(r[2] for r in rows) - (max(r[2] for r in rows) - min(r[2] for r in rows)) / 2
    early = [r for r in rows if r[2] <= cut]
    full = _fires(momentum_streaks(ticks_df(spark, rows)))
    part = _fires(momentum_streaks(ticks_df(spark, early)))
    early_ids = {r[0] for r in early}
    assert [f for f in full if f[0] in early_ids] == part


def test_symbols_do_not_affect_each_other(spark):
    both = _rows(9)
    one = [r for r in both if r[1] == "USD_JPY"]
    f_both = [f for f in _fires(momentum_streaks(ticks_df(spark, both))) if f[0] <= len(one)]
    assert f_both == _fires(momentum_streaks(ticks_df(spark, one)))
    probes = spark.createDataFrame([(1, "USD_JPY", r[2]) for r in one[::10]], "id int, symbol string, ts timestamp")
    a = sorted(tuple(r) for r in asof_quote(probes, ticks_df(spark, both), "ts").select("ts", "q_quote_id").collect())
    b = sorted(tuple(r) for r in asof_quote(probes, ticks_df(spark, one), "ts").select("ts", "q_quote_id").collect())
    assert a == b
