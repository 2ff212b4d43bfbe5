"""Grid ledger rules on hand-worked price paths."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import numpy as np

from builders import T0
from fxlake.operators.ledger import LongGrid, TwoSidedGrid, daily_summary, replay_long, replay_two_sided, \
    two_sided_ledger


def _run(prices, params=TwoSidedGrid()):
    a = np.array(prices, dtype=float)
    return replay_two_sided(a, a, params)


def test_two_sided_worked_path():
    out = _run([100.00, 97.80, 99.20, 99.20, 99.20])
    assert out["type"] == [2, 6, 5, 1, None]
    assert out["profit"] == [0.0, 297.0, 271.0, 0.0, None]
    buy = list(zip(out["buy_position"], out["buy_lot"], out["buy_price"], out["buy_profit"]))
    sell = list(zip(out["sell_position"], out["sell_lot"], out["sell_price"], out["sell_profit"]))
    assert buy[:4] == [(1, 0.01, 100.0, 0.0), (2, 0.02, 97.8, -297.0), (2, 0.03, 98.53, 271.0), (1, 0.01, 99.2, 0.0)]
    assert sell[:4] == [(1, 0.01, 100.0, 0.0), (1, 0.01, 100.0, 297.0), (1, 0.01, 99.2, 0.0), (1, 0.01, 99.2, 0.0)]
    assert out["buy_type"][:3] == [1, 3, 5] and out["sell_type"][:3] == [2, 6, 2]
    assert out["realised"] == [0.0, 297.0, 271.0, 0.0, 0.0]


def test_two_sided_loss_cut_and_simultaneous_close():
    p = replace(TwoSidedGrid(), position_limit=1)
    down = _run([100.0, 89.0], p)
    assert down["type"][1] == 7 and down["profit"][1] == -1485.0 and down["realised"][1] == 0.0
    assert (down["buy_type"][1], down["sell_type"][1]) == (7, 6)
    up = _run([100.0, 111.0], p)
    assert up["type"][1] == 8 and up["profit"][1] == -1485.0 and up["realised"][1] == 0.0
    assert (up["buy_type"][1], up["sell_type"][1]) == (5, 8)
    add = _run([100.0, 102.2])
    assert (add["buy_type"][1], add["sell_type"][1]) == (5, 4)


def test_lot_ladder():
    prices = [100.0 - 2.01 * i for i in range(18)]
    out = _run(prices, replace(TwoSidedGrid(), take_profit=1e9, loss_cut=1e9))
    lots = [round(x * 100) for x in out["buy_lot"]]
    assert lots == [1, 2, 3, 5, 8, 12, 18, 27, 41, 62, 93, 140, 210, 315, 473, 710, 1065, 1598]
    assert sum(lots) == 4783


def test_long_grid_costs():
    a = np.array([100.00, 99.60, 99.20])
    out = replay_long(a, a, LongGrid())
    assert out["type"] == [1, 3, 3]
    assert [round(x, 2) for x in out["buy_lot"]] == [0.1, 0.2, 0.6]
    assert [round(x, 2) for x in out["buy_position_value"]] == [10.0, 29.92, 89.44]


def test_ledger_groups_reset_daily(spark):
    rows = [("USD_JPY", date(2024, 3, 4) + timedelta(days=d), T0 + timedelta(days=d, minutes=m), p, p, 3)
            for d in range(2) for m, p in enumerate([100.0, 97.8, 99.2])]
    df = spark.createDataFrame(rows, "symbol string, date date, ts timestamp, bid double, ask double, digits int")
    led = two_sided_ledger(df)
    types = [r.type for r in led.orderBy("ts").collect()]
    assert types == [2, 6, 5, 2, 6, 5]
    summ = daily_summary(led).orderBy("date").collect()
    assert [(r.type1, r.type2, r.type3, r.type5, r.type6, r.realised) for r in summ] == [(1, 2, 1, 1, 1, 568.0)] * 2


def test_sweep_default_setting_equals_daily_summary(spark, sf001):
    from frames import rows_of_spark, same_rows
    from fxlake.plans import ledgers
    sweep = ledgers.grid_parameter_sweep(spark, sf001)
    base = sweep.filter("setting = 0").select(*daily_summary_columns())
    ok, msg = same_rows(rows_of_spark(base), rows_of_spark(ledgers.grid_ledger_daily_summary(spark, sf001)))
    assert ok, msg
    assert sweep.select("setting").distinct().count() == len(ledgers.SWEEP_SETTINGS)


def daily_summary_columns():
    return ["symbol", "date", "rows"] + [f"type{t}" for t in range(1, 9)] + ["realised", "open_profit"]
