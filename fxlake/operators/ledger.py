"""Grid ledgers: replaying a grid (averaging-down) rule set over a price
series and labelling every tick with its events, basket state and profit.

A grid fill depends on every earlier fill and on a re-rounded average, so no
window can express it; the replay is a short sequential scan.  Spark
partitions the work: ``groupBy(keys).applyInPandas`` sends each group (a
symbol-day of minute bars, or a symbol's hourly bars) to a worker process
through Arrow, where the scan runs over NumPy arrays.  Groups are bounded by
the calendar (1,440 minute bars per day, 24 hourly bars per day), not by the
volume of landed data.

Event types: 1 buy open, 2 sell open, 3 buy add, 4 sell add, 5 buy take
profit, 6 sell take profit, 7 buy loss cut, 8 sell loss cut.  Each tick runs
gate, mark, open, add, take-profit and loss-cut in that order, buy before
sell.  ``type``/``profit`` keep the tick's last event (as the original rule
set does); ``buy_type``, ``sell_type`` and ``realised`` keep every side's
event and the sum of profit realised on the tick.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the grouped functions so worker processes do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TwoSidedGrid:
    """Two-sided grid with a daily reset (defaults of the original rules).

    Distances are in ``unit`` (one pip); ``places`` is the rounding of the
    average price; profit is lots x pip_value per ``unit`` moved.
    """
    first_centilots: int = 1
    pip_value: float = 135.0
    unit: float = 0.01
    places: int = 2
    spread_limit: float = 15.0
    position_limit: int = 18
    factor: float = 1.5
    step: float = 200.0
    take_profit: float = 100.0
    loss_cut: float = 1000.0


@dataclass(frozen=True)
class LongGrid:
    """Long-only grid with money targets and no reset: an add buys the
    basket's total lots times ``factor``; profit is ask x lots - cost."""
    first_lot: float = 0.1
    unit: float = 0.01
    position_limit: int = 18
    factor: float = 2.0
    step: float = 30.0
    take_profit: float = 3000.0
    loss_cut: float = 5000.0


@dataclass
class _Basket:
    """One side of a grid: count, centilots, average and the last fill."""
    n: int = 0
    centilots: int = 0
    avg: float = 0.0
    last_centilots: int = 0
    last_price: float = 0.0
    extra: dict = field(default_factory=dict)

    @property
    def lots(self) -> float:
        return self.centilots / 100.0

    def clear(self) -> None:
        self.n, self.centilots, self.avg, self.last_centilots, self.last_price = 0, 0, 0.0, 0, 0.0


LEDGER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("ts", T.TimestampType()), T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()), T.StructField("type", T.IntegerType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("buy_position", T.IntegerType()), T.StructField("buy_lot", T.DoubleType()),
    T.StructField("buy_price", T.DoubleType()), T.StructField("buy_profit", T.DoubleType()),
    T.StructField("sell_position", T.IntegerType()), T.StructField("sell_lot", T.DoubleType()),
    T.StructField("sell_price", T.DoubleType()), T.StructField("sell_profit", T.DoubleType()),
    T.StructField("buy_type", T.IntegerType()), T.StructField("sell_type", T.IntegerType()),
    T.StructField("realised", T.DoubleType()), T.StructField("open_profit", T.DoubleType()),
])

LONG_LEDGER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
    T.StructField("type", T.IntegerType()), T.StructField("profit", T.DoubleType()),
    T.StructField("buy_position", T.IntegerType()), T.StructField("buy_lot", T.DoubleType()),
    T.StructField("buy_position_value", T.DoubleType()), T.StructField("buy_profit", T.DoubleType()),
    T.StructField("realised", T.DoubleType()),
])


def _rint(x: float) -> float:
    return float(np.rint(x))


def replay_two_sided(bid: np.ndarray, ask: np.ndarray, p: TwoSidedGrid) -> dict[str, list]:
    """Replay the two-sided rules over one group's prices (in time order)."""
    sides = {1: _Basket(), -1: _Basket()}
    out: dict[str, list] = {k: [] for k in (
        "type", "profit", "buy_position", "buy_lot", "buy_price", "buy_profit", "sell_position", "sell_lot",
        "sell_price", "sell_profit", "buy_type", "sell_type", "realised", "open_profit")}
    scale = p.pip_value / p.unit

    def mark(side: int, b: _Basket, bid_: float, ask_: float) -> float:
        if b.centilots == 0:
            return 0.0
        move = (bid_ - b.avg) if side > 0 else (b.avg - ask_)
        return _rint(move * b.lots * scale)

    for bd, ak in zip(bid, ask):
        if np.isnan(bd) or np.isnan(ak):
            for k in out:
                out[k].append(None)
            continue
        gate = (ak - bd) < p.spread_limit * p.unit
        marks = {s: mark(s, sides[s], bd, ak) for s in (1, -1)}
        row = {s: [sides[s].n, sides[s].lots, sides[s].avg if sides[s].n else None, marks[s]] for s in (1, -1)}
        events: list[tuple[int, int, float]] = []      # (side, type, profit)
        # open
        for s, t in ((1, 1), (-1, 2)):
            b = sides[s]
            if gate and b.n == 0:
                price = ak if s > 0 else bd
                b.n, b.centilots, b.avg = 1, p.first_centilots, price
                b.last_centilots, b.last_price = p.first_centilots, price
                row[s][:3] = [b.n, b.last_centilots / 100.0, price]
                events.append((s, t, 0.0))
        # add
        for s, t in ((1, 3), (-1, 4)):
            b = sides[s]
            price = ak if s > 0 else bd
            against = price < b.last_price - p.step * p.unit if s > 0 else price > b.last_price + p.step * p.unit
            if gate and 0 < b.n < p.position_limit and against:
                fill = int(round(b.last_centilots * p.factor + 0.1))
                cost = b.lots * b.avg + fill / 100.0 * price
                b.n += 1
                b.centilots += fill
                b.avg = float(np.round(cost / b.lots, p.places))
                b.last_centilots, b.last_price = fill, price
                row[s][:3] = [b.n, fill / 100.0, price]
                events.append((s, t, 0.0))
        # take profit, then loss cut: realise the mark taken before this tick's fills
        for s, t in ((1, 5), (-1, 6)):
            b = sides[s]
            if b.n >= 1:
                hit = bd > b.avg + p.take_profit * p.unit / b.n if s > 0 else ak < b.avg - p.take_profit * p.unit / b.n
                if hit:
                    events.append((s, t, marks[s]))
                    b.clear()
        for s, t in ((1, 7), (-1, 8)):
            b = sides[s]
            if b.n >= p.position_limit:
                hit = bd < b.last_price - p.loss_cut * p.unit if s > 0 else ak > b.last_price + p.loss_cut * p.unit
                if hit:
                    events.append((s, t, marks[s]))
                    b.clear()
        last = events[-1] if events else None
        out["type"].append(last[1] if last else None)
        out["profit"].append(last[2] if last else None)
        for s, prefix in ((1, "buy"), (-1, "sell")):
            out[f"{prefix}_position"].append(row[s][0])
            out[f"{prefix}_lot"].append(row[s][1])
            out[f"{prefix}_price"].append(row[s][2])
            out[f"{prefix}_profit"].append(row[s][3])
            side_events = [e for e in events if e[0] == s]
            out[f"{prefix}_type"].append(side_events[-1][1] if side_events else None)
        out["realised"].append(float(sum(e[2] for e in events if e[1] >= 5)))
        out["open_profit"].append(mark(1, sides[1], bd, ak) + mark(-1, sides[-1], bd, ak))
    return out


def replay_long(bid: np.ndarray, ask: np.ndarray, p: LongGrid) -> dict[str, list]:
    """Replay the long-only rules over one group's prices (in time order)."""
    n, lots, cost, last_lot, last_price = 0, 0.0, 0.0, 0.0, 0.0
    out: dict[str, list] = {k: [] for k in (
        "type", "profit", "buy_position", "buy_lot", "buy_position_value", "buy_profit", "realised")}
    for bd, ak in zip(bid, ask):
        if np.isnan(bd) or np.isnan(ak):
            for k in out:
                out[k].append(None)
            continue
        profit = _rint(ak * lots - cost) if lots else 0.0
        row = [n, lots, cost, profit]
        ev_type, ev_profit, realised = None, None, 0.0
        if n == 0:
            n, lots, cost, last_lot, last_price = 1, p.first_lot, _rint(ak * p.first_lot), p.first_lot, ak
            row[:3] = [n, last_lot, cost]
            ev_type, ev_profit = 1, 0.0
        if 0 < n < p.position_limit and ak < last_price - p.step * p.unit:
            fill = lots * p.factor
            n, lots, cost, last_lot, last_price = n + 1, lots + fill, cost + fill * ak, fill, ak
            row[:3] = [n, fill, cost]
            ev_type, ev_profit = 3, 0.0
        if n >= 1 and profit >= p.take_profit:
            ev_type, ev_profit, realised = 5, profit, realised + profit
            n, lots, cost, last_lot, last_price = 0, 0.0, 0.0, 0.0, 0.0
        if n >= p.position_limit and profit <= -p.loss_cut:
            ev_type, ev_profit, realised = 7, profit, realised + profit
            n, lots, cost, last_lot, last_price = 0, 0.0, 0.0, 0.0, 0.0
        out["type"].append(ev_type)
        out["profit"].append(ev_profit)
        out["buy_position"].append(row[0])
        out["buy_lot"].append(row[1])
        out["buy_position_value"].append(row[2])
        out["buy_profit"].append(row[3])
        out["realised"].append(realised)
    return out


def two_sided_ledger(prices: DataFrame, params: TwoSidedGrid = TwoSidedGrid(),
                     keys=("symbol", "date")) -> DataFrame:
    """Ledger rows for ``prices`` (symbol, date, ts, bid, ask and optionally
    digits), the rule state reset for every group of ``keys`` (a symbol-day by
    default).  With a ``digits`` column the unit and rounding follow each
    symbol's pip (:func:`params_for_digits`)."""
    has_digits = "digits" in prices.columns
    cols = ["symbol", "date", "ts", "bid", "ask"] + (["digits"] if has_digits else [])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        p = params_for_digits(int(pdf["digits"].iloc[0]), params) if has_digits else params
        res = replay_two_sided(pdf["bid"].to_numpy(dtype=float, na_value=np.nan),
                               pdf["ask"].to_numpy(dtype=float, na_value=np.nan), p)
        out = pd.DataFrame(res)
        for c in ("symbol", "date", "ts", "bid", "ask"):
            out[c] = pdf[c].values
        for c in ("type", "buy_position", "sell_position", "buy_type", "sell_type"):
            out[c] = out[c].astype("Int32")
        return out[[f.name for f in LEDGER_SCHEMA.fields]]

    return prices.select(*cols).groupBy(*keys).applyInPandas(run, LEDGER_SCHEMA)


def long_ledger(prices: DataFrame, params: LongGrid = LongGrid(), keys=("symbol",)) -> DataFrame:
    """Long-only ledger rows for ``prices`` (symbol, ts, bid, ask and
    optionally digits), one uninterrupted replay per group of ``keys``."""
    has_digits = "digits" in prices.columns
    cols = ["symbol", "ts", "bid", "ask"] + (["digits"] if has_digits else [])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        p = long_params_for_digits(int(pdf["digits"].iloc[0]), params) if has_digits else params
        res = replay_long(pdf["bid"].to_numpy(dtype=float, na_value=np.nan),
                          pdf["ask"].to_numpy(dtype=float, na_value=np.nan), p)
        out = pd.DataFrame(res)
        for c in ("symbol", "ts", "bid", "ask"):
            out[c] = pdf[c].values
        for c in ("type", "buy_position"):
            out[c] = out[c].astype("Int32")
        return out[[f.name for f in LONG_LEDGER_SCHEMA.fields]]

    return prices.select(*cols).groupBy(*keys).applyInPandas(run, LONG_LEDGER_SCHEMA)


def sweep_ledgers(prices: DataFrame, settings: list[TwoSidedGrid], keys=("symbol", "date")) -> DataFrame:
    """Replay the two-sided rules under several parameter settings at once.

    Each price row is repeated once per setting (a short, fixed list) and the
    replay runs per (setting, symbol-day) group, so the settings are spread
    over the cluster like any other groups.  Output: ledger rows with a
    ``setting`` index.
    """
    from dataclasses import astuple
    table = [astuple(s) for s in settings]
    has_digits = "digits" in prices.columns
    cols = ["symbol", "date", "ts", "bid", "ask"] + (["digits"] if has_digits else [])
    schema = T.StructType([T.StructField("setting", T.IntegerType())] + LEDGER_SCHEMA.fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        k = int(pdf["setting"].iloc[0])
        p = TwoSidedGrid(*table[k])
        if has_digits:
            p = params_for_digits(int(pdf["digits"].iloc[0]), p)
        res = replay_two_sided(pdf["bid"].to_numpy(dtype=float, na_value=np.nan),
                               pdf["ask"].to_numpy(dtype=float, na_value=np.nan), p)
        out = pd.DataFrame(res)
        for c in ("symbol", "date", "ts", "bid", "ask"):
            out[c] = pdf[c].values
        out["setting"] = k
        for c in ("setting", "type", "buy_position", "sell_position", "buy_type", "sell_type"):
            out[c] = out[c].astype("Int32")
        return out[[f.name for f in schema.fields]]

    expanded = prices.select(*cols, F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))).alias("setting"))
    return expanded.groupBy("setting", *keys).applyInPandas(run, schema)


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per symbol-day: events of each type (both sides counted), realised
    profit, and the open profit left at the day's last row."""
    counts = [F.sum((F.coalesce(F.col("buy_type") == t, F.lit(False)) |
                     F.coalesce(F.col("sell_type") == t, F.lit(False))).cast("int")).cast("bigint").alias(f"type{t}")
              for t in range(1, 9)]
    keys = (["setting"] if "setting" in ledger.columns else []) + ["symbol", "date"]
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *counts, F.sum("realised").alias("realised"),
        F.max_by("open_profit", "ts").alias("open_profit"))


def params_for_digits(digits: int, base: TwoSidedGrid = TwoSidedGrid()) -> TwoSidedGrid:
    """The two-sided rules for a symbol: one pip as the unit, averages
    rounded to pip places."""
    from dataclasses import replace
    return replace(base, unit=10.0 ** -(digits - 1), places=digits - 1)


def long_params_for_digits(digits: int, base: LongGrid = LongGrid()) -> LongGrid:
    from dataclasses import replace
    return replace(base, unit=10.0 ** -(digits - 1))
