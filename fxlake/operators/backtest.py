"""Crossover trades and their run statistics.

Trades are built with ``lead`` over each symbol's bars (one row per bar), and
the summary is a running product of returns per symbol, so no step gathers a
symbol's trades into one object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMMISSION = 0.002
START_CASH = 10_000.0


def crossover_trades(signals: DataFrame, commission: float = COMMISSION) -> DataFrame:
    """Each signal fills at the next bar's open and ends the previous trade.

    ``signals`` holds every bar (symbol, ts, open, side) with side null on
    bars without a signal.  A signal on a symbol's last bar fills nothing;
    the last trade stays open (exit and ret null).
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    fills = signals.select("symbol", "side", F.lead("ts").over(w).alias("entry_ts"),
                           F.lead("open").over(w).alias("entry_price")) \
        .filter(F.col("side").isNotNull() & F.col("entry_ts").isNotNull())
    wf = Window.partitionBy("symbol").orderBy("entry_ts")
    t = fills.select("symbol", "entry_ts", F.col("side").cast("int").alias("side"), "entry_price",
                     F.lead("entry_ts").over(wf).alias("exit_ts"), F.lead("entry_price").over(wf).alias("exit_price"))
    ratio = F.col("exit_price") / F.col("entry_price")
    ret = F.col("side") * (ratio - 1) - F.lit(commission) * (1 + ratio)
    return t.withColumn("ret", ret)


def trade_summary(trades: DataFrame, symbols: DataFrame, cash: float = START_CASH) -> DataFrame:
    """Closed-trade statistics per symbol of ``symbols``.

    equity starts at ``cash`` and compounds by (1 + ret); from the first
    ret <= -1 on it is 0.  max_drawdown is the greatest 1 - equity / peak with
    the start counted as a peak.  Symbols without a closed trade report 0
    trades, the starting equity and no drawdown.
    """
    closed = trades.filter(F.col("ret").isNotNull())
    w = Window.partitionBy("symbol").orderBy("entry_ts").rowsBetween(Window.unboundedPreceding, 0)
    ruined = F.max(F.when(F.col("ret") <= -1, 1).otherwise(0)).over(w) == 1
    growth = F.exp(F.sum(F.log1p(F.when(F.col("ret") > -1, F.col("ret")).otherwise(F.lit(0.0)))).over(w))
    eq = closed.withColumn("equity", F.when(ruined, F.lit(0.0)).otherwise(F.lit(cash) * growth))
    eq = eq.withColumn("peak", F.greatest(F.lit(cash), F.max("equity").over(w)))
    eq = eq.withColumn("dd", 1 - F.col("equity") / F.col("peak"))
    agg = eq.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(F.when(F.col("ret") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
        F.avg("ret").alias("mean_ret"), F.max("ret").alias("best_ret"), F.min("ret").alias("worst_ret"),
        F.max_by("equity", "entry_ts").alias("final_equity"),
        F.max("dd").alias("max_drawdown"))
    out = symbols.join(agg, "symbol", "left")
    return out.select(
        "symbol", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        "win_rate", "mean_ret", "best_ret", "worst_ret",
        F.coalesce("final_equity", F.lit(cash)).alias("final_equity"),
        F.greatest(F.coalesce("max_drawdown", F.lit(0.0)), F.lit(0.0)).alias("max_drawdown"))
