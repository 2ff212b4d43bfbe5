"""Grid ledgers over stored bars, and their daily summary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import ledger as lg
from fxlake.plans.history import ingest_bar_exports, ingest_terminal_bars
from fxlake.session import shared_dir
from fxlake.plans.market import symbols_dim


def _minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with the open passed as both bid and ask, as the
    original back-test does (so the spread gate always passes)."""
    bars = ingest_bar_exports(spark, data_dir).join(
        symbols_dim(spark, data_dir).select("symbol", "digits"), "symbol")
    return bars.select("symbol", "date", "ts", F.col("open").alias("bid"), F.col("open").alias("ask"), "digits")


def daily_grid_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided grid ledger per symbol-day of exported minute bars."""
    return lg.two_sided_ledger(_minute_prices(spark, data_dir))


def write_ledger(ledger: DataFrame, path: str) -> None:
    """One ledger folder per day (dynamic overwrite: re-running a day
    replaces only that day), rows sorted by symbol and time."""
    (ledger.repartition("date", "symbol").sortWithinPartitions("symbol", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").option("header", True).csv(path))


def daily_grid_ledger_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> str:
    """Compute the daily ledgers and write one per day; returns the path."""
    path = out_path or os.path.join(shared_dir(spark, "grid-ledger"), "ledger")
    write_ledger(daily_grid_ledger(spark, data_dir), path)
    return path


def grid_ledger_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by type, realised profit and the last row's open profit per
    symbol-day of the two-sided ledger."""
    return lg.daily_summary(daily_grid_ledger(spark, data_dir))


def long_grid_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-only grid ledger over each symbol's hourly terminal bars (bar
    open as the price), carried through the whole history."""
    bars = ingest_terminal_bars(spark, data_dir).filter(F.col("timeframe") == "H1").join(
        symbols_dim(spark, data_dir).select("symbol", "digits"), "symbol")
    prices = bars.select("symbol", "ts", F.col("open").alias("bid"), F.col("open").alias("ask"), "digits")
    return lg.long_ledger(prices)


# Grid settings compared by the sweep: the original rule set, then shorter
# ranges (step / take-profit / loss-cut in pips, position limit).
SWEEP_SETTINGS = [
    lg.TwoSidedGrid(),
    lg.TwoSidedGrid(step=50, take_profit=25, loss_cut=100, position_limit=6),
    lg.TwoSidedGrid(step=20, take_profit=10, loss_cut=30, position_limit=4),
    lg.TwoSidedGrid(step=10, take_profit=5, loss_cut=20, position_limit=3),
]


def grid_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcome of the two-sided grid under each setting of
    :data:`SWEEP_SETTINGS`: events by type, realised profit and the open
    profit left at the day's end, with the setting's parameters."""
    from pyspark.sql import functions as F2
    summary = lg.daily_summary(lg.sweep_ledgers(_minute_prices(spark, data_dir), SWEEP_SETTINGS))
    params = spark.createDataFrame(
        [(i, float(s.step), float(s.take_profit), float(s.loss_cut), int(s.position_limit))
         for i, s in enumerate(SWEEP_SETTINGS)],
        "setting int, step_pips double, take_profit_pips double, loss_cut_pips double, position_limit int")
    return summary.join(F2.broadcast(params), "setting")
