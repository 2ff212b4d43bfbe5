"""Landing jobs: compute a result and store it where later jobs read it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators.orders import append_intents
from fxlake.plans import bars, market, signals
from fxlake.sources import candles, quotes
from fxlake.sources import positions as src
from fxlake.sources.tables import read_raw


def land_quotes(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean ticks (partitioned by date) and the quarantine of unreadable
    rows; the raw log is de-duplicated once and both outputs come from it."""
    raw = read_raw(spark, data_dir, "fx_quotes")
    judged = quotes.clean_and_rejected(raw, market.symbols_dim(spark, data_dir))
    paths = {"ticks": os.path.join(out_dir, "ticks"), "quarantine": os.path.join(out_dir, "quarantine")}
    quotes.write_ticks(judged.filter(F.col("outcome") == "clean").select(*quotes.TICK_COLUMNS), paths["ticks"])
    quotes.write_quarantine(judged.filter(F.col("outcome") != "clean").select(
        "quote_id", "feed", "instrument", "ts", "bid", "ask", "received_ts", F.col("outcome").alias("reason")),
        paths["quarantine"])
    return paths


def land_rest_positions(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """REST positions and their poll table (flat polls included)."""
    raw = read_raw(spark, data_dir, "trade_polls")
    src.write_positions(src.trade_positions(raw), src.trade_polls(raw), out_dir)
    return out_dir


def land_terminal_positions(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Terminal positions and the table of observed snapshots."""
    snaps = src.distinct_snapshots(read_raw(spark, data_dir, "terminal_snapshots"))
    src.write_positions(src.terminal_positions(snaps, market.symbols_dim(spark, data_dir)),
                        src.terminal_polls(snaps), out_dir)
    return out_dir


def land_candle_history(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """The backfilled history, partitioned by symbol and granularity."""
    candles.write_history(candles.backfill(read_raw(spark, data_dir, "candle_pages")), out_dir)
    return out_dir


def write_order_intents(intents: DataFrame, path: str) -> None:
    """Append intents to the order-intent table (by column name, partitioned
    by rule and date)."""
    (append_intents(intents).withColumn("date", F.to_date("ts"))
     .write.mode("append").partitionBy("rule", "date").parquet(path))


def land_order_intents(spark: SparkSession, data_dir: str, path: str) -> str:
    write_order_intents(signals.all_order_intents(spark, data_dir), path)
    return path


def backtest_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the crossover trade list and its per-symbol summary side by
    side."""
    h = bars.hourly_mid(spark, data_dir).select("symbol", "ts", "open", "close", "close2")
    from fxlake.operators import indicators as ind
    from fxlake.operators.backtest import crossover_trades, trade_summary
    trades = crossover_trades(ind.sma_crossover(h))
    paths = {"trades": os.path.join(out_dir, "trades"), "summary": os.path.join(out_dir, "summary")}
    trades.write.mode("errorifexists").parquet(paths["trades"])
    stored = spark.read.parquet(paths["trades"])
    trade_summary(stored, h.select("symbol").distinct()).write.mode("errorifexists").parquet(paths["summary"])
    return paths
