"""Jobs over candle pages, terminal bars, exported minute bars and the order
log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import minute_history
from fxlake.operators.runs import missing_stretches
from fxlake.plans.bars import bars
from fxlake.plans.market import symbols_dim
from fxlake.session import shared_dir
from fxlake.sources import bar_files, candles, order_log
from fxlake.sources.tables import read_raw

DEFAULT_MERGE_BATCHES = 4


def backfill_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping candle pages combined into one history (each bar once)."""
    return candles.backfill(read_raw(spark, data_dir, "candle_pages"))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars, complete bars, first and last bar time per history series."""
    h = backfill_candle_history(spark, data_dir)
    return h.groupBy("symbol", "granularity", "component").agg(
        F.count(F.lit(1)).alias("bars"), F.count(F.when(F.col("complete"), 1)).alias("complete_bars"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def merge_candle_history(spark: SparkSession, data_dir: str, batches: int = DEFAULT_MERGE_BATCHES) -> DataFrame:
    """Land candle pages in request-time order as ``batches`` loads, each
    merged into the stored history, re-apply the last load, and return the
    final table."""
    pages = read_raw(spark, data_dir, "candle_pages")
    path = os.path.join(shared_dir(spark, "candle-history"), "history")
    loads = split_by_time(pages, "requested_ts", batches)
    for load in loads:
        candles.merge_pages(spark, path, load)
    if loads:
        candles.merge_pages(spark, path, loads[-1])
    return candles.read_history(spark, path)


def split_by_time(df: DataFrame, ts_col: str, batches: int) -> list[DataFrame]:
    """Split rows into consecutive time ranges at approximate quantiles (only
    the cut points come back to the driver)."""
    micros = F.unix_micros(F.col(ts_col)).cast("double")
    probs = [i / batches for i in range(1, batches)]
    cuts = df.select(micros.alias("_t")).approxQuantile("_t", probs, 0.001) if probs else []
    cuts = sorted(set(cuts))
    edges = [None] + cuts + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        out.append(df.filter(cond))
    return out


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly mid history as JSON records and CSV, and return the
    JSON copy read back."""
    h = backfill_candle_history(spark, data_dir).filter(
        (F.col("granularity") == "H1") & (F.col("component") == "mid"))
    folder = shared_dir(spark, "export-history")
    json_path, _ = candles.export_history(h, folder)
    return candles.read_exported_json(spark, json_path, h.schema).select(*candles.HISTORY_COLUMNS)


def ingest_terminal_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal bar fetches as typed bars, latest fetch of each bar."""
    return bar_files.terminal_bars(read_raw(spark, data_dir, "terminal_bars"), symbols_dim(spark, data_dir))


def ingest_bar_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported minute bars, de-duplicated and filled forward."""
    return bar_files.export_bars(read_raw(spark, data_dir, "bar_exports"), symbols_dim(spark, data_dir))


def store_bar_exports(spark: SparkSession, data_dir: str, path: str) -> None:
    bar_files.write_bars_by_date(ingest_bar_exports(spark, data_dir), path)


def time_slice(spark: SparkSession, data_dir: str, day: str = "2024-03-05") -> DataFrame:
    """One UTC day of stored minute bars (stored by date, read pruned)."""
    path = os.path.join(shared_dir(spark, "minute-bars"), "bars")
    store_bar_exports(spark, data_dir, path)
    return bar_files.read_day(spark, path, day).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "spread")


def order_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """FILLED / STOP label, result and retry flag per order response."""
    return order_log.outcomes(read_raw(spark, data_dir, "order_responses"), symbols_dim(spark, data_dir))


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_log.fill_rate(order_outcome_log(spark, data_dir))


def minute_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The complete minute bars of every price source: candle pages, terminal, exported files and quotes."""
    candle = backfill_candle_history(spark, data_dir).where("granularity = 'M1' and component = 'mid' and complete")
    terminal = ingest_terminal_bars(spark, data_dir).where("timeframe = 'M1' and complete").withColumnRenamed("tick_volume", "volume")
    quotes = bars(spark, data_dir, ("M1",), ("mid",), complete_only=True)
    return {"candles": candle, "terminal": terminal, "export": ingest_bar_exports(spark, data_dir), "quotes": quotes}


def minute_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minute-bar history: each minute's best source, and how far the sources disagree.

    It is stored as a table by date, into which later bars can be merged, and read from there.
    """
    path = shared_dir(spark, "minute-history")
    minute_history.write_minutes(minute_history.combine(minute_sources(spark, data_dir)), path)
    return minute_history.history(spark.read.parquet(path), symbols_dim(spark, data_dir))


def history_repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches that quotes cover but the candle history lacks, as page requests ready to fetch."""
    needed = bars(spark, data_dir, components=("mid",), complete_only=True, prices_only=True)
    held = backfill_candle_history(spark, data_dir).where("component = 'mid' and complete")
    return missing_stretches(needed, held).select("symbol", "granularity", "from_ts", "to_ts", "missing")
