"""Candle responses: flattening pages into bars, combining overlapping pages
into one history, merging new pages into a stored history, and exporting.

Overlapping pages repeat a bar many times, and the last bar of a page
requested mid-bar is still forming.  The best copy of a bar is the complete
one, then the higher volume, then the later request, then the higher page
id.  Copies of one bar are few (bounded by page overlap), so picking the best
is a window over a fine-grained key that spreads evenly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.symbols import normalize_instrument
from fxlake.functions.times import add_seconds, iso_time
from fxlake.operators.bars import GRANULARITY_SECONDS

HISTORY_COLUMNS = ["symbol", "granularity", "component", "ts", "end_ts", "open", "high", "low", "close",
                   "volume", "complete"]
HISTORY_KEY = ["symbol", "granularity", "component", "ts"]
COMPONENT_BY_PRICE = {"M": "mid", "B": "bid"}


def _granularity_seconds(col):
    out = F.lit(None).cast("bigint")
    for g, s in GRANULARITY_SECONDS.items():
        out = F.when(col == g, F.lit(s)).otherwise(out)
    return out


def candle_rows(pages: DataFrame) -> DataFrame:
    """One typed bar per candle of every page, keeping page_id and
    requested_ts for choosing between copies.  Only the struct named by the
    page's ``price`` is read."""
    e = pages.select("page_id", "requested_ts", normalize_instrument(F.col("instrument")).alias("symbol"),
                     "granularity", "price", F.explode("candles").alias("c"))
    comp = F.when(F.col("price") == "M", "mid").when(F.col("price") == "B", "bid")
    ohlc = F.when(F.col("price") == "M", F.col("c.mid")).otherwise(F.col("c.bid"))
    ts = iso_time(F.col("c.time"))
    return e.select(
        "symbol", "granularity", comp.alias("component"), ts.alias("ts"),
        add_seconds(ts, _granularity_seconds(F.col("granularity"))).alias("end_ts"),
        *[F.trim(ohlc.getField(k)).try_cast("double").alias(n)
          for k, n in (("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"))],
        F.col("c.volume").alias("volume"), F.coalesce(F.col("c.complete"), F.lit(False)).alias("complete"),
        "requested_ts", "page_id").filter(F.col("ts").isNotNull() & F.col("component").isNotNull())


def best_copies(rows: DataFrame) -> DataFrame:
    """One row per bar key: complete first, then higher volume, later
    request, higher page id."""
    w = Window.partitionBy(*HISTORY_KEY).orderBy(
        F.col("complete").desc(), F.col("volume").desc_nulls_last(), F.col("requested_ts").desc_nulls_last(),
        F.col("page_id").desc_nulls_last())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def backfill(pages: DataFrame) -> DataFrame:
    """Overlapping pages combined into one history."""
    return best_copies(candle_rows(pages)).select(*HISTORY_COLUMNS)


def write_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a history partitioned by symbol and granularity."""
    (history.repartition("symbol", "granularity", "component")
     .sortWithinPartitions("component", "ts")
     .write.mode(mode).partitionBy("symbol", "granularity").parquet(path))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    d = spark.read.parquet(path)
    return d.select(*HISTORY_COLUMNS, "requested_ts", "page_id")


def merge_pages(spark: SparkSession, history_path: str, batch_pages: DataFrame) -> None:
    """Upsert a batch of candle pages into the stored history.

    Only the (symbol, granularity) partitions the batch touches are read,
    merged under the best-copy rule and rewritten (dynamic partition
    overwrite); other partitions are left alone.  The stored rows keep the
    request time and page id of their source, so the rule gives the same
    answer whatever the batch split, and re-applying a batch changes nothing.
    The merged rows are checkpointed before the overwrite so the write never
    reads the files it replaces.
    """
    batch = candle_rows(batch_pages)
    if not _exists(spark, history_path):
        best_copies(batch).select(*HISTORY_COLUMNS, "requested_ts", "page_id") \
            .write.mode("errorifexists").partitionBy("symbol", "granularity").parquet(history_path)
        return
    touched = batch.select("symbol", "granularity").distinct()
    current = _stored_rows(spark, history_path).join(touched, ["symbol", "granularity"], "left_semi")
    merged = best_copies(current.unionByName(batch.select(*HISTORY_COLUMNS, "requested_ts", "page_id"))) \
        .checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol", "granularity").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_history(history: DataFrame, folder: str) -> tuple[str, str]:
    """Write a history as JSON records and as CSV with a header, timestamps
    as ISO-8601 UTC with microseconds; returns the two paths."""
    json_path, csv_path = os.path.join(folder, "json"), os.path.join(folder, "csv")
    history.write.mode("errorifexists").option("timestampFormat", ISO_MICROS).json(json_path)
    history.write.mode("errorifexists").option("header", True).option("timestampFormat", ISO_MICROS).csv(csv_path)
    return json_path, csv_path


def read_exported_json(spark: SparkSession, json_path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", ISO_MICROS).json(json_path)
