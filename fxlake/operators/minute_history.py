"""One minute-bar history from several price sources of different quality.

Every minute keeps the bars of all its sources (one each, so a handful), best
source first.  What a reader sees is the best one; a better source that
arrives later takes its place when it is merged into the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import divide_half_even
from fxlake.sources.tables import landed

#: Best source first.
SOURCES = ("candles", "terminal", "export", "quotes")
PRICES = ("open", "high", "low", "close")
#: Closes are compared in thousandths of a point, which leaves no float noise.
PARTS_PER_POINT = 1000


def combine(sources: dict[str, DataFrame]) -> DataFrame:
    """``symbol``, ``ts`` and ``bars`` (those of all sources, best first).

    Each source has ``symbol``, ``ts``, the four prices and ``volume``, one row per
    symbol and minute; rows that lack a price don't count.
    """
    parts = [df.where(" and ".join(f"{p} is not null" for p in PRICES)).select(
        "symbol", "ts", F.struct(F.lit(SOURCES.index(name)).alias("rank"), *PRICES, F.col("volume").cast("bigint").alias("volume")).alias("bar"))
        for name, df in sources.items()]
    return reduce(DataFrame.union, parts).groupBy("symbol", "ts").agg(F.sort_array(F.collect_list("bar")).alias("bars"))


def history(combined: DataFrame, dim: DataFrame) -> DataFrame:
    """The best bar of every minute, its source, how many there are and how far their closes lie apart in points."""
    best = F.col("bars")[0]
    parts = F.transform("bars", lambda b: F.round(b["close"] * F.col("pts_per_unit") * PARTS_PER_POINT).cast("bigint"))
    d = combined.join(dim.select("symbol", "pts_per_unit"), "symbol", "left").withColumn("closes", parts)
    gap = divide_half_even(F.array_max("closes") - F.array_min("closes"), PARTS_PER_POINT)
    return d.select("symbol", "ts", *[best[p].alias(p) for p in PRICES], best["volume"].alias("volume"),
                    F.array(*map(F.lit, SOURCES))[best["rank"]].alias("source"), F.size("bars").alias("sources"),
                    F.when(F.size("bars") == 1, 0).otherwise(gap).cast("bigint").alias("close_gap_pts"))


def write_minutes(combined: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store combined minutes by date; a busy date is spread over several files."""
    (combined.withColumn("date", F.to_date("ts")).repartitionByRange("date", "symbol", "ts")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def merge_minutes(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Merge combined minutes into the stored table, rewriting only the dates they touch.

    A source's new bar replaces its stored one.  Merging the same rows again changes nothing.
    """
    arrived = landed(new.select("symbol", "ts", F.col("bars").alias("new"), F.to_date("ts").alias("date")), "new-minutes")
    stored = spark.read.parquet(path).join(arrived.select("date").distinct(), "date", "left_semi").select("symbol", "ts", F.col("bars").alias("old"))
    none = F.array().cast(arrived.schema["new"].dataType)
    both = stored.join(arrived.drop("date"), ["symbol", "ts"], "full").select("symbol", "ts", F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new"))
    kept = F.filter("old", lambda o: ~F.exists("new", lambda n: n["rank"] == o["rank"]))
    write_minutes(landed(both.select("symbol", "ts", F.sort_array(F.concat(kept, F.col("new"))).alias("bars")), "merged-minutes"), path, "overwrite")
