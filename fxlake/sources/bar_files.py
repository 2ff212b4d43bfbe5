"""Terminal bar fetches and exported minute-bar files as typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.times import add_seconds, epoch_seconds

TIMEFRAME_SECONDS = {"M1": 60, "M5": 300, "H1": 3600, "H4": 14400}
TERMINAL_BAR_COLUMNS = ["symbol", "timeframe", "ts", "end_ts", "open", "high", "low", "close", "tick_volume",
                        "spread", "complete", "fetched_ts"]
EXPORT_COLUMNS = ["symbol", "ts", "date", "open", "high", "low", "close", "volume", "spread"]


def _seconds(col, table):
    out = F.lit(None).cast("bigint")
    for k, s in table.items():
        out = F.when(col == k, F.lit(s)).otherwise(out)
    return out


def terminal_bars(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """Latest fetched version of each terminal bar.

    Fetches overlap, so one bar repeats; the copy with the latest fetch wins
    (then larger tick volume, then larger close).  A bar is complete when it
    ended by the time of that fetch.
    """
    dim = syms.select(F.col("alias").alias("_name"), F.col("symbol").alias("_symbol"))
    d = raw.join(dim, F.upper(F.trim(F.col("symbol"))) == F.col("_name"))
    ts = epoch_seconds(F.col("time"))
    d = d.select(F.col("_symbol").alias("symbol"), "timeframe", ts.alias("ts"),
                 add_seconds(ts, _seconds(F.col("timeframe"), TIMEFRAME_SECONDS)).alias("end_ts"),
                 "open", "high", "low", "close", "tick_volume", "spread", "fetched_ts")
    w = Window.partitionBy("symbol", "timeframe", "ts").orderBy(
        F.col("fetched_ts").desc(), F.col("tick_volume").desc(), F.col("close").desc())
    d = d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return d.withColumn("complete", F.col("end_ts") <= F.col("fetched_ts")).select(*TERMINAL_BAR_COLUMNS)


def export_bars(raw: DataFrame, syms: DataFrame, bucket: str = "day") -> DataFrame:
    """Exported minute bars, one per (symbol, ts), null prices filled forward.

    The symbol is the file name's text before ``_M1_``.  Copies of a minute in
    several files keep the greatest file name, then line number.  Each null
    price takes the symbol's nearest earlier non-null value of that column.

    The fill is split by (symbol, ``bucket``): each bucket's last non-null
    values are carried across buckets on a small per-bucket table, so no
    window spans a symbol's whole history.
    """
    dim = syms.select(F.col("alias").alias("_name"), F.col("symbol").alias("_symbol"))
    name = F.regexp_extract(F.col("file_name"), r"([^/\\]+)_M1_[^/\\]*$", 1)
    text = F.concat(F.regexp_replace(F.trim(F.col("bar_date")), r"\.", "-"), F.lit(" "), F.trim(F.col("bar_time")))
    ts = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    d = raw.select(name.alias("_n"), ts.alias("ts"), "file_name", "line_no", "open", "high", "low", "close",
                   F.col("tickvol").alias("volume"), "spread") \
        .join(dim, F.upper(F.col("_n")) == F.col("_name")) \
        .filter(F.col("ts").isNotNull()).withColumnRenamed("_symbol", "symbol")
    w = Window.partitionBy("symbol", "ts").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    d = d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    d = fill_forward(d, ["open", "high", "low", "close"], bucket)
    return d.withColumn("date", F.to_date("ts")).select(*EXPORT_COLUMNS)


def fill_forward(df: DataFrame, cols, bucket: str = "day", key: str = "symbol", order: str = "ts") -> DataFrame:
    """Replace nulls with the nearest earlier non-null value of the same
    column within ``key``; leading nulls stay; no rows are added."""
    d = df.withColumn("_b", F.date_trunc(bucket, F.col(order)))
    w = Window.partitionBy(key, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        d = d.withColumn(f"_f_{c}", F.last(c, ignorenulls=True).over(w))
    # last non-null value of each column per bucket, carried to later buckets
    per_bucket = d.groupBy(key, "_b").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_l_{c}")
                                            for c in cols])
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", *[F.last(f"_l_{c}", ignorenulls=True).over(wb).alias(f"_c_{c}")
                                           for c in cols])
    d = d.join(carry, [key, "_b"], "left")
    for c in cols:
        d = d.withColumn(c, F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}")))
    return d.drop("_b", *[f"_f_{c}" for c in cols], *[f"_c_{c}" for c in cols])


def write_bars_by_date(bars: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store bars partitioned by date so a one-day read opens one folder."""
    (bars.repartition("date").sortWithinPartitions("symbol", "ts")
     .write.mode(mode).partitionBy("date").parquet(path))


def read_day(spark, path: str, day: str) -> DataFrame:
    """One UTC day [day 00:00, next day 00:00) of stored bars; the date
    filter prunes every other partition."""
    start = F.to_timestamp(F.lit(day))
    end = F.to_timestamp(F.date_add(F.lit(day).cast("date"), 1))
    return spark.read.parquet(path).filter(F.col("date") == F.lit(day).cast("date")) \
        .filter((F.col("ts") >= start) & (F.col("ts") < end))
