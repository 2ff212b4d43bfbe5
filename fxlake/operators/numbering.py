"""Numbering rows 1, 2, ... in time order without a window over a whole
table or a whole key.

A window with no partition (or partitioned only by a key that may hold a
third of all rows) sends those rows to one task.  Instead rows are counted
per (key, period) -- a table of one row per key and day -- the counts are
turned into running offsets on that small table, and rows are numbered
within their (key, period) and shifted by the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, ts_col: str, out_col: str = "no", period: str = "day",
                    key: str | None = None, tie_col: str | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in (ts_col, tie_col)
    order, per ``key`` when given (ts_col, tie_col must be unique per key)."""
    keys = [key] if key else []
    d = df.withColumn("_p", F.date_trunc(period, F.col(ts_col)))
    counts = d.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_n"))
    wo = (Window.partitionBy(*keys) if keys else Window).orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(*keys, "_p", (F.sum("_n").over(wo) - F.col("_n")).alias("_off"))
    order = [ts_col] + ([tie_col] if tie_col else [])
    w = Window.partitionBy(*keys, "_p").orderBy(*order)
    return d.join(offsets, keys + ["_p"]).withColumn(
        out_col, (F.row_number().over(w) + F.col("_off")).cast("bigint")).drop("_p", "_off")


def running_max_in_order(df: DataFrame, value_col: str, out_col: str, ts_col: str, key: str,
                         tie_col: str | None = None, period: str = "day") -> DataFrame:
    """Add ``out_col`` = greatest non-null ``value_col`` over the key's rows
    up to and including this one, carried across periods through a small
    per-(key, period) table."""
    d = df.withColumn("_p", F.date_trunc(period, F.col(ts_col)))
    order = [ts_col] + ([tie_col] if tie_col else [])
    w = Window.partitionBy(key, "_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.max(value_col).over(w))
    per = d.groupBy(key, "_p").agg(F.max(value_col).alias("_pm"))
    wp = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(key, "_p", F.max("_pm").over(wp).alias("_carry"))
    return d.join(carry, [key, "_p"], "left").withColumn(
        out_col, F.greatest(F.col("_in"), F.col("_carry"))).drop("_p", "_in", "_carry")
