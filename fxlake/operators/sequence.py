"""Ordered scans over ticks without a per-symbol window.

``lag`` over a symbol's whole tick history would send every tick of a busy
symbol to one task.  Here the window is partitioned by (symbol, time bucket)
and values that cross a bucket edge come from a small per-bucket table: each
bucket keeps its last ``n`` rows, and a window over that table (one row per
symbol-bucket) carries them into the next non-empty bucket.  Results equal a
plain per-symbol ``lag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.times import floor_time

DEFAULT_BUCKET_SECONDS = 300


def lags_across_buckets(df: DataFrame, cols, n: int = 1, key: str = "symbol", time_col: str = "ts",
                        tie_col: str = "quote_id", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        keep_bucket: bool = False) -> DataFrame:
    """Add ``{col}_lag{k}`` for k = 1..n: the value k rows earlier in
    (time_col, tie_col) order within ``key``; null before the first row.

    With ``keep_bucket`` the helper columns ``_b`` (bucket start) and
    ``_rn`` (1-based position in the bucket) are kept for further scans.
    """
    cols = list(cols)
    b = floor_time(F.col(time_col), bucket_seconds)
    d = df.withColumn("_b", b)
    w = Window.partitionBy(key, "_b").orderBy(time_col, tie_col)
    wall = Window.partitionBy(key, "_b")
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(wall))
    for c in cols:
        for k in range(1, n + 1):
            d = d.withColumn(f"_in_{c}_{k}", F.lag(c, k).over(w))

    tail_struct = F.struct(F.col(time_col).alias("t"), F.col(tie_col).alias("i"),
                           *[F.col(c).alias(c) for c in cols])
    tails = d.filter(F.col("_rn") > F.col("_cnt") - n).groupBy(key, "_b").agg(
        F.sort_array(F.collect_list(tail_struct)).alias("_tail"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(-n, -1)
    carry = tails.select(key, "_b", F.flatten(F.collect_list("_tail").over(wb)).alias("_all"))
    carry = carry.select(key, "_b", F.slice(F.col("_all"), F.greatest(F.size("_all") - n + 1, F.lit(1)),
                                            n).alias("_carry"))
    d = d.join(carry, [key, "_b"], "left")
    m = F.size("_carry")
    for c in cols:
        for k in range(1, n + 1):
            idx = m - (F.lit(k) - F.col("_rn"))
            from_carry = F.when((F.col("_rn") <= k) & (idx >= 1),
                                F.element_at("_carry", idx.cast("int")).getField(c))
            d = d.withColumn(f"{c}_lag{k}", F.when(F.col("_rn") > k, F.col(f"_in_{c}_{k}"))
                             .otherwise(from_carry))
    drop = [f"_in_{c}_{k}" for c in cols for k in range(1, n + 1)] + ["_carry", "_cnt"]
    if not keep_bucket:
        drop += ["_b", "_rn"]
    return d.drop(*drop)
