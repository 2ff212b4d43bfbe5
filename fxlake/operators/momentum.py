"""Momentum streaks: every third consecutive ask move beyond a threshold in
one direction.

move = ask_pts minus the previous tick's; class = +1 above ``min_pts``,
-1 below ``-min_pts``, else 0.  A run is a maximal stretch of ticks with the
same non-zero class; its 3rd, 6th, 9th ... tick fires.

The scan is split by (symbol, time bucket) like :mod:`fxlake.operators.sequence`.
A run that crosses bucket edges is stitched with a per-bucket summary table
(one row per symbol-bucket): each bucket reports whether all of its ticks
continue the run it inherits, and the length of its last run.  A running
sum over that small table gives every bucket the length of the run it
inherits, so positions are exact however long a run is.

Only ticks that moved beyond the threshold can be in a run that fires.  They
are stored once their moves are known, so runs are followed over them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.sequence import DEFAULT_BUCKET_SECONDS, lags_across_buckets
from fxlake.sources.tables import landed


def _cls(move):
    return F.when(move > F.col("_min"), 1).when(move < -F.col("_min"), -1).otherwise(0)


def momentum_streaks(ticks: DataFrame, min_pts: int = 50, n: int = 3,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The ticks that moved beyond ``min_pts``, with ``cls`` (move class), ``run_pos``
    (1-based position in its run), ``fire`` (run_pos a multiple of n) and
    ``ask_lag{n}`` / ``ask_pts_lag1``."""
    d = lags_across_buckets(ticks, ["ask_pts", "ask"], n, bucket_seconds=bucket_seconds, keep_bucket=True)
    d = d.withColumn("_min", F.lit(min_pts))
    d = d.withColumn("cls", _cls(F.col("ask_pts") - F.col("ask_pts_lag1"))) \
        .withColumn("_cls_prev", F.when(F.col("ask_pts_lag2").isNotNull(),
                                        _cls(F.col("ask_pts_lag1") - F.col("ask_pts_lag2"))))
    # a tick goes on with a run only when the tick just before it is in that run, so it moved too
    d = landed(d.filter("cls <> 0"), "moves")
    w = Window.partitionBy("symbol", "_b").orderBy("ts", "quote_id")
    new_run = F.when(F.col("_cls_prev").isNull() | (F.col("cls") != F.col("_cls_prev")), 1).otherwise(0)
    d = d.withColumn("_run", F.sum(new_run).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("_pos", F.row_number().over(Window.partitionBy("symbol", "_b", "_run").orderBy("ts", "quote_id")))

    # per-bucket summary: does every move continue the inherited run, and the
    # length of the bucket's last run
    summ = d.groupBy("symbol", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_run").alias("_maxrun"),
        F.max_by("_pos", F.col("_rn")).alias("_trail"))
    summ = summ.withColumn("_all", F.col("_maxrun") == 0)
    summ = summ.withColumn("_a", F.when(F.col("_all"), F.col("_n")).otherwise(F.col("_trail")))
    wb = Window.partitionBy("symbol").orderBy("_b")
    summ = summ.withColumn("_grp", F.sum(F.when(F.col("_all"), 0).otherwise(1))
                           .over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    summ = summ.withColumn("_end_len", F.sum("_a").over(
        Window.partitionBy("symbol", "_grp").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    summ = summ.withColumn("_in_len", F.coalesce(F.lag("_end_len").over(wb), F.lit(0)))

    d = d.join(summ.select("symbol", "_b", "_in_len"), ["symbol", "_b"], "left")
    pos = F.when(F.col("_run") == 0, F.col("_in_len") + F.col("_pos")).otherwise(F.col("_pos"))
    d = d.withColumn("run_pos", pos.cast("bigint"))
    d = d.withColumn("fire", F.col("run_pos") % n == 0)
    return d.drop("_min", "_cls_prev", "_run", "_pos", "_in_len", "_b", "_rn")
