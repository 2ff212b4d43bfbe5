"""Runs of rows, each opened by a marked row.

A window over a key's whole history would put a busy key in one task.  Here
rows are ordered within a day, and a table with one row a day carries the
latest mark into the days after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.sources.tables import landed

MOST_BARS = 5000


def since_mark(rows: DataFrame, keys: list[str], order: str, mark: str) -> DataFrame:
    """``rows`` with ``since``, the ``order`` of the latest marked row up to and including each.

    It is null before a key's first mark.  ``rows`` has ``date``, the day of ``order``, and is
    read twice, so it should be a stored table.
    """
    at = F.when(F.col(mark), F.col(order))
    days = rows.groupBy(*keys, "date").agg(F.max(at).alias("day_mark"))
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "date", F.max("day_mark").over(earlier).alias("carried"))
    inside = F.max(at).over(Window.partitionBy(*keys, "date").orderBy(order))
    return rows.withColumn("since", inside).join(carried, [*keys, "date"]).withColumn("since", F.coalesce("since", "carried")).drop("carried")


def missing_stretches(needed: DataFrame, held: DataFrame, most_bars: int = MOST_BARS) -> DataFrame:
    """The stretches of needed bars that are not held, none longer than ``most_bars`` bars.

    A stretch lasts until a needed bar that is held; times without needed bars
    don't end it.  It is cut every ``most_bars`` bar lengths from its first bar.
    """
    series = ["symbol", "granularity"]
    found = held.select(*series, "ts", F.lit(True).alias("found"))
    bars = landed(needed.join(found, [*series, "ts"], "left").select(
        *series, "ts", "end_ts", F.coalesce("found", F.lit(False)).alias("held"), F.to_date("ts").alias("date")), "needed-bars")
    # stretches that begin before any held bar share one mark
    missing = since_mark(bars, series, "ts", "held").where(~F.col("held")).withColumn("since", F.coalesce("since", F.timestamp_seconds(F.lit(0))))
    days = missing.groupBy(*series, "date", "since").agg(F.min("ts").alias("first"))
    starts = days.withColumn("start", F.min("first").over(Window.partitionBy(*series, "since"))).drop("first")
    length = F.unix_micros("end_ts") - F.unix_micros("ts")
    piece = F.floor((F.unix_micros("ts") - F.unix_micros("start")) / (length * most_bars))
    return missing.join(starts, [*series, "date", "since"]).groupBy(*series, "start", piece.alias("piece")).agg(
        F.min("ts").alias("from_ts"), F.max("end_ts").alias("to_ts"), F.count(F.lit(1)).alias("missing")).drop("start", "piece")
