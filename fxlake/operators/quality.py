"""Spread and feed-latency measures over clean ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.prices import POINTS_PER_PIP

LATE_AFTER_MS = 300_000
PERCENTILE_ACCURACY = 10_000


def spread_gate(ticks: DataFrame, max_pips: int = 2) -> DataFrame:
    """GO when tradeable and the spread is strictly below ``max_pips``;
    SKIP when wider; CLOSED when not tradeable."""
    spread = F.col("ask_pts") - F.col("bid_pts")
    gate = (F.when(~F.col("tradeable"), "CLOSED")
            .when(spread < max_pips * POINTS_PER_PIP, "GO")
            .otherwise("SKIP"))
    return ticks.withColumn("spread_pts", spread).withColumn("gate", gate)


def latency_ms(ticks: DataFrame) -> DataFrame:
    """received_ts - ts in whole milliseconds, truncated toward zero."""
    diff = F.unix_micros("received_ts") - F.unix_micros("ts")
    return ticks.withColumn("latency_ms", (diff / 1000).cast("bigint"))


def spread_history(ticks: DataFrame) -> DataFrame:
    spread = F.col("ask_pts") - F.col("bid_pts")
    return ticks.groupBy("symbol", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min(spread).alias("min_spread_pts"),
        F.avg(spread).alias("mean_spread_pts"),
        F.max(spread).alias("max_spread_pts"))


def percentiles(df: DataFrame, keys, value: str, qs, names) -> DataFrame:
    """Exact count and approximate quantiles (values present in the group,
    rank error below 1/accuracy of the count) per key."""
    pct = F.percentile_approx(value, list(qs), PERCENTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("ticks"), pct.alias("_p"))
    return out.select(*keys, "ticks", *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def spread_quality_daily(gated: DataFrame) -> DataFrame:
    return gated.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("gate") == "GO", 1)).alias("go"),
        F.count(F.when(F.col("gate") == "SKIP", 1)).alias("skip"),
        F.count(F.when(F.col("gate") == "CLOSED", 1)).alias("closed"),
        (F.avg("spread_pts") / POINTS_PER_PIP).alias("mean_spread_pips"))


def feed_latency(ticks: DataFrame) -> DataFrame:
    t = latency_ms(ticks)
    return t.groupBy("feed", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("latency_ms") > LATE_AFTER_MS, 1)).alias("late_ticks"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))
