"""First time a price reaches one of two levels.

Replaying every order against all later ticks would multiply orders with
ticks.  Instead the least and greatest closing price of every five minutes,
and of every day, are kept per symbol.  They tell the first day, and in it the
first five minutes, that can reach a level, and only the ticks of that bucket
(and of the one the order falls in) are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.times import floor_time, order_key
from fxlake.sources.tables import landed

BUCKET_SECONDS = 300
SPAN = ("low_bid", "high_bid", "low_ask", "high_ask")


def _reaches(side: Column, low: Column, high: Column, span: Column) -> Column:
    """Whether a span of prices holds one at or beyond a level.

    Longs close at the bid, shorts at the ask.
    """
    return F.when(side > 0, (span["high_bid"] >= high) | (span["low_bid"] <= low)).otherwise((span["high_ask"] >= high) | (span["low_ask"] <= low))


def price_spans(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price spans of each symbol's days, and of the five-minute buckets of each day.

    Both come as sorted lists: ``days`` (one entry per day of history) by
    symbol, ``buckets`` (288 at most) by symbol and day.  The buckets are stored, as several steps read them.
    """
    by_bucket = ticks.groupBy("symbol", floor_time(F.col("ts"), BUCKET_SECONDS).alias("at")).agg(
        F.min("bid_pts").alias("low_bid"), F.max("bid_pts").alias("high_bid"), F.min("ask_pts").alias("low_ask"), F.max("ask_pts").alias("high_ask"))
    buckets = landed(by_bucket.groupBy("symbol", F.to_date("at").alias("day")).agg(F.sort_array(F.collect_list(F.struct("at", *SPAN))).alias("buckets")), "price-spans")
    edges = [F.array_min(F.col(f"buckets.{c}")).alias(c) if c.startswith("low") else F.array_max(F.col(f"buckets.{c}")).alias(c) for c in SPAN]
    days = buckets.select("symbol", F.struct("day", *edges).alias("span")).groupBy("symbol").agg(F.sort_array(F.collect_list("span")).alias("days"))
    return days, buckets


def first_crossing(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """The price in points at which each order closes: ``order`` and ``close_pts``.

    ``orders`` has a unique ``order``, ``symbol``, ``ts``, ``side``, ``low_pts``
    and ``high_pts``.  An order closes at its symbol's first tick after ``ts``
    (by time, then quote id) whose closing price is at ``high_pts`` or above, or at ``low_pts`` or below.
    Orders that never close give no row.
    """
    days, buckets = price_spans(ticks)
    own = floor_time(F.col("ts"), BUCKET_SECONDS)
    asked = orders.select("order", "symbol", "ts", "side", "low_pts", "high_pts", own.alias("own"), F.to_date("ts").alias("day"))
    reaches = lambda span: _reaches(F.col("side"), F.col("low_pts"), F.col("high_pts"), span)
    later = lambda spans: F.filter(spans, lambda b: (b["at"] > F.col("own")) & reaches(b))
    same_day = asked.join(buckets, ["symbol", "day"], "left").withColumn("at", F.get(later(F.col("buckets")), 0)["at"]).drop("buckets")
    found_day = F.get(F.filter("days", lambda d: (d["day"] > F.col("day")) & reaches(d)), 0)["day"]
    other_day = same_day.where("at is null").drop("at").join(days, "symbol").withColumn("next", found_day).where("next is not null").drop("days", "day")
    other_day = other_day.withColumnRenamed("next", "day").join(buckets, ["symbol", "day"]).withColumn("at", F.get(later(F.col("buckets")), 0)["at"])
    columns = ["order", "symbol", "ts", "side", "low_pts", "high_pts"]
    wanted = asked.select(*columns, F.col("own").alias("at")).union(same_day.where("at is not null").select(*columns, "at")).union(other_day.select(*columns, "at"))
    # once stored its size is known, so that the ticks are not shuffled to meet a few orders
    wanted = landed(wanted, "crossing-buckets")
    t = ticks.select("symbol", floor_time(F.col("ts"), BUCKET_SECONDS).alias("at"), F.col("ts").alias("tick_ts"), "quote_id", "bid_pts", "ask_pts")
    price = F.when(F.col("side") > 0, F.col("bid_pts")).otherwise(F.col("ask_pts"))
    read = wanted.join(t, ["symbol", "at"]).withColumn("price", price).where("tick_ts > ts and (price >= high_pts or price <= low_pts)")
    return read.groupBy("order").agg(F.min_by("price", order_key(F.col("tick_ts"), F.col("quote_id"))).alias("close_pts"))
