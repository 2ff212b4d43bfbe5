"""Resampling ticks into OHLC bars.

All requested granularities and price components come out of one
aggregation: each tick is expanded once per granularity, aggregated by
(symbol, granularity, bucket) and unpivoted into one row per component.
A single granularity is aggregated map-side before its shuffle.  For several,
short buckets often hold one tick, which would be shuffled once for each
granularity; there the ticks are shuffled once, by symbol and a span that
buckets of every granularity fit into, and expanded after that.  First and last ticks are picked with
``min_by``/``max_by`` on a single exact decimal (ts, quote_id) key, which
keeps the plan a hash aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.times import add_seconds, floor_time, order_key

GRANULARITY_SECONDS = {"S5": 5, "M1": 60, "M5": 300, "H1": 3600, "H8": 28800}
COMPONENTS = ("bid", "ask", "mid")
BAR_COLUMNS = ["symbol", "granularity", "component", "ts", "end_ts", "open", "high", "low",
               "close", "volume", "complete"]


def _component_price(component: str, prefix: str = ""):
    """(price, twice-points) of a component from bid/ask columns."""
    bid, ask = F.col(f"{prefix}bid"), F.col(f"{prefix}ask")
    bid_pts, ask_pts = F.col(f"{prefix}bid_pts"), F.col(f"{prefix}ask_pts")
    if component == "mid":
        return (bid + ask) / 2, bid_pts + ask_pts
    if component == "bid":
        return bid, bid_pts * 2
    return ask, ask_pts * 2


def resample(ticks: DataFrame, granularities=tuple(GRANULARITY_SECONDS), components=COMPONENTS,
             cutoff=None) -> DataFrame:
    """OHLC bars with tick counts per (symbol, granularity, component, bucket).

    Buckets are half-open [ts, end_ts) aligned to the UTC epoch; empty buckets
    give no row.  Besides the double prices each bar carries ``open2``,
    ``high2``, ``low2`` and ``close2``: the prices in half-points (twice the
    points), exact integers for threshold and direction tests; for ``mid``
    this is bid_pts + ask_pts.

    ``complete`` is ``end_ts <= cutoff`` where ``cutoff`` is a timestamp
    column or literal; without one it is left null for the caller.
    """
    grans = F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), F.lit(GRANULARITY_SECONDS[g]).alias("sec"))
        for g in granularities]))
    span = floor_time(F.col("ts"), math.lcm(*[GRANULARITY_SECONDS[g] for g in granularities]))
    base = ticks.select("symbol", "ts", "quote_id", "bid", "ask", "bid_pts", "ask_pts", span.alias("_span"))
    if len(granularities) > 1:
        base = base.repartition("symbol", "_span")
    base = base.select("symbol", "_span", "ts", "bid", "ask", "bid_pts", "ask_pts",
                       order_key(F.col("ts"), F.col("quote_id")).alias("_k"), grans.alias("_g"))
    base = base.select("*", F.col("_g.granularity").alias("granularity"), F.col("_g.sec").alias("sec"),
                       floor_time(F.col("ts"), F.col("_g.sec")).alias("bucket"))
    # the first and last tick are picked once (four values each); every
    # component's open and close are derived from them after the shuffle
    aggs = [F.count(F.lit(1)).alias("volume")]
    for edge, pick in (("first_", F.min_by), ("last_", F.max_by)):
        aggs += [pick(F.col(v), F.col("_k")).alias(edge + v) for v in ("bid", "ask", "bid_pts", "ask_pts")]
    for c in components:
        price, twice = _component_price(c)
        aggs += [F.max(price).alias(f"{c}_high"), F.min(price).alias(f"{c}_low"),
                 F.max(twice).alias(f"{c}_high2"), F.min(twice).alias(f"{c}_low2")]
    agg = base.groupBy("symbol", "_span", "granularity", "sec", "bucket").agg(*aggs)

    def comp_struct(c):
        o, o2 = _component_price(c, "first_")
        cl, cl2 = _component_price(c, "last_")
        return F.struct(F.lit(c).alias("component"), o.alias("open"), F.col(f"{c}_high").alias("high"),
                        F.col(f"{c}_low").alias("low"), cl.alias("close"), o2.alias("open2"),
                        F.col(f"{c}_high2").alias("high2"), F.col(f"{c}_low2").alias("low2"), cl2.alias("close2"))
    comp = F.explode(F.array(*[comp_struct(c) for c in components])).alias("_c")
    out = agg.select("symbol", "granularity", "sec", "bucket", "volume", comp)
    end_ts = add_seconds(F.col("bucket"), F.col("sec"))
    complete = (end_ts <= cutoff) if cutoff is not None else F.lit(None).cast("boolean")
    return out.select(
        "symbol", "granularity", F.col("_c.component").alias("component"),
        F.col("bucket").alias("ts"), end_ts.alias("end_ts"),
        F.col("_c.open").alias("open"), F.col("_c.high").alias("high"),
        F.col("_c.low").alias("low"), F.col("_c.close").alias("close"),
        F.col("volume").cast("bigint").alias("volume"), complete.alias("complete"),
        F.col("_c.open2").alias("open2"), F.col("_c.high2").alias("high2"),
        F.col("_c.low2").alias("low2"), F.col("_c.close2").alias("close2"))


def roll_up(bars: DataFrame, granularity: str, cutoff=None) -> DataFrame:
    """Longer bars from :func:`resample`'s shorter ones, which must fit into them.

    They equal the bars that resampling the ticks gives, at one row per short bar.
    """
    seconds = GRANULARITY_SECONDS[granularity]
    picks = {"open": F.min_by, "close": F.max_by, "open2": F.min_by, "close2": F.max_by}
    whole = bars.groupBy("symbol", "component", floor_time(F.col("ts"), seconds).alias("start")).agg(
        *[pick(c, "ts").alias(c) for c, pick in picks.items()], *[F.max(c).alias(c) for c in ("high", "high2")],
        *[F.min(c).alias(c) for c in ("low", "low2")], F.sum("volume").alias("volume"))
    end_ts = add_seconds(F.col("start"), seconds)
    named = {"granularity": F.lit(granularity), "ts": F.col("start"), "end_ts": end_ts,
             "complete": end_ts <= cutoff if cutoff is not None else F.lit(None).cast("boolean")}
    return whole.withColumns(named).select(*bars.columns)


def last_tick_time(ticks: DataFrame):
    """Greatest tick time as a scalar subquery for the completeness cutoff.

    The subquery is planned with the query (no action when the plan is
    built) and runs once: a map-side partial max, then one row per task.
    """
    return ticks.agg(F.max("ts")).scalar()
