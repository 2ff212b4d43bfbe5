"""Fixed-interval snapshots of several pairs' latest quotes.

A snapshot exists for every UTC bucket of ``every`` seconds holding a tick of
any watched pair.  At a snapshot ending at E, each pair shows its last tick
with ts <= E (a tick exactly at E counts), and null before its first tick.

Work is bounded by the number of buckets, not ticks: ticks are first reduced
to one row per (pair, bucket) by a hash aggregate, then a running ``last``
per pair over the bucket table fills forward.  The long (pair, snapshot)
form is pivoted only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.times import add_seconds, floor_time, latest_fields, order_key


QUOTE_FIELDS = ("ts", "quote_id", "bid", "ask", "bid_pts", "ask_pts", "tradeable")


def closing_quotes(ticks: DataFrame, every: int = 60) -> DataFrame:
    """The ticks that can be a symbol's latest one at a whole multiple of ``every`` seconds.

    Of each bucket these are the last tick at its very start and the last one after that, so a
    lookup for such a time gives the same quote here as among all ticks, whether or not that time itself counts.
    """
    start = floor_time(F.col("ts"), every)
    last = ticks.groupBy("symbol", start.alias("_start"), (F.col("ts") == start).alias("_at_start")).agg(
        *latest_fields(QUOTE_FIELDS, order_key(F.col("ts"), F.col("quote_id"))))
    return last.select("symbol", *QUOTE_FIELDS)


def snapshot_quotes(ticks: DataFrame, pairs, every: int = 5) -> DataFrame:
    """Long form: one row per (snapshot, pair) with the pair's latest quote.

    Columns: snap_ts (bucket start), snap_end, symbol, ts (the quote's time),
    quote_id, bid, ask, bid_pts, ask_pts, tradeable -- quote columns null
    before the pair's first tick.
    """
    pairs = list(pairs)
    t = ticks.filter(F.col("symbol").isin(pairs))
    snaps = t.select(add_seconds(floor_time(F.col("ts"), every), every).alias("_e")).distinct()
    # the smallest snapshot end at or after the tick: ceil(ts / every) * every
    fl = floor_time(F.col("ts"), every)
    ceil_end = F.when(fl == F.col("ts"), F.col("ts")).otherwise(add_seconds(fl, every))
    fields = ["ts", "quote_id", "bid", "ask", "bid_pts", "ask_pts", "tradeable"]
    per_end = t.groupBy("symbol", ceil_end.alias("_e")).agg(
        *latest_fields(fields, order_key(F.col("ts"), F.col("quote_id")))) \
        .select("symbol", "_e", F.struct(*fields).alias("_q"))
    grid = snaps.select("_e", F.explode(F.array(*[F.lit(p) for p in pairs])).alias("symbol"))
    q_type = per_end.schema["_q"].dataType
    w = Window.partitionBy("symbol").orderBy("_e", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.select("symbol", "_e", F.lit(1).alias("_kind"), F.lit(None).cast(q_type).alias("_q")) \
        .unionByName(per_end.select("symbol", "_e", F.lit(0).alias("_kind"), "_q")) \
        .select("symbol", "_e", "_kind", F.last("_q", ignorenulls=True).over(w).alias("_q")) \
        .filter(F.col("_kind") == 1)
    return filled.select(add_seconds(F.col("_e"), -every).alias("snap_ts"), F.col("_e").alias("snap_end"),
                         "symbol", "_q.ts", "_q.quote_id", "_q.bid", "_q.ask", "_q.bid_pts", "_q.ask_pts",
                         "_q.tradeable")


def with_moves(snaps: DataFrame) -> DataFrame:
    """Per pair, ask and ask_pts minus the previous snapshot's (null on the
    first snapshot or where either is null)."""
    w = Window.partitionBy("symbol").orderBy("snap_end")
    return snaps.withColumn("move_pts", F.col("ask_pts") - F.lag("ask_pts").over(w)) \
        .withColumn("ask_move", F.col("ask") - F.lag("ask").over(w))
