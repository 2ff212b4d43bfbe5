"""Jobs over the quote log: landing, quality, spreads, latencies and
per-symbol tick views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import round_even
from fxlake.functions.symbols import group_predicate
from fxlake.operators import quality
from fxlake.operators.sequence import lags_across_buckets
from fxlake.functions.times import latest_fields, order_key
from fxlake.sources import quotes as q
from fxlake.sources.instruments import lookup, read_symbols
from fxlake.sources.tables import read_raw

TICK_OUT = ["quote_id", "symbol", "ts", "bid", "ask", "bid_pts", "ask_pts", "tradeable", "feed", "received_ts"]


def symbols_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol table, broadcast when its checked size allows."""
    return lookup(spark, data_dir)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ticks of a landing folder (see :mod:`fxlake.sources.quotes`)."""
    return q.clean_ticks(read_raw(spark, data_dir, "fx_quotes"), symbols_dim(spark, data_dir))


def quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quote rows *without* removing landed copies.

    Copies share quote_id, time and prices, so every rule that picks a
    latest or earliest quote, or a maximum or minimum price, gives the same
    answer on these rows as on the clean ticks -- without the shuffle that
    removes copies from the whole log.  Counts and sums need :func:`ticks`.
    """
    judged = q.parse_quotes(read_raw(spark, data_dir, "fx_quotes"), symbols_dim(spark, data_dir))
    return judged.filter(F.col("outcome") == "clean").select(*q.TICK_COLUMNS)


def tick_cutoff(spark: SparkSession, data_dir: str):
    """Time of the last clean tick (a literal), read without de-duplication."""
    from fxlake.operators.bars import last_tick_time
    return last_tick_time(quote_rows(spark, data_dir))


def ingest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument dimension with both spellings, digits, point and pip sizes."""
    return read_symbols(spark, data_dir)


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed ticks, one per readable quote (bad rows go to
    :func:`fxlake.sources.quotes.quarantine`)."""
    return ticks(spark, data_dir).select(*TICK_OUT)


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote rows by ingest outcome per received day and feed."""
    return q.quality_report(read_raw(spark, data_dir, "fx_quotes"), symbols_dim(spark, data_dir))


def spread_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """GO / SKIP / CLOSED for every clean tick (two-pip limit)."""
    return quality.spread_gate(ticks(spark, data_dir)).select("quote_id", "symbol", "ts", "spread_pts", "gate")


def spread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum spread per symbol and UTC hour."""
    return quality.spread_history(ticks(spark, data_dir))


def spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 spread per symbol and UTC day."""
    t = ticks(spark, data_dir).select("symbol", F.to_date("ts").alias("date"),
                                      (F.col("ask_pts") - F.col("bid_pts")).alias("spread_pts"))
    return quality.percentiles(t, ["symbol", "date"], "spread_pts", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def spread_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily GO / SKIP / CLOSED counts and mean spread in pips per symbol."""
    return quality.spread_quality_daily(quality.spread_gate(ticks(spark, data_dir)))


def quote_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and lateness per feed and UTC hour."""
    return quality.feed_latency(ticks(spark, data_dir))


def feed_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p99 latency per feed and UTC day."""
    t = quality.latency_ms(ticks(spark, data_dir)).select("feed", F.to_date("ts").alias("date"), "latency_ms")
    return quality.percentiles(t, ["feed", "date"], "latency_ms", (0.5, 0.99), ("p50", "p99"))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bid and ask of every symbol (greatest (ts, quote_id))."""
    t = quote_rows(spark, data_dir)
    k = order_key(F.col("ts"), F.col("quote_id"))
    return t.groupBy("symbol").agg(*latest_fields(["ts", "quote_id", "bid", "ask", "tradeable"], k))


def tokyo_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mid bars on the Tokyo calendar day, labelled yyyy/MM/dd."""
    t = ticks(spark, data_dir)
    mid = (F.col("bid") + F.col("ask")) / 2
    k = order_key(F.col("ts"), F.col("quote_id"))
    tokyo_date = F.to_date(F.from_utc_timestamp("ts", "Asia/Tokyo"))
    out = t.groupBy("symbol", tokyo_date.alias("tokyo_date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.min_by(mid, k).alias("open"), F.max(mid).alias("high"),
        F.min(mid).alias("low"), F.max_by(mid, k).alias("close"))
    return out.select("symbol", "tokyo_date", F.date_format("tokyo_date", "yyyy/MM/dd").alias("label"),
                      "ticks", "open", "high", "low", "close")


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick counts per instrument for every day of the quoted period, zeros
    included, with a weekend flag."""
    t = ticks(spark, data_dir)
    counts = t.groupBy("symbol", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("ticks"))
    span = t.agg(F.min(F.to_date("ts")).alias("a"), F.max(F.to_date("ts")).alias("b")).first()
    syms = read_symbols(spark, data_dir).select("symbol")
    if span["a"] is None:
        return syms.select("symbol", F.lit(None).cast("date").alias("date"), F.lit(0).cast("bigint").alias("ticks"),
                           F.lit(None).cast("boolean").alias("weekend")).limit(0)
    days = syms.select("symbol", F.explode(F.sequence(F.lit(span["a"]), F.lit(span["b"]))).alias("date"))
    return days.join(counts, ["symbol", "date"], "left").select(
        "symbol", "date", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        F.dayofweek("date").isin(1, 7).alias("weekend"))


def select_symbols(spark: SparkSession, data_dir: str, group: str = "*JPY,!TRY*,!ZAR*") -> DataFrame:
    """Instruments matching a terminal symbol group such as ``*JPY,!TRY*``."""
    inst = read_raw(spark, data_dir, "instruments")
    return inst.filter(group_predicate(F.col("name"), group)).select(F.col("alias").alias("symbol"), "name")


def tick_price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask and bid change from the symbol's previous clean tick, rounded to
    its digits; null on the first tick."""
    t = ticks(spark, data_dir)
    d = lags_across_buckets(t.select("quote_id", "symbol", "ts", "ask", "bid"), ["ask", "bid"], 1)
    d = d.join(symbols_dim(spark, data_dir).select("symbol", "digits"), "symbol")
    return d.select("quote_id", "symbol", "ts", "ask",
                    round_even(F.col("ask") - F.col("ask_lag1"), F.col("digits")).alias("ask_diff"),
                    round_even(F.col("bid") - F.col("bid_lag1"), F.col("digits")).alias("bid_diff"))
