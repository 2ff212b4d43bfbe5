"""Landing the raw quote log as clean ticks.

Each raw row gets exactly one outcome, the first that applies:
``repeat`` (a second or later copy of a row), ``unknown_symbol``,
``bad_time``, ``bad_price`` (null, empty, non-numeric, NaN or not positive),
``crossed`` (bid above ask) or ``clean``.  Clean rows are the *ticks* every
later job reads, ordered per symbol by (ts, quote_id); the others go to a
quarantine with their reason.

Scale: copies share a ``quote_id``, so removing them is one hash shuffle on
that evenly spread key, with map-side pre-aggregation.  The instrument
dimension is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.prices import to_points
from fxlake.functions.symbols import normalize_instrument
from fxlake.functions.times import epoch_millis, iso_time

TICK_COLUMNS = ["quote_id", "symbol", "ts", "bid", "ask", "bid_pts", "ask_pts",
                "tradeable", "feed", "received_ts"]

OUTCOMES = ("repeat", "unknown_symbol", "bad_time", "bad_price", "crossed", "clean")


PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
#: Points beyond this would not fit a ``bigint``.
MOST_POINTS = 9e18


def _price(text: Column) -> Column:
    """A plain decimal number; null for any other text."""
    return F.when(F.trim(text).rlike(PLAIN_NUMBER), F.trim(text).try_cast("double"))


def _bad_price(p: Column) -> Column:
    return p.isNull() | (p <= 0) | (p * F.coalesce("pts_per_unit", F.lit(1)) > MOST_POINTS)


def parse_quotes(raw: DataFrame, syms: DataFrame, keep=()) -> DataFrame:
    """Parse raw quote rows and give each its ingest outcome (``repeat``
    excluded; copies are judged after de-duplication).

    ``syms`` is the symbol table of :func:`fxlake.sources.instruments.symbols`.
    """
    dim = syms.select(F.col("symbol").alias("_sym"), F.col("digits"), F.col("pts_per_unit"))
    parsed = raw.select(
        "quote_id", "feed", "received_ts", *keep,
        normalize_instrument(F.col("instrument")).alias("_norm"),
        F.coalesce(iso_time(F.col("time")), epoch_millis(F.col("time_msc"))).alias("ts"),
        _price(F.col("bid")).alias("bid"),
        _price(F.col("ask")).alias("ask"),
        F.coalesce(F.col("tradeable"), F.lit(False)).alias("tradeable"),
    ).join(dim, F.col("_norm") == F.col("_sym"), "left")
    outcome = (F.when(F.col("_sym").isNull(), "unknown_symbol")
               .when(F.col("ts").isNull(), "bad_time")
               .when(_bad_price(F.col("bid")) | _bad_price(F.col("ask")), "bad_price")
               .when(F.col("bid") > F.col("ask"), "crossed")
               .otherwise("clean"))
    return parsed.select(
        "quote_id",
        F.col("_sym").alias("symbol"),
        F.col("_norm").alias("instrument"),
        "ts", "bid", "ask",
        to_points(F.when(~_bad_price(F.col("bid")), F.col("bid")), F.col("pts_per_unit")).alias("bid_pts"),
        to_points(F.when(~_bad_price(F.col("ask")), F.col("ask")), F.col("pts_per_unit")).alias("ask_pts"),
        "tradeable", "feed", "received_ts", "digits", "pts_per_unit", *keep,
        outcome.alias("outcome"),
    )


def distinct_quotes(raw: DataFrame) -> DataFrame:
    """One row per quote_id, with the number of copies landed.

    Rows sharing a quote_id are exact copies, so grouping on every column
    gives one row per quote_id; with only grouping keys and a count the
    aggregate stays a hash aggregate (pre-aggregated map-side), where picking
    a representative string column would force a sort-based aggregate.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def clean_and_rejected(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """De-duplicated, parsed quotes with an ``outcome`` column."""
    return parse_quotes(distinct_quotes(raw).drop("copies"), syms)


def clean_ticks(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """The clean ticks: one row per readable quote_id."""
    return clean_and_rejected(raw, syms).filter(F.col("outcome") == "clean").select(*TICK_COLUMNS)


def quarantine(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """Rows that cannot be read, with the reason."""
    return clean_and_rejected(raw, syms).filter(F.col("outcome") != "clean").select(
        "quote_id", "feed", "instrument", "ts", "bid", "ask", "received_ts",
        F.col("outcome").alias("reason"))



def quality_report(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """Raw row counts by ingest outcome per received day and feed.

    late counts rows whose readable ts is more than five minutes before
    received_ts (copies included).
    """
    judged = parse_quotes(distinct_quotes(raw), syms, keep=("copies",))
    late = (F.unix_micros("received_ts") - F.unix_micros("ts")) > F.lit(300_000_000)
    late_n = F.when(late, 1).otherwise(0)
    firsts = judged.select(F.to_date("received_ts").alias("date"), "feed", "outcome",
                           F.lit(1).cast("bigint").alias("rows"), late_n.cast("bigint").alias("late"))
    repeats = judged.filter(F.col("copies") > 1).select(
        F.to_date("received_ts").alias("date"), "feed", F.lit("repeat").alias("outcome"),
        (F.col("copies") - 1).cast("bigint").alias("rows"),
        (late_n * (F.col("copies") - 1)).cast("bigint").alias("late"))
    return firsts.unionByName(repeats).groupBy("date", "feed", "outcome").agg(
        F.sum("rows").alias("rows"), F.sum("late").alias("late"))


def write_ticks(ticks: DataFrame, path: str, mode: str = "append") -> None:
    """Store clean ticks partitioned by UTC date, sorted by (symbol, ts)
    within each file so per-symbol reads skip row groups.

    Range partitioning on (date, symbol, ts) keeps files even in size: a
    busy symbol-day is split over several tasks instead of landing in one.
    """
    (ticks.withColumn("date", F.to_date("ts"))
     .repartitionByRange("date", "symbol", "ts")
     .sortWithinPartitions("date", "symbol", "ts", "quote_id")
     .write.mode(mode).partitionBy("date").parquet(path))


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    (rejected.withColumn("date", F.to_date("received_ts"))
     .write.mode(mode).partitionBy("date").parquet(path))


def unreadable_rows(raw: DataFrame, syms: DataFrame) -> DataFrame:
    """Quotes that cannot be read, every column as received, with the reason; copies count once."""
    received = raw.withColumn("received", F.struct(*raw.columns))
    bad = parse_quotes(received, syms, keep=("received",)).where("outcome <> 'clean'")
    return bad.select("received.*", F.col("outcome").alias("reason")).dropDuplicates(["quote_id"])
