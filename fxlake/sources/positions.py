"""Landing account snapshots as position rows plus a table of polls.

A flat account has no position rows, so every observed poll is also kept in
a ``polls`` table: that is what tells "flat" from "not observed".

REST trade polls are exploded with their duplicate trade ids removed inside
each row's array (no shuffle).  Terminal snapshots that landed twice share a
``snapshot_id`` and are de-duplicated by a hash shuffle on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.times import epoch_seconds, iso_time

TRADE_POSITION_COLUMNS = ["poll_id", "account_id", "snapshot_ts", "ticket", "symbol", "side", "units",
                          "open_ts", "open_price", "profit"]
TERMINAL_POSITION_COLUMNS = ["snapshot_id", "account_id", "snapshot_ts", "ticket", "symbol", "side",
                             "centilots", "open_ts", "open_price", "price_current", "swap", "profit",
                             "magic", "comment"]


def _first_listing(arr: str, key: str):
    """Array elements whose ``key`` was not listed earlier in the array."""
    return F.expr(f"filter({arr}, (x, i) -> NOT exists(slice({arr}, 1, i), y -> y.{key} <=> x.{key}))")


def trade_positions(polls_raw: DataFrame) -> DataFrame:
    """One row per (poll, trade); a trade id listed twice in a poll keeps its
    first listing.  side = +1 for positive units, else -1."""
    e = polls_raw.select("poll_id", "account_id", "snapshot_ts",
                         F.explode(_first_listing("trades", "id")).alias("t"))
    units = F.trim(F.col("t.currentUnits")).try_cast("double")
    return e.select(
        "poll_id", "account_id", "snapshot_ts",
        F.trim(F.col("t.id")).try_cast("bigint").alias("ticket"),
        F.col("t.instrument").alias("symbol"),
        F.when(units > 0, 1).otherwise(-1).cast("int").alias("side"),
        F.abs(units).cast("bigint").alias("units"),
        iso_time(F.col("t.openTime")).alias("open_ts"),
        F.trim(F.col("t.price")).try_cast("double").alias("open_price"),
        F.trim(F.col("t.unrealizedPL")).try_cast("double").alias("profit"))


def trade_polls(polls_raw: DataFrame) -> DataFrame:
    """Every poll, flat ones included, with whether it listed any trade."""
    return polls_raw.select("poll_id", "account_id", "snapshot_ts",
                            (F.size("trades") == 0).alias("flat"))


def distinct_snapshots(snaps_raw: DataFrame) -> DataFrame:
    """Snapshots that landed more than once count once."""
    return snaps_raw.dropDuplicates(["snapshot_id"])


def terminal_positions(snaps: DataFrame, syms: DataFrame) -> DataFrame:
    """One row per position of each observed snapshot (a null list is not
    observed; an empty list is flat).  Types other than 0 (buy) and 1 (sell)
    are dropped, as are the terminal's bookkeeping fields."""
    e = snaps.filter(F.col("positions").isNotNull()).select(
        "snapshot_id", "account_id", "snapshot_ts", F.explode("positions").alias("p"))
    e = e.filter(F.col("p.type").isin(0, 1))
    dim = syms.select(F.col("alias").alias("_name"), F.col("symbol").alias("_symbol"))
    e = e.join(dim, F.col("p.symbol") == F.col("_name"), "left")
    return e.select(
        "snapshot_id", "account_id", "snapshot_ts", F.col("p.ticket").alias("ticket"),
        F.col("_symbol").alias("symbol"),
        F.when(F.col("p.type") == 0, 1).otherwise(-1).cast("int").alias("side"),
        F.round(F.col("p.volume") * 100).cast("bigint").alias("centilots"),
        epoch_seconds(F.col("p.time")).alias("open_ts"),
        F.col("p.price_open").alias("open_price"), F.col("p.price_current").alias("price_current"),
        F.col("p.swap").alias("swap"), F.col("p.profit").alias("profit"),
        F.col("p.magic").alias("magic"), F.col("p.comment").alias("comment"))


def terminal_polls(snaps: DataFrame) -> DataFrame:
    """Observed snapshots: (snapshot_id, account_id, snapshot_ts, flat)."""
    return snaps.filter(F.col("positions").isNotNull()).select(
        "snapshot_id", "account_id", "snapshot_ts", (F.size("positions") == 0).alias("flat"))


def write_positions(positions: DataFrame, polls: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Store positions and polls side by side, partitioned by snapshot date."""
    for name, df in (("positions", positions), ("polls", polls)):
        df.withColumn("date", F.to_date("snapshot_ts")).write.mode(mode).partitionBy("date") \
            .parquet(f"{folder}/{name}")
