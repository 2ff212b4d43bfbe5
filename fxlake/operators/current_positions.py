"""A current open-positions table maintained by merging polls.

The table holds, per account, exactly the trades listed by the latest poll
merged so far.  A second small table remembers each account's latest merged
poll, so a flat poll (no trades) still counts as the account's latest state
and an older poll arriving later changes nothing.

Both tables describe *current* state (bounded by accounts and their open
trades, not by history), so each merge writes a new version of them next to
the previous one; readers take the newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.times import order_key

CURRENT_COLUMNS = ["account_id", "ticket", "poll_id", "snapshot_ts", "symbol", "side", "units", "open_ts",
                   "open_price", "profit"]


def _latest_polls(polls: DataFrame) -> DataFrame:
    k = order_key(F.col("snapshot_ts"), F.col("poll_id"))
    return polls.groupBy("account_id").agg(F.max_by(F.struct("poll_id", "snapshot_ts"), k).alias("_l"),
                                            F.max(k).alias("_k")) \
        .select("account_id", "_l.poll_id", "_l.snapshot_ts", "_k")


def merge(current: DataFrame | None, accounts: DataFrame | None, positions: DataFrame,
          polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of polls (and their position rows) into the state.

    Returns the new (current positions, account state).  For each account
    whose latest poll in the batch is newer than the state's, its rows are
    replaced by that poll's trades (none for a flat poll); other accounts
    keep their rows.
    """
    latest = _latest_polls(polls)
    if accounts is None:
        newer = latest
        kept_accounts = None
    else:
        j = latest.alias("n").join(accounts.alias("o"), "account_id", "left")
        newer = j.filter(F.col("o._k").isNull() | (F.col("n._k") > F.col("o._k"))) \
            .select("account_id", "n.poll_id", "n.snapshot_ts", "n._k")
        kept_accounts = accounts.join(newer.select("account_id"), "account_id", "left_anti")
    new_rows = positions.join(newer.select("poll_id"), "poll_id", "left_semi").select(*CURRENT_COLUMNS)
    new_accounts = newer if kept_accounts is None else kept_accounts.unionByName(newer)
    if current is None:
        return new_rows, new_accounts
    kept_rows = current.join(newer.select("account_id"), "account_id", "left_anti")
    return kept_rows.unionByName(new_rows), new_accounts


def merge_into(spark: SparkSession, table_dir: str, version: int, positions: DataFrame,
               polls: DataFrame) -> int:
    """Merge a batch into version ``version`` of the stored state (0 = empty)
    and write version ``version + 1``; returns the new version."""
    current = accounts = None
    if version > 0:
        base = os.path.join(table_dir, f"v{version:06d}")
        current = spark.read.parquet(os.path.join(base, "positions"))
        accounts = spark.read.parquet(os.path.join(base, "accounts"))
    new_current, new_accounts = merge(current, accounts, positions, polls)
    target = os.path.join(table_dir, f"v{version + 1:06d}")
    new_current.write.mode("errorifexists").parquet(os.path.join(target, "positions"))
    new_accounts.write.mode("errorifexists").parquet(os.path.join(target, "accounts"))
    return version + 1


def read_current(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(table_dir, f"v{version:06d}", "positions")).select(*CURRENT_COLUMNS)
