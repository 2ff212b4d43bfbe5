"""The instrument dimension.

The table is small by nature (one row per tradeable symbol) and is joined to
every fact table.  ``lookup`` broadcasts it only after checking its size, so a
dimension that unexpectedly grows falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import POINTS_PER_PIP
from fxlake.sources.tables import read_raw

# Largest dimension that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def symbols(instruments: DataFrame) -> DataFrame:
    """Typed symbol table: both spellings, digits, point and pip sizes.

    symbol is the ``BASE_QUOTE`` alias, alias the six-letter terminal name;
    pts_per_unit = 10^digits; a pip is ten points for every instrument;
    group is the middle segment of the terminal path.
    """
    return instruments.select(
        F.col("alias").alias("symbol"),
        F.col("name").alias("alias"),
        F.col("digits").cast("int").alias("digits"),
        F.pow(F.lit(10), F.col("digits")).cast("bigint").alias("pts_per_unit"),
        F.lit(POINTS_PER_PIP).cast("bigint").alias("pts_per_pip"),
        F.col("currency_base").alias("base"),
        F.col("currency_profit").alias("quote"),
        F.split(F.col("path"), r"\\").getItem(1).alias("group"),
        F.col("visible"),
    )


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbols(read_raw(spark, data_dir, "instruments"))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    The count runs on the small table only.  Above ``max_rows`` the frame is
    returned unhinted and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# (application, landing folder) -> whether its symbol table fits a broadcast
_CHECKED: dict[tuple[str, str], bool] = {}


def lookup(spark: SparkSession, data_dir: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Symbol table ready to join: broadcast when its checked row count
    allows (the check runs once per application and folder)."""
    syms = read_symbols(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _CHECKED:
        _CHECKED[key] = syms.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(syms) if _CHECKED[key] else syms
