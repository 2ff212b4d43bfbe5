"""General table helpers used by the jobs: conforming raw columns, latest
rows per key, positional pages, appending by name, local-time labels and
calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.numbering import number_in_order


def conform(df: DataFrame, columns: dict[str, str], renames: dict[str, str] | None = None,
            constants: dict[str, object] | None = None) -> DataFrame:
    """Select, rename and cast columns (``try_cast``: unreadable values
    become null instead of failing the job), adding constant columns."""
    renames = renames or {}
    cols = [F.col(src).try_cast(dtype).alias(renames.get(src, src)) for src, dtype in columns.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def latest_n(df: DataFrame, n: int, key: str = "symbol", order: str = "ts", rank_col: str = "rank") -> DataFrame:
    """The last ``n`` rows per key, ``rank`` 1 for the latest.  Spark plans
    the filter on ``row_number`` as a per-group limit before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_value(df: DataFrame, value_cols, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Per key, the columns of the row with the greatest ``order`` (one
    ``max_by`` per column, a hash aggregate)."""
    return df.groupBy(key).agg(F.max(order).alias(order),
                               *[F.max_by(c, F.col(order)).alias(c) for c in value_cols])


def row_slice(df: DataFrame, order: str, offset: int, limit: int, number_col: str = "no") -> DataFrame:
    """Rows numbered 1, 2, ... by ``order`` (unique), keeping
    offset < no <= offset + limit; numbering needs no global window."""
    numbered = df if number_col in df.columns else number_in_order(df, order, number_col)
    return numbered.filter((F.col(number_col) > offset) & (F.col(number_col) <= offset + limit))


def append_rows(*frames: DataFrame) -> DataFrame:
    """Append by column name, duplicates kept, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def local_time(ts: Column, zone: str = "Asia/Tokyo", fmt: str | None = None) -> Column:
    """A UTC timestamp as wall-clock time in ``zone`` (optionally formatted)."""
    local = F.from_utc_timestamp(ts, zone)
    return F.date_format(local, fmt) if fmt else local


def calendar_days(spark, start: str, periods: int) -> DataFrame:
    """``periods`` consecutive days from ``start`` as a one-column table."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), periods - 1))).alias("date"))
