"""Reading event times from the forms the feeds use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T', time, optional fraction, optional zone.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_time(text: Column) -> Column:
    """ISO-8601 text as a UTC timestamp cut to microseconds; null when the
    text is missing or not ISO-8601 (nine fraction digits are truncated, not
    rounded)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_8601), trimmed.try_cast("timestamp"))


def epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def floor_time(ts: Column, seconds: int | Column) -> Column:
    """Start of the UTC-epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint") * F.lit(1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / width).cast("bigint") * width)


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("bigint") * F.lit(1_000_000))



def order_key(ts: Column, tie: Column) -> Column:
    """One exact decimal that orders rows by (ts, tie).

    Used with ``min_by``/``max_by`` so the aggregate stays a hash aggregate
    (a struct ordering falls back to a sort aggregate).
    """
    scale = F.lit(str(10 ** 20)).cast("decimal(38,0)")
    offset = F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return (F.unix_micros(ts).cast("decimal(38,0)") * scale
            + (tie.cast("decimal(38,0)") + offset)).cast("decimal(38,0)")


def latest_fields(fields, key, how: str = "max"):
    """Aggregates picking each column's value at the greatest (or least)
    ``key``, one ``max_by``/``min_by`` per column.

    Splitting a row into fixed-width fields keeps the aggregate a hash
    aggregate with map-side combine; a struct value would force a
    sort-based aggregate.  Returns a list of aliased aggregate columns.
    """
    pick = F.max_by if how == "max" else F.min_by
    return [pick(F.col(f) if isinstance(f, str) else f, key).alias(f if isinstance(f, str) else str(f))
            for f in fields]
