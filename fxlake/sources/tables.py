"""Reading the landed raw tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxlake.session import shared_dir
from fxlake.sources.schemas import RAW


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a landing folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC: dates, hours and zone-less time text are
    read in UTC whatever the session was started with."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema (no inference), in a UTC
    session."""
    use_utc(spark)
    return spark.read.schema(RAW[name]).parquet(table_path(data_dir, name))


def landed(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from a new folder of
    the shared checkpoint folder."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
