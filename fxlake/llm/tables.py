"""Tables written in the shared folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from the shared folder.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A key for a text in place of the text: equal texts have equal keys, null as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")), F.length(text))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
