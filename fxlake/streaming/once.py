"""Judging each landed row once, however often and whenever its copies land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
SEEN = "id bigint, received_hour bigint, batch_id bigint"


def once(key: str, seen_path: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch body that passes on rows whose ``key`` no earlier batch had, one per key.

    Copies are equal in ``received_ts``, so the keys seen are kept by the hour
    received and a batch reads only the hours it holds.  A batch marks its keys after
    ``write`` is done and overwrites its own marks, so one replayed
    after a failure is judged as the first time.  ``seen_path`` must exist.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        hour = F.coalesce(F.floor(F.unix_micros("received_ts") / HOUR_US), F.lit(-1))
        hours = [r[0] for r in batch.select(hour).distinct().collect()]  # one row an hour
        seen = batch.sparkSession.read.schema(SEEN).parquet(seen_path).where(F.col("received_hour").isin(hours) & (F.col("batch_id") < batch_id))
        fresh = batch.join(seen.select(F.col("id").alias(key)), key, "left_anti").dropDuplicates([key]).persist()
        try:
            write(fresh, batch_id)
            (fresh.select(F.col(key).alias("id"), hour.alias("received_hour"), F.lit(batch_id).cast("bigint").alias("batch_id"))
             # each task holds a range of hours: without that it would write a file for every hour
             .repartitionByRange("received_hour", "id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("received_hour", "batch_id").parquet(seen_path))
        finally:
            fresh.unpersist()

    return judge
