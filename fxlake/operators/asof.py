"""As-of lookup: attach to each row the latest quote of its symbol at or
before the row's time.

Spark has no as-of join.  A single window over each symbol's whole history
would put a busy symbol in one task, so the lookup is split by time bucket:

1. Ticks in buckets that hold a probe row are windowed together with the
   probes, partitioned by (symbol, bucket); a running ``last`` gives each
   probe the latest tick of its own bucket.
2. Every bucket's last tick is found by a hash aggregate (pre-aggregated
   map-side), and a running ``last`` over that small per-bucket table gives
   each probe bucket the latest tick of any earlier bucket.
3. The in-bucket answer wins; otherwise the carried one is used.

No group is larger than one symbol-bucket of ticks, and ticks in buckets
without probes are never shuffled row by row.  Ties on time go to the higher
quote_id; a tick exactly at the probe time counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.times import floor_time, latest_fields, order_key

DEFAULT_BUCKET_SECONDS = 300

QUOTE_FIELDS = ("ts", "quote_id", "bid", "ask", "bid_pts", "ask_pts", "tradeable")


def asof_quote(probes: DataFrame, ticks: DataFrame, time_col: str = "ts",
               symbol_col: str = "symbol", prefix: str = "q_",
               fields=QUOTE_FIELDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               closes: DataFrame | None = None) -> DataFrame:
    """``probes`` with the latest clean tick of its symbol at or before
    ``time_col`` attached as ``{prefix}{field}`` columns (all null when there
    is none).  Probe rows are kept one for one, duplicates included."""
    return asof_join(probes, ticks, probe_key=symbol_col, probe_time=time_col, right_key="symbol",
                     right_time="ts", right_tie="quote_id", fields=fields, prefix=prefix,
                     bucket_seconds=bucket_seconds, closes=closes)


def asof_join(probes: DataFrame, right: DataFrame, probe_key: str, probe_time: str, right_key: str,
              right_time: str, right_tie: str, fields, prefix: str = "r_",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, persist_probes: bool = False,
              closes: DataFrame | None = None) -> DataFrame:
    """Latest ``right`` row with the same key and ``right_time <= probe_time``
    (ties to the greater ``right_tie``), its ``fields`` attached with
    ``prefix``.

    The probe side feeds three branches of the plan.  When it is expensive
    to recompute (for example signals derived from a full scan of the quote
    log) either land it as a table first or pass ``persist_probes`` to keep
    it (memory and disk) for the three branches.

    ``closes`` may name fewer rows of ``right`` that still hold the last one of every bucket; what is
    carried into later buckets is then taken from them.
    """
    fields = list(fields)
    if persist_probes:
        probes = probes.persist(StorageLevel.MEMORY_AND_DISK)
    quote = F.struct(*[F.col(f).alias(f) for f in fields])
    row = F.struct(*[F.col(c) for c in probes.columns])
    p = probes.select(row.alias("_row"), F.col(probe_key).alias("_sym"), F.col(probe_time).alias("_pt")) \
        .withColumn("_b", floor_time(F.col("_pt"), bucket_seconds))
    in_buckets = lambda rows: rows.select(F.col(right_key).alias("_sym"), F.col(right_time).alias("_pt"),
                                          F.col(right_tie).alias("_tie"), quote.alias("_q")) \
        .withColumn("_b", floor_time(F.col("_pt"), bucket_seconds))
    t = in_buckets(right)
    q_type = t.schema["_q"].dataType
    row_type = p.schema["_row"].dataType

    probe_buckets = p.select("_sym", "_b").distinct()

    # 1. within the probe's bucket: probes ride through the window as a struct
    t_in = t.join(probe_buckets, ["_sym", "_b"], "left_semi") \
        .select("_sym", "_b", "_pt", F.lit(0).alias("_kind"), "_tie", "_q",
                F.lit(None).cast(row_type).alias("_row"))
    p_in = p.select("_sym", "_b", "_pt", F.lit(1).alias("_kind"),
                    F.lit(None).cast(t.schema["_tie"].dataType).alias("_tie"),
                    F.lit(None).cast(q_type).alias("_q"), "_row")
    w = Window.partitionBy("_sym", "_b").orderBy("_pt", "_kind", "_tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = t_in.unionByName(p_in).select(
        "_sym", "_b", "_kind", "_row", F.last("_q", ignorenulls=True).over(w).alias("_qin")) \
        .filter(F.col("_kind") == 1).drop("_kind")

    # 2. latest row of any earlier bucket, on the per-bucket table
    k = order_key(F.col("_pt"), F.col("_tie"))
    bucket_last = in_buckets(right if closes is None else closes).select("_sym", "_b", "_pt", "_tie", "_q.*").groupBy("_sym", "_b").agg(
        *latest_fields(fields, k)).select("_sym", "_b", F.struct(*fields).alias("_q"))
    wb = Window.partitionBy("_sym").orderBy("_b", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = probe_buckets.select("_sym", "_b", F.lit(0).alias("_kind"), F.lit(None).cast(q_type).alias("_q")) \
        .unionByName(bucket_last.select("_sym", "_b", F.lit(1).alias("_kind"), "_q")) \
        .select("_sym", "_b", "_kind", F.last("_q", ignorenulls=True).over(wb).alias("_qprev")) \
        .filter(F.col("_kind") == 0).drop("_kind")

    # 3. in-bucket answer first, else the carried one
    joined = inside.join(carried, ["_sym", "_b"], "left")
    q = F.coalesce(F.col("_qin"), F.col("_qprev"))
    out_cols = [F.col("_row").getField(c).alias(c) for c in probes.columns] + \
        [q.getField(f).alias(prefix + f) for f in fields]
    return joined.select(*out_cols)


def next_after(probes: DataFrame, right: DataFrame, probe_key: str, probe_time: str, right_key: str,
               right_time: str, right_tie: str, fields, prefix: str = "n_",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Earliest ``right`` row with the same key and ``right_time`` strictly
    after ``probe_time`` (ties to the smaller ``right_tie``).

    Runs :func:`asof_join` on negated time: right_time > t exactly when
    -right_time <= -t - 1 microsecond.
    """
    neg = "_neg_t"
    p = probes.withColumn(neg, F.timestamp_micros(-F.unix_micros(F.col(probe_time)) - 1))
    r = right.withColumn(neg, F.timestamp_micros(-F.unix_micros(F.col(right_time)))) \
        .withColumn("_neg_tie", -F.col(right_tie))
    out = asof_join(p, r, probe_key, neg, right_key, neg, "_neg_tie", fields, prefix, bucket_seconds)
    return out.drop(neg)
