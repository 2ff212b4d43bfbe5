"""Labelling the log of order requests and broker answers.

REST answers are JSON bodies: a fill transaction means FILLED with the fill
id, a cancel transaction STOP with its reason, anything else (error objects,
gateway pages, nothing) STOP without a result.  Terminal answers carry a
return code: 10009 is done, anything else a failure.  HTTP 104, 502 and 503
are worth retrying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.symbols import normalize_instrument

# terminal return code of a completed request
RETCODE_DONE = 10009
# HTTP statuses after which the same request may be sent again
RETRYABLE_HTTP = (104, 502, 503)

BODY_SCHEMA = T.StructType([
    T.StructField("orderFillTransaction", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("orderCancelTransaction", T.StructType([T.StructField("reason", T.StringType())])),
])


def outcomes(responses: DataFrame, syms: DataFrame) -> DataFrame:
    """FILLED / STOP, result and retryable per response."""
    dim = syms.select(F.col("symbol").alias("_sym"))
    d = responses.withColumn("_norm", normalize_instrument(F.col("instrument"))) \
        .join(dim, F.col("_norm") == F.col("_sym"), "left")
    body = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    d = d.withColumn("_b", body)
    fill_id = F.col("_b.orderFillTransaction.id")
    cancel = F.col("_b.orderCancelTransaction.reason")
    has_fill = F.col("_b.orderFillTransaction").isNotNull()
    has_cancel = F.col("_b.orderCancelTransaction").isNotNull()
    rest_status = F.when(has_fill, "FILLED").otherwise("STOP")
    rest_result = F.when(has_fill, fill_id).when(has_cancel, cancel)
    done = F.coalesce(F.col("retcode") == RETCODE_DONE, F.lit(False))
    term_status = F.when(done, "FILLED").otherwise("STOP")
    term_result = F.when(done, F.col("order_ticket").cast("string")).otherwise(F.col("retcode").cast("string"))
    is_rest = F.col("channel") == "rest"
    return d.select(
        "response_id", "account_id", "sent_ts", "channel", F.col("_sym").alias("symbol"),
        F.when(is_rest, rest_status).otherwise(term_status).alias("status"),
        F.when(is_rest, rest_result).otherwise(term_result).alias("result"),
        (is_rest & F.coalesce(F.col("http_status").isin(*RETRYABLE_HTTP), F.lit(False))).alias("retryable"))


def fill_rate(outcome_log: DataFrame) -> DataFrame:
    """Daily requests, fills, stops and retryable answers per account and
    symbol."""
    return outcome_log.groupBy("account_id", "symbol", F.to_date("sent_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == "FILLED", 1)).alias("filled"),
        F.count(F.when(F.col("status") == "STOP", 1)).alias("stopped"),
        F.count(F.when(F.col("retryable"), 1)).alias("retryable"))
