"""Fixed schemas of the raw landed tables.

Every reader passes one of these to Spark so that no job depends on schema
inference, and a streaming reader can be started on an empty folder.
"""

from pyspark.sql import types as T

_OHLC_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in ("o", "h", "l", "c")])

INSTRUMENTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("currency_base", T.StringType()),
    T.StructField("currency_profit", T.StringType()),
    T.StructField("digits", T.IntegerType()),
    T.StructField("point", T.DoubleType()),
    T.StructField("spread", T.IntegerType()),
    T.StructField("trade_contract_size", T.DoubleType()),
    T.StructField("volume_min", T.DoubleType()),
    T.StructField("volume_step", T.DoubleType()),
    T.StructField("visible", T.BooleanType()),
    T.StructField("ask", T.DoubleType()),
])

FX_QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("time_msc", T.LongType()),
    T.StructField("bid", T.StringType()),
    T.StructField("ask", T.StringType()),
    T.StructField("tradeable", T.BooleanType()),
    T.StructField("received_ts", T.TimestampType()),
])

CANDLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("requested_ts", T.TimestampType()),
    T.StructField("candles", T.ArrayType(T.StructType([
        T.StructField("complete", T.BooleanType()),
        T.StructField("volume", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("mid", _OHLC_TEXT),
        T.StructField("bid", _OHLC_TEXT),
    ]))),
])

TERMINAL_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()),
    T.StructField("spread", T.IntegerType()),
    T.StructField("real_volume", T.LongType()),
    T.StructField("fetched_ts", T.TimestampType()),
])

BAR_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("tickvol", T.LongType()),
    T.StructField("vol", T.LongType()),
    T.StructField("spread", T.IntegerType()),
])

TRADE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("trades", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("openTime", T.StringType()),
        T.StructField("currentUnits", T.StringType()),
        T.StructField("unrealizedPL", T.StringType()),
    ]))),
    T.StructField("lastTransactionID", T.StringType()),
])

TERMINAL_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("positions", T.ArrayType(T.StructType([
        T.StructField("ticket", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("time_msc", T.LongType()),
        T.StructField("time_update", T.LongType()),
        T.StructField("time_update_msc", T.LongType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("magic", T.LongType()),
        T.StructField("identifier", T.LongType()),
        T.StructField("reason", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("price_open", T.DoubleType()),
        T.StructField("sl", T.DoubleType()),
        T.StructField("tp", T.DoubleType()),
        T.StructField("price_current", T.DoubleType()),
        T.StructField("swap", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("external_id", T.StringType()),
    ]))),
])

ORDER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("sent_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("retcode", T.IntegerType()),
    T.StructField("order_ticket", T.LongType()),
    T.StructField("comment", T.StringType()),
])

RAW = {
    "instruments": INSTRUMENTS,
    "fx_quotes": FX_QUOTES,
    "candle_pages": CANDLE_PAGES,
    "terminal_bars": TERMINAL_BARS,
    "bar_exports": BAR_EXPORTS,
    "trade_polls": TRADE_POLLS,
    "terminal_snapshots": TERMINAL_SNAPSHOTS,
    "order_responses": ORDER_RESPONSES,
}
