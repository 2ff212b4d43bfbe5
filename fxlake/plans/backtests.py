"""What order intents earned when replayed against later quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import to_points
from fxlake.functions.times import add_seconds, order_key
from fxlake.operators.asof import asof_quote
from fxlake.operators.bars import last_tick_time
from fxlake.operators.crossing import first_crossing
from fxlake.operators.snapshots import closing_quotes
from fxlake.plans.market import symbols_dim
from fxlake.plans.signals import order_intents, stored_ticks
from fxlake.sources.tables import landed

HORIZON_MINUTES = (1, 5, 60, 480)


def bracket_results(intents: DataFrame, ticks: DataFrame, dim: DataFrame, closes: DataFrame | None = None) -> DataFrame:
    """Won, lost and open orders per rule and symbol, with the points earned.

    An order with both levels closes at the first tradeable tick after it
    that reaches one; a price beyond the level counts in full.  Orders that stay open are valued
    at the symbol's last tick, taken from the closing quotes ``closes`` where given.  Equal orders each count.
    """
    points = lambda price: to_points(F.col(price), F.col("pts_per_unit"))
    bracketed = intents.where("tp is not null and sl is not null").join(dim.select("symbol", "pts_per_unit"), "symbol")
    levels = bracketed.select("rule", "symbol", "ts", "side", points("price").alias("price_pts"), points("tp").alias("tp_pts"), points("sl").alias("sl_pts"))
    keys = ["rule", "symbol", "ts", "side", "price_pts", "tp_pts", "sl_pts"]
    orders = landed(levels.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("order", F.xxhash64(*keys)), "bracket-orders")
    crossed = first_crossing(orders.withColumns({"low_pts": F.least("tp_pts", "sl_pts"), "high_pts": F.greatest("tp_pts", "sl_pts")}), ticks.where("tradeable"))
    key = order_key(F.col("ts"), F.col("quote_id"))
    last = (ticks if closes is None else closes).groupBy("symbol").agg(F.max_by("bid_pts", key).alias("last_bid"), F.max_by("ask_pts", key).alias("last_ask"))
    d = orders.join(crossed, "order", "left").join(last, "symbol", "left")
    closed = F.col("close_pts").isNotNull()
    final = F.coalesce("close_pts", F.when(F.col("side") > 0, F.col("last_bid")).otherwise(F.col("last_ask")))
    won = closed & (F.col("side") * (F.col("close_pts") - F.col("tp_pts")) >= 0)
    result = F.col("side") * (final - F.col("price_pts")) * F.col("n")
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")
    return d.groupBy("rule", "symbol").agg(
        F.sum("n").alias("orders"), total(won, F.col("n")).alias("won"), total(closed & ~won, F.col("n")).alias("lost"), total(~closed, F.col("n")).alias("still_open"),
        total(closed, result).alias("closed_pts"), total(~closed, result).alias("open_pts"))


def bracket_order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and symbol, how many bracket orders won, lost or stayed open, and the points earned."""
    stored, dim = stored_ticks(spark, data_dir), symbols_dim(spark, data_dir)
    closes = landed(closing_quotes(stored), "closing-quotes")
    return bracket_results(order_intents(stored, closes, dim.select("symbol", "digits", "pts_per_unit")), stored, dim, closes)


def markouts(intents: DataFrame, ticks: DataFrame, dim: DataFrame, minutes: tuple[int, ...] = HORIZON_MINUTES, closes: DataFrame | None = None) -> DataFrame:
    """Per rule, symbol and horizon, what orders stood to earn when closed that many minutes later.

    They are valued at the symbol's latest quote by then, whatever their own levels.  Orders whose horizon
    ends after the last tick of all are pending.  Equal orders each count.  Where the closing quotes ``closes``
    are given, all ticks are read only for the minutes around a horizon.
    """
    keys = ["rule", "symbol", "ts", "side", "price_pts"]
    priced = intents.join(dim.select("symbol", "pts_per_unit"), "symbol").withColumn("price_pts", to_points(F.col("price"), F.col("pts_per_unit")))
    orders = landed(priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), "priced-orders")
    spans = orders.withColumn("minutes", F.explode(F.array(*map(F.lit, minutes)))).withColumn("until", add_seconds(F.col("ts"), F.col("minutes") * 60))
    closing = F.when(F.col("side") > 0, F.col("bid_pts")).otherwise(F.col("ask_pts"))
    judged = asof_quote(spans, ticks, "until", prefix="", fields=("bid_pts", "ask_pts"), closes=closes).withColumn("pending", F.col("until") > last_tick_time(ticks if closes is None else closes)).withColumn(
        "result", F.when(~F.col("pending"), F.col("side") * (closing - F.col("price_pts"))))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias
    return judged.groupBy("rule", "symbol", "minutes").agg(
        F.sum("n").alias("orders"), count(F.col("pending"))("pending"), count(F.col("result") > 0)("won"),
        F.sum(F.col("result") * F.col("n")).alias("total_pts"), F.min("result").alias("worst_pts"), F.max("result").alias("best_pts"))


def entry_rule_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entry rules compared by what their orders stood to earn one minute to eight hours later."""
    stored, dim = stored_ticks(spark, data_dir), symbols_dim(spark, data_dir)
    closes = landed(closing_quotes(stored), "closing-quotes")
    return markouts(order_intents(stored, closes, dim.select("symbol", "digits", "pts_per_unit")), stored, dim, closes=closes)
