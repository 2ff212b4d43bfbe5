"""Jobs about whole accounts: daily statements, requests for flat accounts and what execution costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import round_even
from fxlake.operators.asof import asof_join, asof_quote
from fxlake.operators.orders import entry_price, terminal_payload
from fxlake.operators.quality import spread_gate
from fxlake.operators.views import ACCOUNT, basket_episodes as episodes, daily_positions, flat_spans
from fxlake.plans import positions
from fxlake.plans.history import order_outcome_log
from fxlake.plans.market import quote_rows, symbols_dim
from fxlake.plans.signals import cross_pair_jump_orders
from fxlake.sources.tables import landed, read_raw

MAGIC = 234000
DEVIATION = 20


def _as_views(df: DataFrame, channel: str, view_id: str, *columns: str) -> DataFrame:
    return df.select("account_id", F.lit(channel).alias("channel"), F.col(view_id).alias("view_id"), "snapshot_ts", *columns)


def account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polls of REST accounts and the observed snapshots of terminal accounts."""
    return _as_views(positions.rest_polls(spark, data_dir), "rest", "poll_id").union(
        _as_views(positions.terminal_polls(spark, data_dir), "terminal", "snapshot_id"))


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions that these views list."""
    columns = ("ticket", "symbol", "profit")
    return _as_views(positions.rest_positions(spark, data_dir), "rest", "poll_id", *columns).union(
        _as_views(positions.terminal_positions(spark, data_dir), "terminal", "snapshot_id", *columns))


def account_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: positions opened, closed and open at its end, floating profit, orders sent and filled."""
    held = daily_positions(account_positions(spark, data_dir), account_views(spark, data_dir))
    sent = order_outcome_log(spark, data_dir).groupBy(*ACCOUNT, F.to_date("sent_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == "FILLED", 1)).alias("filled"))
    counts = ("opened", "closed", "requests", "filled")
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts}
    return held.join(sent, [*ACCOUNT, "date"], "full").withColumns(zero).select(
        *ACCOUNT, "date", "opened", "closed", "open_positions", "floating_profit", "requests", "filled")


def requests_for_flat_accounts(orders: DataFrame, views: DataFrame, dim: DataFrame) -> DataFrame:
    """Terminal requests for each order and each account that holds nothing at its time.

    Orders meet the spans in which accounts are flat, day by day, so accounts that hold positions are never paired with orders.
    """
    orders = landed(orders.withColumn("day", F.to_date("ts")), "terminal-orders")
    last_day = orders.agg(F.max("day")).scalar()
    to = F.coalesce(F.to_date("end"), last_day)
    first = F.to_date("start")
    spans = flat_spans(views).where(first <= last_day).withColumn("day", F.explode(F.sequence(first, F.greatest(first, F.least(to, last_day)))))
    met = orders.join(spans, "day").where("ts >= start and (end is null or ts < end)").join(dim.select("symbol", "alias", "digits"), "symbol")
    price = lambda c: round_even(F.col(c), F.col("digits"))
    request = terminal_payload(F.col("alias"), F.col("side"), F.col("centilots"), price("price"), price("sl"), price("tp"),
                               comment=F.lit("cross-pair jump"), deviation=F.lit(DEVIATION), magic=F.lit(MAGIC), type_time=F.lit(0), type_filling=F.lit(1))
    return met.select("account_id", "ts", F.col("view_id").alias("snapshot_id"), "symbol", "side", (F.col("centilots") / 100).alias("volume"), "price", "tp", "sl",
                      request.alias("request"))


def terminal_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-pair jump orders as ready requests for every terminal account that is flat at that moment."""
    snapshots = _as_views(positions.terminal_polls(spark, data_dir), "terminal", "snapshot_id", "flat")
    return requests_for_flat_accounts(cross_pair_jump_orders(spark, data_dir), snapshots, symbols_dim(spark, data_dir))


def slippage(fills: DataFrame, ticks: DataFrame, dim: DataFrame) -> DataFrame:
    """Fill prices against the quote at the moment of sending; positive points are worse than the quote.

    ``fills`` has ``response_id``, ``account_id``, ``symbol``, ``sent_ts`` and the
    answer's ``units_text`` and ``price_text``.  What cannot be read is null, and so is what depends on it.
    """
    number = lambda c: F.when(F.trim(F.col(c)).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), F.trim(F.col(c)).try_cast("decimal(38,10)"))
    units = number("units_text")
    read = fills.select("response_id", "account_id", "symbol", "sent_ts", F.when(units != 0, F.signum(units).cast("int")).alias("side"),
                        F.abs(units).cast("bigint").alias("units"), number("price_text").cast("double").alias("fill_price"))
    q = asof_quote(landed(read, "fills"), ticks, "sent_ts").join(dim.select("symbol", "pts_per_unit"), "symbol", "left")
    price = F.when(F.col("side").isNotNull(), entry_price(F.col("side")))
    points = F.round(F.round(F.col("side") * (F.col("fill_price") - F.col("quote_price")) * F.col("pts_per_unit"), 4)).cast("bigint")
    return q.withColumn("quote_price", price).select("response_id", "account_id", "symbol", "sent_ts", "side", "units", "fill_price",
                                                     F.col("q_ts").alias("quote_ts"), "quote_price", points.alias("slippage_pts"))


def order_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What execution costs: the price of every filled REST order against the quote when it was sent."""
    filled = order_outcome_log(spark, data_dir).where("channel = 'rest' and status = 'FILLED'").select("response_id", "account_id", "symbol", "sent_ts")
    member = lambda name: F.get_json_object("body", f"$.orderFillTransaction.{name}")
    answers = read_raw(spark, data_dir, "order_responses").select("response_id", member("units").alias("units_text"), member("price").alias("price_text"))
    return slippage(filled.join(answers, "response_id"), quote_rows(spark, data_dir), symbols_dim(spark, data_dir))


def gate_audit(orders: DataFrame, ticks: DataFrame, views: DataFrame, held: DataFrame) -> DataFrame:
    """What the entry gates said when each order was sent: market, spread and positions held.

    REST accounts are judged by what they hold in the order's symbol, terminal accounts by all they
    hold.  What is not known, for want of a quote, a view or a symbol, is null and does not pass.
    """
    account = F.concat_ws("/", "channel", "account_id")
    quoted = asof_quote(landed(orders, "sent-orders"), ticks, "sent_ts", prefix="", fields=("bid_pts", "ask_pts", "tradeable"))
    gated = spread_gate(quoted).withColumn("gate", F.when(F.col("tradeable").isNotNull(), F.col("gate"))).withColumn("account", account)
    seen = asof_join(landed(gated, "gated-orders"), views.withColumn("account", account), "account", "sent_ts", "account", "snapshot_ts", "view_id",
                     fields=["view_id"], prefix="", bucket_seconds=86_400)
    scope = F.when(F.col("channel") == "rest", F.col("symbol")).otherwise("").alias("scope")
    counts = held.groupBy("channel", "view_id", scope).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("view_id").isNotNull() & F.col("scope").isNotNull()
    return seen.select("*", scope).join(counts, ["channel", "view_id", "scope"], "left").withColumn(
        "held", F.when(known, F.coalesce("n", F.lit(0)).cast("bigint"))).select(
        "response_id", "account_id", "sent_ts", "channel", "symbol", "status", "gate", "spread_pts", "held",
        F.coalesce((F.col("gate") == "GO") & (F.col("held") == 0), F.lit(False)).alias("passed"))


def order_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order sent, with what the entry gates said at that moment beside how it ended."""
    orders = order_outcome_log(spark, data_dir).select("response_id", "account_id", "sent_ts", "channel", "symbol", "status")
    return gate_audit(orders, quote_rows(spark, data_dir), account_views(spark, data_dir), account_positions(spark, data_dir))


def basket_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket of the terminal accounts from first position to last close: how deep it went and how it stood at the end."""
    held = _as_views(positions.terminal_positions(spark, data_dir), "terminal", "snapshot_id", "ticket", "symbol", "side", "centilots", "profit")
    found = episodes(held.where("symbol is not null"), _as_views(positions.terminal_polls(spark, data_dir), "terminal", "snapshot_id"))
    return found.select("account_id", "symbol", "side", F.col("first_view").alias("first_snapshot_id"), "first_ts", "last_ts", "closed_ts",
                        F.col("views").alias("snapshots"), "tickets", "most_positions", "most_centilots", "worst_profit", "last_profit")
