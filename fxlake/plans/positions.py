"""Jobs over account snapshots: landing, summaries, marks, and the
position-driven order rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import POINTS_PER_PIP, divide_half_even
from fxlake.operators import orders as o
from fxlake.operators import positions as pos
from fxlake.operators.asof import asof_join, asof_quote
from fxlake.operators.indicators import mean_slope
from fxlake.operators.numbering import number_in_order, running_max_in_order
from fxlake.plans.market import quote_rows, symbols_dim, tick_cutoff
from fxlake.sources import positions as src
from fxlake.sources.tables import read_raw

WATCH_SYMBOL = "USD_JPY"


def _dim(spark, data_dir):
    return symbols_dim(spark, data_dir).select("symbol", "digits", "pts_per_unit")


# -- landing ---------------------------------------------------------------

def rest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.trade_positions(read_raw(spark, data_dir, "trade_polls"))


def rest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.trade_polls(read_raw(spark, data_dir, "trade_polls"))


def _snapshots(spark, data_dir):
    return src.distinct_snapshots(read_raw(spark, data_dir, "terminal_snapshots"))


def terminal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.terminal_positions(_snapshots(spark, data_dir), symbols_dim(spark, data_dir))


def terminal_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.terminal_polls(_snapshots(spark, data_dir))


def ingest_trade_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position row per trade per REST poll (polls: :func:`rest_polls`)."""
    return rest_positions(spark, data_dir).select(*src.TRADE_POSITION_COLUMNS)


def ingest_terminal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position row per terminal position (polls: :func:`terminal_polls`)."""
    return terminal_positions(spark, data_dir).select(*src.TERMINAL_POSITION_COLUMNS)


# -- terminal summaries ------------------------------------------------------

def close_side_orders(spark: SparkSession, data_dir: str, side: int = -1) -> DataFrame:
    """Close every short of each account's latest observed snapshot."""
    return pos.close_side(terminal_positions(spark, data_dir), terminal_polls(spark, data_dir), side)


def asof_position_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position row with its symbol's latest quote at snapshot time."""
    p = terminal_positions(spark, data_dir).select("snapshot_id", "ticket", "symbol", "snapshot_ts")
    q = asof_quote(p, quote_rows(spark, data_dir), "snapshot_ts")
    return q.select("snapshot_id", "ticket", "symbol", "snapshot_ts", F.col("q_ts").alias("quote_ts"),
                    F.col("q_bid").alias("bid"), F.col("q_ask").alias("ask"))


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position valued at the current quote in whole money units."""
    p = terminal_positions(spark, data_dir).select("snapshot_id", "ticket", "symbol", "snapshot_ts", "side",
                                                   "centilots", "open_price")
    p = p.join(_dim(spark, data_dir), "symbol", "left")
    q = asof_quote(p, quote_rows(spark, data_dir), "snapshot_ts")
    return pos.mark_to_market(q).select("snapshot_id", "ticket", "symbol", F.col("side").cast("int"),
                                        "centilots", "open_price", "mark", "value")


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.basket_summary(terminal_positions(spark, data_dir))


def average_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.average_entry(terminal_positions(spark, data_dir), _dim(spark, data_dir))


def pooled_basket_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pooled_closes(terminal_positions(spark, data_dir))


def account_pnl_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pnl_timeline(terminal_positions(spark, data_dir), terminal_polls(spark, data_dir))


def grid_bot_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid opens, adds and closes due at every observed snapshot for every
    symbol the account ever held, on both sides."""
    positions = terminal_positions(spark, data_dir)
    polls = terminal_polls(spark, data_dir)
    held = positions.filter(F.col("symbol").isNotNull()).select("account_id", "symbol").distinct()
    grid = polls.select("snapshot_id", "account_id", "snapshot_ts").join(held, "account_id") \
        .withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1))))
    grid = grid.join(_dim(spark, data_dir), "symbol")
    q = asof_quote(grid, quote_rows(spark, data_dir), "snapshot_ts").filter(F.col("q_ts").isNotNull())
    q = q.withColumn("price_pts", o.entry_price_pts(F.col("side"))).withColumn("price", o.entry_price(F.col("side")))
    return pos.grid_actions(positions, q)


# -- REST polls ----------------------------------------------------------------

def net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.net_exposure(rest_positions(spark, data_dir))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount held per REST poll and currency (base legs long, quote
    legs short at the entry price)."""
    return pos.currency_exposure(rest_positions(spark, data_dir), symbols_dim(spark, data_dir))


def position_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.lifecycle(rest_positions(spark, data_dir), rest_polls(spark, data_dir))


def stale_position_closes(spark: SparkSession, data_dir: str, max_age_s: int = 3600,
                          min_profit: float = 0.3) -> DataFrame:
    """Close intents for trades older than an hour or with profit above 0.3."""
    return stale_closes(rest_positions(spark, data_dir), quote_rows(spark, data_dir), max_age_s, min_profit)


def stale_closes(positions: DataFrame, ticks_df: DataFrame, max_age_s: int = 3600,
                 min_profit: float = 0.3) -> DataFrame:
    age_us = F.unix_micros("snapshot_ts") - F.unix_micros("open_ts")
    by_age = age_us >= F.lit(max_age_s * 1_000_000)
    by_profit = F.coalesce(F.col("profit") > min_profit, F.lit(False))
    due = positions.filter(by_age | by_profit).select(
        "account_id", "poll_id", "ticket", "symbol", F.col("snapshot_ts").alias("ts"),
        (-F.col("side")).cast("int").alias("side"), "units",
        divide_half_even(age_us, 60_000_000).alias("age_min"),
        F.when(by_age, "age").otherwise("profit").alias("reason"), F.col("side").alias("_pos_side"))
    q = asof_quote(due, ticks_df, "ts")
    return q.select("account_id", "poll_id", "ticket", "symbol", "ts", "side", "units", "age_min", "reason",
                    o.exit_price(F.col("_pos_side")).alias("price"))


def missing_side_entries(spark: SparkSession, data_dir: str, symbol: str = WATCH_SYMBOL) -> DataFrame:
    """Per poll, a one-unit entry for each side with no open trade in the
    watched symbol, with a 30-pip take-profit and 50-pip stop."""
    positions = rest_positions(spark, data_dir).filter(F.col("symbol") == symbol)
    polls = rest_polls(spark, data_dir)
    grid = polls.select("account_id", "poll_id", "snapshot_ts").withColumn(
        "side", F.explode(F.array(F.lit(1), F.lit(-1))))
    open_sides = positions.select("poll_id", "side").distinct()
    missing = grid.join(open_sides, ["poll_id", "side"], "left_anti") \
        .select("account_id", "poll_id", F.lit(symbol).alias("symbol"), F.col("snapshot_ts").alias("ts"), "side")
    missing = missing.join(_dim(spark, data_dir), "symbol", "left")
    q = asof_quote(missing, quote_rows(spark, data_dir), "ts")
    price_pts = o.entry_price_pts(F.col("side"))
    tp, sl = o.bracket(price_pts, F.col("side"), 30 * POINTS_PER_PIP, 50 * POINTS_PER_PIP, F.col("pts_per_unit"))
    return q.select("account_id", "poll_id", "symbol", "ts", F.col("side").cast("int"),
                    F.lit(1).cast("bigint").alias("units"), o.entry_price(F.col("side")).alias("price"),
                    tp.alias("tp"), sl.alias("sl"))


def slope_cadence_orders(spark: SparkSession, data_dir: str, symbol: str = WATCH_SYMBOL,
                         every: int = 10) -> DataFrame:
    """One-unit entries, due when an account is flat or ``every`` polls after
    its last entry, in the direction of the three-bar mean's slope."""
    from fxlake.operators.bars import resample
    t = quote_rows(spark, data_dir)
    due = entry_cadence(rest_polls(spark, data_dir), every).filter("due").select(
        "account_id", "poll_id", F.lit(symbol).alias("symbol"), F.col("snapshot_ts").alias("ts"))
    m1 = resample(t.filter(F.col("symbol") == symbol), ("M1",), ("mid",), cutoff=tick_cutoff(spark, data_dir)) \
        .filter("complete")
    m1 = m1.join(_dim(spark, data_dir).select("symbol", "digits"), "symbol")
    sl = mean_slope(m1, 3, places=F.lit(2)).select("symbol", "end_ts", "slope",
                                                   F.unix_micros("ts").alias("_tie"))
    d = asof_join(due, sl, "symbol", "ts", "symbol", "end_ts", "_tie", ["slope"], prefix="b_")
    d = d.filter(F.col("b_slope").isNotNull()).withColumn("side", F.col("b_slope"))
    q = asof_quote(d, t, "ts").filter(F.col("q_ts").isNotNull())
    return q.select("account_id", "poll_id", "symbol", "ts", F.col("side").cast("int"),
                    F.lit(1).cast("bigint").alias("units"), o.entry_price(F.col("side")).alias("price"),
                    F.lit(None).cast("double").alias("tp"), F.lit(None).cast("double").alias("sl"))


def entry_cadence(polls: DataFrame, every: int = 10) -> DataFrame:
    """Number each account's polls rn = 1, 2, ... by (snapshot_ts, poll_id);
    an entry is due when the account is flat or ``every`` polls after its
    last flat poll: (rn - rn of the latest flat poll, else 0) % every == 0.
    Numbering and the running flat marker are carried per (account, day),
    so a busy account is not one window."""
    p = number_in_order(polls, "snapshot_ts", "rn", key="account_id", tie_col="poll_id")
    p = running_max_in_order(p.withColumn("_flat_rn", F.when(F.col("flat"), F.col("rn"))), "_flat_rn", "f",
                             "snapshot_ts", "account_id", tie_col="poll_id")
    p = p.withColumn("f", F.coalesce("f", F.lit(0)))
    return p.withColumn("due", ((F.col("rn") - F.col("f")) % every) == 0).drop("_flat_rn")


def flat_gate_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-candle intents kept for each account that ever held the symbol
    and whose latest poll at the intent time lists nothing in it."""
    from fxlake.plans.signals import three_candle_bracket_orders
    intents = three_candle_bracket_orders(spark, data_dir)
    positions = rest_positions(spark, data_dir)
    polls = rest_polls(spark, data_dir)
    held = positions.filter(F.col("symbol").isNotNull()).select("account_id", "symbol").distinct()
    pairs = intents.join(held, "symbol")
    d = asof_join(pairs, polls, "account_id", "ts", "account_id", "snapshot_ts", "poll_id",
                  ["poll_id", "snapshot_ts"], prefix="p_")
    d = d.filter(F.col("p_poll_id").isNotNull())
    listed = positions.select(F.col("poll_id").alias("p_poll_id"), "symbol").distinct()
    d = d.join(listed, ["p_poll_id", "symbol"], "left_anti")
    return d.select("account_id", "symbol", "ts", "side", "units", "price", "tp", "sl",
                    F.col("p_snapshot_ts").alias("poll_ts"))


def merge_open_positions(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge REST polls into a current open-positions table, in ``batches``
    loads by arrival time (the last load applied twice), and return the
    final table: each account's trades as of its latest poll."""
    import os
    from fxlake.operators import current_positions as cp
    from fxlake.plans.history import split_by_time
    from fxlake.session import shared_dir
    raw = read_raw(spark, data_dir, "trade_polls")
    table_dir = os.path.join(shared_dir(spark, "open-positions"), "current")
    version = 0
    loads = split_by_time(raw, "received_ts", batches)
    for load in loads + loads[-1:]:
        version = cp.merge_into(spark, table_dir, version, src.trade_positions(load), src.trade_polls(load))
    return cp.read_current(spark, table_dir, version)
