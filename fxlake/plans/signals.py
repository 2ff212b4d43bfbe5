"""Entry rules turned into order intents: three-candle brackets, Bollinger
and range-breakout market orders, momentum alerts, cross-pair jumps, and the
snapshot difference log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.prices import POINTS_PER_PIP, price_text, round_even
from fxlake.functions.times import floor_time
from fxlake.operators import indicators as ind
from fxlake.operators import orders as o
from fxlake.operators.asof import asof_quote
from fxlake.operators.momentum import momentum_streaks
from fxlake.operators.numbering import number_in_order
from fxlake.operators.snapshots import closing_quotes, snapshot_quotes, with_moves
from fxlake.operators.bars import last_tick_time, resample, roll_up
from fxlake.plans.market import quote_rows, symbols_dim, ticks
from fxlake.sources.tables import landed

GATE_MAX_PTS = 2 * POINTS_PER_PIP
SWING_PAD_PTS = 2 * POINTS_PER_PIP
JUMP_PAIRS = ("GBP_JPY", "EUR_JPY", "USD_JPY")
LOG_PAIRS = ("USD_JPY", "EUR_JPY", "GBP_JPY", "EUR_USD", "GBP_USD", "EUR_GBP")


def _dim(spark, data_dir):
    return symbols_dim(spark, data_dir).select("symbol", "digits", "pts_per_unit")


def _bars(ticks_df: DataFrame, granularity: str, component: str) -> DataFrame:
    return resample(ticks_df, (granularity,), (component,), cutoff=last_tick_time(ticks_df))


def three_candle_signals(bars_df: DataFrame) -> DataFrame:
    """Complete bars with direction, three-candle signal and three-bar swing."""
    d = ind.swing(ind.three_candle(ind.direction(bars_df)))
    return d.filter(F.col("three") != 0)


def bracket_from_signals(sig: DataFrame, ticks_df: DataFrame, gate_max_pts: int = GATE_MAX_PTS,
                         pad_pts: int = SWING_PAD_PTS) -> DataFrame:
    """Swing-sized one-unit bracket orders for three-candle signals.

    The order is timed at the signal bar's end and priced at the latest
    quote then; it is kept only when that quote is tradeable with a spread
    below ``gate_max_pts`` and the swing distance is not below the spread.
    """
    s = sig.select("symbol", F.col("end_ts").alias("ts"), F.col("three").alias("side"), "close2",
                   "swing_low2", "swing_high2", "pts_per_unit")
    s = asof_quote(landed(s, "three-candle-signals"), ticks_df, "ts")
    spread = F.col("q_ask_pts") - F.col("q_bid_pts")
    dist = F.when(F.col("side") > 0, (F.col("close2") - F.col("swing_low2")) / 2) \
        .otherwise((F.col("swing_high2") - F.col("close2")) / 2).cast("bigint") + pad_pts
    s = s.filter(F.col("q_ts").isNotNull() & F.col("q_tradeable") & (spread < gate_max_pts)) \
        .withColumn("distance_pts", dist).withColumn("spread_pts", spread) \
        .filter(F.col("distance_pts") >= F.col("spread_pts"))
    price_pts = o.entry_price_pts(F.col("side"))
    tp, sl = o.bracket(price_pts, F.col("side"), F.col("distance_pts"), F.col("distance_pts"), F.col("pts_per_unit"))
    return s.select("symbol", "ts", F.col("side").cast("int"), F.lit(1).cast("bigint").alias("units"),
                    o.entry_price(F.col("side")).alias("price"), tp.alias("tp"), sl.alias("sl"),
                    "distance_pts", "spread_pts")


def three_candle_bracket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where three complete 8-hour bid bars in a row all rose or all fell,
    a one-unit bracket order sized by the three-bar swing."""
    # prices only (no counts): landed copies need not be removed first
    quotes = quote_rows(spark, data_dir)
    return three_candle_orders(_bars(quotes, "H8", "bid"), quotes, _dim(spark, data_dir))


def three_candle_orders(h8: DataFrame, quotes: DataFrame, dim: DataFrame) -> DataFrame:
    return bracket_from_signals(three_candle_signals(h8.filter("complete").join(dim, "symbol")), quotes)


def order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-candle intents rendered as nested market-order JSON."""
    intents = three_candle_bracket_orders(spark, data_dir).join(_dim(spark, data_dir), "symbol")
    d = F.col("distance_pts").cast("double") / F.col("pts_per_unit")
    dtext = price_text(d, F.col("digits"))
    payload = o.market_payload(F.col("symbol"), F.col("side") * F.col("units"), dtext, dtext)
    return intents.select("symbol", "ts", payload.alias("payload"))


def _market_orders(sig: DataFrame, ticks_df: DataFrame, units: int) -> DataFrame:
    s = asof_quote(landed(sig.select("symbol", "ts", "side"), "order-signals"), ticks_df, "ts").filter(F.col("q_ts").isNotNull())
    return s.select("symbol", "ts", F.col("side").cast("int"), F.lit(units).cast("bigint").alias("units"),
                    o.entry_price(F.col("side")).alias("price"),
                    F.lit(None).cast("double").alias("tp"), F.lit(None).cast("double").alias("sl"))


def bollinger_orders(spark: SparkSession, data_dir: str, units: int = 10_000) -> DataFrame:
    """10,000-unit market orders when a complete hourly bar closes outside
    its band after warm-up, timed at the bar's end."""
    quotes = quote_rows(spark, data_dir)
    return band_orders(_bars(quotes, "H1", "mid"), quotes, units)


def band_orders(h1: DataFrame, quotes: DataFrame, units: int = 10_000) -> DataFrame:
    sig = ind.bollinger(h1).filter((F.col("signal") != 0) & F.col("complete")) \
        .select("symbol", F.col("end_ts").alias("ts"), F.col("signal").alias("side"))
    return _market_orders(sig, quotes, units)


def range_breakout_orders(spark: SparkSession, data_dir: str, units: int = 100) -> DataFrame:
    """100-unit orders on complete one-minute mid bars whose range reaches ten
    pips, in the bar's direction, timed at the bar's end."""
    quotes = quote_rows(spark, data_dir)
    return breakout_orders(_bars(quotes, "M1", "mid"), quotes, units)


def breakout_orders(m1: DataFrame, quotes: DataFrame, units: int = 100) -> DataFrame:
    sig = ind.breakout(m1.filter("complete")).filter(F.col("breakout") != 0) \
        .select("symbol", F.col("end_ts").alias("ts"), F.col("breakout").alias("side"))
    return _market_orders(sig, quotes, units)


def momentum_alert_orders(spark: SparkSession, data_dir: str, min_pips: int = 5, n: int = 3) -> DataFrame:
    """Alert and order on every third consecutive ask move beyond five pips
    in one direction."""
    t = ticks(spark, data_dir).drop("feed", "received_ts")
    return momentum_orders(momentum_streaks(t, min_pips * POINTS_PER_PIP, n), _dim(spark, data_dir), n)


def momentum_orders(streaks: DataFrame, dim: DataFrame, n: int = 3, tp_pts: int = 300, sl_pts: int = 500) -> DataFrame:
    f = streaks.filter("fire").join(dim, "symbol")
    side = F.col("cls")
    price_pts = F.when(side > 0, F.col("ask_pts")).otherwise(F.col("bid_pts"))
    tp, sl = o.bracket(price_pts, side, tp_pts, sl_pts, F.col("pts_per_unit"))
    msg = F.concat(F.col("symbol"), F.when(side > 0, F.lit(" BUY ")).otherwise(F.lit(" SELL ")),
                   price_text(F.col("ask"), F.col("digits")), F.lit(" from "),
                   price_text(F.col(f"ask_lag{n}"), F.col("digits")))
    return f.select("symbol", "ts", side.cast("int").alias("side"), F.lit(1).cast("bigint").alias("units"),
                    F.when(side > 0, F.col("ask")).otherwise(F.col("bid")).alias("price"), tp.alias("tp"),
                    sl.alias("sl"), "quote_id", "ask", F.col(f"ask_lag{n}").alias("from_ask"), msg.alias("message"))


def jump_orders(snaps: DataFrame, dim: DataFrame, pairs=JUMP_PAIRS, min_pts: int = 100,
                centilots: int = 10, bracket_pts: int = 300) -> DataFrame:
    """Cross-pair jumps from the long snapshot form with ``move_pts``.

    The chosen pair is the first mover in ``pairs`` order; the side is sell
    when any pair fell by the threshold, else buy.
    """
    prio = F.array_position(F.array(*[F.lit(p) for p in pairs]), F.col("symbol"))
    mover = F.abs(F.col("move_pts")) >= min_pts
    agg = snaps.groupBy("snap_end").agg(
        F.min_by(F.when(mover, F.struct("symbol", "move_pts", "ask", "bid", "ask_pts", "bid_pts")),
                 F.when(mover, prio)).alias("_c"),
        F.max(F.when(F.col("move_pts") <= -min_pts, 1).otherwise(0)).alias("_down"))
    agg = agg.filter(F.col("_c").isNotNull())
    side = F.when(F.col("_down") == 1, -1).otherwise(1)
    a = agg.select(F.col("snap_end").alias("ts"), side.alias("side"), "_c.*").join(dim, "symbol")
    price_pts = F.when(F.col("side") > 0, F.col("ask_pts")).otherwise(F.col("bid_pts"))
    tp, sl = o.bracket(price_pts, F.col("side"), bracket_pts, bracket_pts, F.col("pts_per_unit"))
    return a.select("symbol", "ts", F.col("side").cast("int"), F.col("move_pts").cast("bigint"),
                    F.lit(centilots).cast("bigint").alias("centilots"),
                    F.when(F.col("side") > 0, F.col("ask")).otherwise(F.col("bid")).alias("price"),
                    tp.alias("tp"), sl.alias("sl"))


def cross_pair_jump_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.1-lot orders when GBP_JPY, EUR_JPY or USD_JPY moves ten pips between
    five-second snapshots."""
    snaps = with_moves(snapshot_quotes(quote_rows(spark, data_dir), JUMP_PAIRS, 5))
    return jump_orders(snaps, _dim(spark, data_dir))


def difference_log(snaps: DataFrame, dim: DataFrame, pairs=LOG_PAIRS) -> DataFrame:
    """Wide snapshot log: numbered rows, one ask column per pair and its
    change since the previous row rounded to the pair's digits.

    Changes are taken in long form per pair before the pivot, so the only
    window over all snapshots is the final row numbering.
    """
    d = with_moves(snaps).join(dim, "symbol")
    d = d.withColumn("diff", round_even(F.col("ask_move"), F.col("digits")))
    wide = d.groupBy("snap_ts").pivot("symbol", list(pairs)).agg(F.first("ask").alias("a"),
                                                                  F.first("diff").alias("d"))
    cols = [F.col(f"{p}_a").alias(p) for p in pairs] + [F.col(f"{p}_d").alias(f"{p}_d") for p in pairs]
    numbered = number_in_order(wide, "snap_ts", "no")
    return numbered.select("no", F.col("snap_ts").alias("ts"), *cols)


def quote_difference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered five-second snapshots of six pairs' asks with their changes."""
    snaps = snapshot_quotes(quote_rows(spark, data_dir), LOG_PAIRS, 5)
    return difference_log(snaps, _dim(spark, data_dir))


def write_difference_log(log: DataFrame, folder: str, run_start: str) -> str:
    """Append the log as CSV with a header under a folder named by the run
    start; returns that folder."""
    path = os.path.join(folder, f"run={run_start}")
    log.orderBy("no").write.mode("append").option("header", True).csv(path)
    return path


def snapshot_page(spark: SparkSession, data_dir: str, offset: int = 1, limit: int = 49) -> DataFrame:
    """Rows offset < no <= offset + limit of the numbered snapshot log."""
    log = quote_difference_log(spark, data_dir)
    return log.filter((F.col("no") > offset) & (F.col("no") <= offset + limit))


def stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ticks for jobs that read them several times, without their feed and arrival.

    A symbol's ticks of one hour are stored together, so that aggregates by symbol and time shuffle few rows.
    """
    hour = floor_time(F.col("ts"), 3600)
    return landed(ticks(spark, data_dir).drop("feed", "received_ts").repartition("symbol", hour), "clean-ticks")


def all_order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intents of every entry rule in one table, by column name."""
    stored = stored_ticks(spark, data_dir)
    return order_intents(stored, landed(closing_quotes(stored), "closing-quotes"), _dim(spark, data_dir))


def order_intents(ticks_df: DataFrame, closes: DataFrame, dim: DataFrame) -> DataFrame:
    """The intents of every entry rule over clean ticks, each tick once.

    ``closes`` has each minute's closing quotes.  Both are read several times, so they should come from stored
    tables.  The longer bars are built from minute bars.  All bars end on whole minutes, so their orders are
    priced from the closing quotes.
    """
    last = closes.sparkSession.range(1).select(F.unix_micros(last_tick_time(closes))).first()[0]
    cutoff = F.timestamp_micros(F.lit(last).cast("bigint"))
    m1 = landed(resample(ticks_df, ("M1",), ("bid", "mid"), cutoff=cutoff), "minute-bars")
    h1 = landed(roll_up(m1, "H1", cutoff), "hour-bars")
    h8 = roll_up(h1.where("component = 'bid'"), "H8", cutoff)
    rules = {
        "three_candle": three_candle_orders(h8, closes, dim),
        "bollinger": band_orders(h1.where("component = 'mid'"), closes),
        "momentum": momentum_orders(momentum_streaks(ticks_df), dim),
        "range_breakout": breakout_orders(m1.where("component = 'mid'"), closes),
        "cross_pair_jump": jump_orders(with_moves(snapshot_quotes(ticks_df, JUMP_PAIRS, 5)), dim),
    }
    return o.append_intents(*[orders.withColumn("rule", F.lit(rule)) for rule, orders in rules.items()])
