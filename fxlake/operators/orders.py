"""Order intents: pricing signals at the current quote and adding brackets.

Intents are rows, never sent anywhere.  Prices, take-profit and stop-loss
are computed in integer points and converted once, so 130.310 + 0.370 is
exactly 130.680.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTENT_COLUMNS = ["rule", "symbol", "ts", "side", "units", "centilots", "price", "tp", "sl"]


def entry_price_pts(side: Column, prefix: str = "q_") -> Column:
    """Buys pay the ask, sells get the bid."""
    return F.when(side > 0, F.col(f"{prefix}ask_pts")).otherwise(F.col(f"{prefix}bid_pts"))


def entry_price(side: Column, prefix: str = "q_") -> Column:
    return F.when(side > 0, F.col(f"{prefix}ask")).otherwise(F.col(f"{prefix}bid"))


def exit_price(side: Column, prefix: str = "q_") -> Column:
    """Closing a long sells at the bid; closing a short buys at the ask."""
    return F.when(side > 0, F.col(f"{prefix}bid")).otherwise(F.col(f"{prefix}ask"))


def bracket(price_pts: Column, side: Column, tp_pts, sl_pts, pts_per_unit: Column):
    """(tp, sl) prices: tp = price + side x tp distance, sl = price - side x sl
    distance; a null distance gives a null level."""
    tp_d = tp_pts if isinstance(tp_pts, Column) else F.lit(tp_pts)
    sl_d = sl_pts if isinstance(sl_pts, Column) else F.lit(sl_pts)
    tp = (price_pts + side * tp_d).cast("double") / pts_per_unit
    sl = (price_pts - side * sl_d).cast("double") / pts_per_unit
    return tp, sl


def append_intents(*frames: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept, absent columns null, in the
    order-intent layout."""
    out = None
    for f in frames:
        cols = [F.col(c) if c in f.columns else F.lit(None).alias(c) for c in INTENT_COLUMNS]
        part = f.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(
        F.col("rule").cast("string"), F.col("symbol").cast("string"), F.col("ts").cast("timestamp"),
        F.col("side").cast("int"), F.col("units").cast("bigint"), F.col("centilots").cast("bigint"),
        F.col("price").cast("double"), F.col("tp").cast("double"), F.col("sl").cast("double"))


def market_payload(symbol: Column, signed_units: Column, tp_distance: Column, sl_distance: Column) -> Column:
    """Nested market-order JSON; a null distance leaves its member out
    (``to_json`` omits null fields)."""
    order = F.struct(
        F.lit("MARKET").alias("type"), symbol.alias("instrument"), signed_units.cast("string").alias("units"),
        F.when(tp_distance.isNotNull(), F.struct(tp_distance.alias("distance"))).alias("takeProfitOnFill"),
        F.when(sl_distance.isNotNull(), F.struct(sl_distance.alias("distance"))).alias("stopLossOnFill"))
    return F.to_json(F.struct(order.alias("order")))


def terminal_payload(alias: Column, side: Column, centilots: Column, price: Column, sl: Column, tp: Column,
                     ticket: Column | None = None, comment: Column | None = None, **members: Column) -> Column:
    """Flat terminal order request as JSON: lots, order type (0 buy, 1
    sell), price and SL/TP *prices*; absent levels and ticket are left out.
    ``members`` are further fields of the request."""
    fields = [F.lit(1).alias("action"), alias.alias("symbol"), (centilots / 100.0).alias("volume"),
              F.when(side > 0, 0).otherwise(1).alias("type"), price.alias("price"), sl.alias("sl"), tp.alias("tp")]
    if ticket is not None:
        fields.append(ticket.alias("position"))
    if comment is not None:
        fields.append(comment.alias("comment"))
    return F.to_json(F.struct(*fields, *[value.alias(name) for name, value in members.items()]))
