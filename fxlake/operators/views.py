"""Accounts as seen from one view to the next.

A view is a poll or an observed snapshot of an account's open positions, flat
ones included.  Views have ``account_id``, ``channel``, ``view_id`` and
``snapshot_ts`` and follow each other by time, then id.  An account may have
very many of them, so nothing here orders all views of an account at once:
days are ordered within an account, and views within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.times import order_key
from fxlake.operators.positions import exact_sum
from fxlake.operators.runs import since_mark
from fxlake.sources.tables import landed

ACCOUNT = ["account_id", "channel"]


def view_key():
    return order_key(F.col("snapshot_ts"), F.col("view_id"))


def view_days(views: DataFrame) -> DataFrame:
    """Each account's days with any view: the first and last view, and the next such day."""
    day = F.to_date("snapshot_ts").alias("date")
    days = views.groupBy(*ACCOUNT, day).agg(F.min("snapshot_ts").alias("first_ts"), F.max(view_key()).alias("last_key"),
                                            F.max_by("view_id", view_key()).alias("last_view"))
    order = Window.partitionBy(*ACCOUNT).orderBy("date")
    return days.withColumns({"next_date": F.lead("date").over(order), "next_ts": F.lead("first_ts").over(order)})


def daily_positions(positions: DataFrame, views: DataFrame) -> DataFrame:
    """Positions opened and closed on each day, and what is open in its last view.

    ``positions`` has the columns of views, ``ticket`` and ``profit``.  A ticket opens with the
    first view that lists it and closes with the account's next view after
    the last one that does; one listed in the last view of all stays open.
    """
    days = view_days(views)
    tickets = positions.groupBy(*ACCOUNT, "ticket").agg(F.to_date(F.min("snapshot_ts")).alias("opened"), F.max(view_key()).alias("seen_key"),
                                                        F.to_date(F.max("snapshot_ts")).alias("date"))
    ended = tickets.join(days.select(*ACCOUNT, "date", "last_key", "next_date"), [*ACCOUNT, "date"]).select(
        *ACCOUNT, "opened", F.when(F.col("seen_key") < F.col("last_key"), F.col("date")).otherwise(F.col("next_date")).alias("closed"))
    count = lambda day: ended.where(f"{day} is not null").groupBy(*ACCOUNT, F.col(day).alias("date")).agg(F.count(F.lit(1)).alias(f"n_{day}"))
    last = positions.withColumn("date", F.to_date("snapshot_ts")).join(days.select(*ACCOUNT, "date", F.col("last_view").alias("view_id")), [*ACCOUNT, "date", "view_id"])
    held = last.groupBy(*ACCOUNT, "date").agg(F.count(F.lit(1)).alias("n_open"), exact_sum("profit").cast("double").alias("floating"))
    d = days.select(*ACCOUNT, "date")
    for part in (count("opened"), count("closed"), held):
        d = d.join(part, [*ACCOUNT, "date"], "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return d.select(*ACCOUNT, "date", zero("n_opened").alias("opened"), zero("n_closed").alias("closed"), zero("n_open").alias("open_positions"),
                    F.coalesce("floating", F.lit(0.0)).alias("floating_profit"))


def neighbours(views: DataFrame) -> DataFrame:
    """``views`` with the id of the account's view before each and the time of the one after it."""
    inside = Window.partitionBy(*ACCOUNT, "date").orderBy("snapshot_ts", "view_id")
    seen = views.withColumn("date", F.to_date("snapshot_ts")).withColumns({"before": F.lag("view_id").over(inside), "after": F.lead("snapshot_ts").over(inside)})
    earlier = F.lag("last_view").over(Window.partitionBy(*ACCOUNT).orderBy("date"))
    days = view_days(views).select(*ACCOUNT, "date", "next_ts", earlier.alias("earlier_view"))
    return seen.join(days, [*ACCOUNT, "date"]).select(*views.columns, F.coalesce("before", "earlier_view").alias("previous_view"), F.coalesce("after", "next_ts").alias("next_ts"))


def flat_spans(views: DataFrame) -> DataFrame:
    """From when to when each account holds nothing: ``account_id``, ``view_id``, ``start`` and ``end``.

    ``views`` has ``flat``.  A span ends with the account's next view, flat or
    not; the last one has no end.
    """
    return neighbours(views).where("flat").select("account_id", "view_id", F.col("snapshot_ts").alias("start"), F.col("next_ts").alias("end"))


def basket_episodes(positions: DataFrame, views: DataFrame) -> DataFrame:
    """Every basket from its first position to its last close.

    A basket is what an account holds of a symbol on one side.  From one view to the account's next it
    is the same episode while they share a ticket.  ``positions`` has the columns of views, ``ticket``,
    ``symbol``, ``side``, ``centilots`` and ``profit``.
    """
    basket = [*ACCOUNT, "symbol", "side"]
    held = positions.groupBy(*basket, "view_id").agg(
        F.collect_set("ticket").alias("tickets"), F.count(F.lit(1)).alias("positions"), F.sum("centilots").alias("centilots"),
        exact_sum("profit").alias("profit"))
    held = landed(held.join(neighbours(views), [*ACCOUNT, "view_id"]), "baskets")
    previous = held.select(*basket, F.col("view_id").alias("previous_view"), F.col("tickets").alias("previous_tickets"))
    goes_on = F.coalesce(F.arrays_overlap("tickets", "previous_tickets"), F.lit(False))
    linked = landed(held.join(previous, [*basket, "previous_view"], "left").select(
        held["*"], (~goes_on).alias("begins"), view_key().alias("at"), F.to_date("snapshot_ts").alias("date")), "basket-links")
    episodes = since_mark(linked, basket, "at", "begins")
    totals = episodes.groupBy(*basket, "since").agg(
        F.min_by("view_id", "at").alias("first_view"), F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"),
        F.max_by("next_ts", "at").alias("closed_ts"), F.count(F.lit(1)).alias("views"), F.max("positions").alias("most_positions"),
        F.max("centilots").alias("most_centilots"), F.min("profit").cast("double").alias("worst_profit"), F.max_by("profit", "at").cast("double").alias("last_profit"))
    tickets = episodes.select(*basket, "since", F.explode_outer("tickets").alias("ticket")).groupBy(*basket, "since").agg(F.count_distinct("ticket").alias("tickets"))
    return totals.join(tickets, [*basket, "since"]).drop("since")
