"""How closely prices move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_CHANGES = 3


def correlations(bars: DataFrame) -> DataFrame:
    """Correlation of each two symbols' log changes between the bars that both have.

    Bars meet on their time, so what is joined grows with the length of the
    history and the number of symbols, not with ticks.  A change may span hours in which one of
    the two has no bar.  The correlation is null with fewer than three changes or for a price that never moves.
    """
    one = lambda side: bars.select("ts", F.col("symbol").alias(f"symbol_{side}"), F.col("close").alias(f"close_{side}"))
    pair = ["symbol_a", "symbol_b"]
    shared = one("a").join(one("b"), "ts").where("symbol_a < symbol_b")
    before = Window.partitionBy(*pair).orderBy("ts")
    change = lambda c: F.ln(F.col(c) / F.lag(c).over(before))
    moves = shared.withColumns({"move_a": change("close_a"), "move_b": change("close_b")})
    moved = (F.min("close_a") < F.max("close_a")) & (F.min("close_b") < F.max("close_b"))
    known = moved & (F.count("move_a") >= LEAST_CHANGES)
    # rounding may lift a perfect correlation just above 1
    ratio = F.try_divide(F.covar_pop("move_a", "move_b"), F.stddev_pop("move_a") * F.stddev_pop("move_b"))
    value = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return moves.groupBy(*pair).agg(F.count(F.lit(1)).alias("hours"), F.when(known, value).alias("correlation"))
