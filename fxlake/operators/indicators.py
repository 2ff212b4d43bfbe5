"""Row-counted indicators over bars.

Bars are already aggregated (one row per symbol and bucket), so a window per
symbol holds at most one row per bucket of history and stays small whatever
the tick volume.  All frames count rows, so market gaps do not reset them,
and every statistic is null until its window is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Steps per unit that hold every mid price as a whole number.
PRICE_STEPS = 200_000


def by_symbol(order: str = "ts", key: str = "symbol"):
    return Window.partitionBy(key).orderBy(order)


def last_n(n: int, order: str = "ts", key: str = "symbol"):
    return by_symbol(order, key).rowsBetween(1 - n, 0)


def sma(col: str, n: int, order: str = "ts", key: str = "symbol") -> Column:
    w = last_n(n, order, key)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def rolling_std(col: str, n: int, order: str = "ts", key: str = "symbol") -> Column:
    w = last_n(n, order, key)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def rolling_sum(col: str, n: int, order: str = "ts", key: str = "symbol") -> Column:
    w = last_n(n, order, key)
    return F.when(F.count(col).over(w) == n, F.sum(col).over(w))


def rolling_means(bars: DataFrame, windows=(3, 10, 20, 26), std_window: int = 26) -> DataFrame:
    """``sma{n}`` for each n and ``std{std_window}`` of close."""
    cols = [sma("close", n).alias(f"sma{n}") for n in windows]
    cols.append(rolling_std("close", std_window).alias(f"std{std_window}"))
    return bars.select("*", *cols)


def outside_band(n: int, k: float) -> Column:
    """+1 where close is strictly below its ``k``-deviation band over the last
    ``n`` closes, -1 where strictly above, else 0.

    Decided on whole price steps c with their sum S and sum of squares Q, so
    rounding never puts a flat price outside:
    |c - S/n| > k * deviation  <=>  (n-1)(nc - S)^2 > k^2 n (nQ - S^2).
    """
    whole = lambda c: c.cast("decimal(38,0)")
    c = F.round(F.col("close") * PRICE_STEPS).cast("bigint")
    total, squares = F.sum(c).over(last_n(n)), F.sum(whole(c) * c).over(last_n(n)).cast("decimal(38,0)")
    away = whole(c * n - total)
    spread = whole(squares * n) - whole(whole(total) * total)
    outside = (away * away * (n - 1)).cast("double") > (spread * n).cast("double") * (k * k)
    return F.when(outside, -F.signum(away.cast("double"))).otherwise(0)


def bollinger(bars: DataFrame, n: int = 26, k: float = 2.0, warmup: int = 100) -> DataFrame:
    """Bands at mean ± k deviations of the last n closes.

    signal = +1 when close is strictly below the lower band, -1 strictly above
    the upper band, else 0; always 0 for the first ``warmup`` bars and while
    the bands are null.  Every qualifying bar fires.
    """
    mid, dev = sma("close", n), rolling_std("close", n)
    out = bars.select("*", F.row_number().over(by_symbol()).cast("bigint").alias("bar_no"),
                      mid.alias("mid"), dev.alias("dev"))
    out = out.withColumn("upper", F.col("mid") + F.lit(k) * F.col("dev")) \
        .withColumn("lower", F.col("mid") - F.lit(k) * F.col("dev"))
    sig = (F.when((F.col("bar_no") <= warmup) | F.col("lower").isNull(), 0)
           .otherwise(outside_band(n, k)))
    return out.withColumn("signal", sig.cast("int"))


def sma_crossover(bars: DataFrame, fast: int = 10, slow: int = 20) -> DataFrame:
    """Crossings of the fast over the slow mean, decided exactly.

    The sign of fast - slow is the sign of sum_fast x slow - sum_slow x fast
    on integer half-points, so no float rounding can flip it.  A bar signals
    +1 when that sign is positive and was negative on the previous bar, -1 on
    the reverse; a zero or null sign on either bar gives no signal.
    """
    w = by_symbol()
    d = bars.select("*", sma("close", fast).alias("fast"), sma("close", slow).alias("slow"),
                    F.signum(rolling_sum("close2", fast) * slow - rolling_sum("close2", slow) * fast)
                    .cast("int").alias("_d"))
    d = d.withColumn("_d_prev", F.lag("_d").over(w))
    side = (F.when((F.col("_d") > 0) & (F.col("_d_prev") < 0), 1)
            .when((F.col("_d") < 0) & (F.col("_d_prev") > 0), -1))
    return d.withColumn("side", side).drop("_d", "_d_prev")


def mean_slope(bars: DataFrame, n: int = 3, places: Column | None = None, digits_col: str = "digits") -> DataFrame:
    """+1 when the n-bar mean close, rounded half to even, rose from the
    previous bar, else -1 (a tie sells); null without both means.

    The rounding is done exactly on half-points: the mean in units of
    10^-places is close2-sum / (2 x n x 10^(digits - places)).
    ``places`` defaults to digits - 1.
    """
    w = by_symbol()
    places = places if places is not None else F.col(digits_col) - 1
    unit = (F.pow(F.lit(10), F.col(digits_col) - places) * 2 * n).cast("decimal(38,0)")
    s = rolling_sum("close2", n).cast("decimal(38,0)")
    m = F.bround(s / unit, 0)
    d = bars.withColumn("_m", m).withColumn("_m_prev", F.lag("_m").over(w))
    slope = F.when(F.col("_m").isNotNull() & F.col("_m_prev").isNotNull(),
                   F.when(F.col("_m") > F.col("_m_prev"), 1).otherwise(-1))
    return d.withColumn("slope", slope.cast("int")).drop("_m", "_m_prev")


def direction(bars: DataFrame) -> DataFrame:
    """Sign of close - open, on exact half-points."""
    return bars.withColumn("direction", F.signum(F.col("close2") - F.col("open2")).cast("int"))


def three_candle(bars: DataFrame, n: int = 3) -> DataFrame:
    """+1 when this and the n - 1 previous bars all rose, -1 when all fell,
    else 0 (0 with fewer than n bars).  A further bar in the same direction
    fires again."""
    w = last_n(n)
    s = F.sum("direction").over(w)
    c = F.count("direction").over(w)
    sig = F.when((c == n) & (s == n), 1).when((c == n) & (s == -n), -1).otherwise(0)
    return bars.withColumn("three", sig.cast("int"))


def swing(bars: DataFrame, n: int = 3) -> DataFrame:
    """Least low and greatest high (half-points) of the last n bars."""
    w = last_n(n)
    return bars.withColumn("swing_low2", F.min("low2").over(w)).withColumn("swing_high2", F.max("high2").over(w))


def breakout(bars: DataFrame, min_pips: int = 10) -> DataFrame:
    """+1 / -1 on a bar whose range reaches ``min_pips`` (exact, in points):
    buy when open < close, otherwise sell (open = close sells); else 0."""
    reached = (F.col("high2") - F.col("low2")) >= min_pips * 10 * 2
    side = F.when(reached, F.when(F.col("open2") < F.col("close2"), 1).otherwise(-1)).otherwise(0)
    return bars.withColumn("breakout", side.cast("int"))
