"""Jobs over bars resampled from the clean ticks: bars, indicators and the
bar-level signal panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import bars as b
from fxlake.operators import indicators as ind
from fxlake.operators.backtest import crossover_trades as _trades, trade_summary
from fxlake.operators.comovement import correlations
from fxlake.plans.market import quote_rows, symbols_dim, tick_cutoff, ticks
from fxlake.sources.tables import landed

BAR_OUT = b.BAR_COLUMNS


def bars(spark: SparkSession, data_dir: str, granularities=tuple(b.GRANULARITY_SECONDS),
         components=b.COMPONENTS, complete_only: bool = False, prices_only: bool = False) -> DataFrame:
    """Resampled bars with ``complete`` set against the last tick time.

    With ``prices_only`` the bars are built from the clean rows without
    removing landed copies (open, high, low and close are unaffected by
    copies; ``volume`` is then not a tick count and must not be used).
    """
    t = quote_rows(spark, data_dir) if prices_only else ticks(spark, data_dir)
    out = b.resample(t, granularities, components, cutoff=tick_cutoff(spark, data_dir))
    return out.filter("complete") if complete_only else out


def with_digits(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return df.join(symbols_dim(spark, data_dir).select("symbol", "digits", "pts_per_unit"), "symbol")


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLC bars and tick counts for S5, M1, M5, H1, H8 and bid, ask, mid."""
    return bars(spark, data_dir).select(*BAR_OUT)


def hourly_mid(spark: SparkSession, data_dir: str, complete_only: bool = False,
               prices_only: bool = True) -> DataFrame:
    return bars(spark, data_dir, ("H1",), ("mid",), complete_only, prices_only)


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """3/10/20/26-bar means and 26-bar deviation of hourly mid closes."""
    out = ind.rolling_means(hourly_mid(spark, data_dir).select("symbol", "ts", "close"))
    return out.select("symbol", "ts", "close", "sma3", "sma10", "sma20", "sma26", "std26")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """26-bar, two-deviation bands on hourly mid bars with signals after a
    100-bar warm-up."""
    out = ind.bollinger(hourly_mid(spark, data_dir).select("symbol", "ts", "close"))
    return out.select("symbol", "ts", "bar_no", "close", "mid", "upper", "lower", "signal")


def sma_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """10/20-bar mean crossings on hourly mid bars, one row per signal."""
    out = ind.sma_crossover(hourly_mid(spark, data_dir).select("symbol", "ts", "close", "close2"))
    return out.filter(F.col("side").isNotNull()).select("symbol", "ts", F.col("side").cast("int"), "fast", "slow")


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back crossover trades filled at the next bar's open."""
    h = hourly_mid(spark, data_dir).select("symbol", "ts", "open", "close", "close2")
    return _trades(ind.sma_crossover(h))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol summary of closed crossover trades: count, win rate,
    returns, compounded equity and maximum drawdown."""
    h = hourly_mid(spark, data_dir).select("symbol", "ts", "open", "close", "close2")
    trades = _trades(ind.sma_crossover(h))
    return trade_summary(trades, h.select("symbol").distinct())


def latest_bars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` complete hourly mid bars of every symbol, rank 1 the
    latest (planned as a per-symbol group limit)."""
    from pyspark.sql import Window
    h = hourly_mid(spark, data_dir, complete_only=True, prices_only=False)
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return h.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "symbol", F.col("rank").cast("int"), "ts", "open", "high", "low", "close", "volume")


def prior_session_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low of each symbol's last complete 8-hour mid bar, as two rows."""
    h8 = bars(spark, data_dir, ("H8",), ("mid",), complete_only=True, prices_only=True)
    last = h8.groupBy("symbol").agg(F.max_by(F.struct("ts", "high", "low"), "ts").alias("_b"))
    return last.select("symbol", F.col("_b.ts").alias("bar_ts"),
                       F.expr("stack(2, 'high', _b.high, 'low', _b.low) as (level, value)")) \
        .select("symbol", "level", "value", "bar_ts")


def bar_signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete hourly mid bar: direction, three-candle, mean slope,
    range breakout and Bollinger signal side by side.  All windows share the
    per-symbol ordering, so the panel needs one exchange of bars."""
    h = with_digits(spark, data_dir, hourly_mid(spark, data_dir, complete_only=True))
    d = ind.direction(h)
    d = ind.three_candle(d)
    d = ind.mean_slope(d)
    d = ind.breakout(d)
    d = ind.bollinger(d)
    return d.select("symbol", "ts", "direction", "three", "slope", "breakout",
                    F.col("signal").alias("bollinger"))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely any two pairs move together from hour to hour, to choose whose baskets may be pooled."""
    return correlations(landed(hourly_mid(spark, data_dir, complete_only=True).select("symbol", "ts", "close"), "hourly-closes"))
