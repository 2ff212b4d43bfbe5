"""Each job with a reference statement returns the same rows as DuckDB on
the sf0.01 tables."""

from __future__ import annotations

import pytest

from fxlake.plans import accounts, backtests, bars, history, market, positions, reference_sql, signals
from frames import duck, rows_of_duck, rows_of_spark, same_rows

JOBS = {
    "ingest_instruments": market.ingest_instruments,
    "ingest_quotes": market.ingest_quotes,
    "spread_gate": market.spread_gate,
    "spread_history": market.spread_history,
    "spread_quality_daily": market.spread_quality_daily,
    "quote_feed_latency": market.quote_feed_latency,
    "quote_quality_report": market.quote_quality_report,
    "latest_prices": market.latest_prices,
    "tokyo_daily_bars": market.tokyo_daily_bars,
    "calendar_coverage": market.calendar_coverage,
    "select_symbols": market.select_symbols,
    "tick_price_diff": market.tick_price_diff,
    "resample_bars": bars.resample_bars,
    "rolling_mean_std": bars.rolling_mean_std,
    "bollinger_bands": bars.bollinger_bands,
    "latest_bars": bars.latest_bars,
    "prior_session_levels": bars.prior_session_levels,
    "ingest_trade_polls": positions.ingest_trade_polls,
    "net_exposure": positions.net_exposure,
    "ingest_terminal_snapshots": positions.ingest_terminal_snapshots,
    "basket_summary": positions.basket_summary,
    "account_pnl_timeline": positions.account_pnl_timeline,
    "close_side_orders": positions.close_side_orders,
    "asof_quote": positions.asof_position_quote,
    "backfill_candle_history": history.backfill_candle_history,
    "history_coverage": history.history_coverage,
    "ingest_terminal_bars": history.ingest_terminal_bars,
    "order_fill_rate": history.order_fill_rate,
    "mark_to_market": positions.mark_to_market,
    "average_entry": positions.average_entry,
    "pooled_basket_closes": positions.pooled_basket_closes,
    "stale_position_closes": positions.stale_position_closes,
    "missing_side_entries": positions.missing_side_entries,
    "position_lifecycle": positions.position_lifecycle,
    "order_outcome_log": history.order_outcome_log,
    "ingest_bar_exports": history.ingest_bar_exports,
    "time_slice": history.time_slice,
    "three_candle_bracket_orders": signals.three_candle_bracket_orders,
    "momentum_alert_orders": signals.momentum_alert_orders,
    "sma_crossover_signals": bars.sma_crossover_signals,
    "crossover_trades": bars.crossover_trades,
    "bollinger_orders": signals.bollinger_orders,
    "range_breakout_orders": signals.range_breakout_orders,
    "grid_bot_actions": positions.grid_bot_actions,
    "cross_pair_jump_orders": signals.cross_pair_jump_orders,
    "quote_difference_log": signals.quote_difference_log,
    "snapshot_page": signals.snapshot_page,
    "slope_cadence_orders": positions.slope_cadence_orders,
    "flat_gate_intents": positions.flat_gate_intents,
    "history_repair_requests": history.history_repair_requests,
    "pair_correlation": bars.pair_correlation,
    "basket_episodes": accounts.basket_episodes,
    "order_gate_audit": accounts.order_gate_audit,
    "entry_rule_markouts": backtests.entry_rule_markouts,
}


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(sf001), reference_sql.BY_QUERY[name], df.columns)
    ok, msg = same_rows(got, want, rel=1e-9, abs_tol=1e-7)
    assert ok, f"{name}: {msg}"
