"""Every batch job runs on the small copy of the tables with nulls,
repeated rows and repeated keys, and keeps its key unique where it has one."""

from __future__ import annotations

import os

import pytest

from fxlake.plans import accounts, backtests, bars, history, ledgers, market, positions, signals

JOBS = {
    "ingest_quotes": (market.ingest_quotes, ["quote_id"]),
    "quote_quality_report": (market.quote_quality_report, ["date", "feed", "outcome"]),
    "spread_percentiles": (market.spread_percentiles, ["symbol", "date"]),
    "tick_price_diff": (market.tick_price_diff, ["quote_id"]),
    "calendar_coverage": (market.calendar_coverage, ["symbol", "date"]),
    "resample_bars": (bars.resample_bars, ["symbol", "granularity", "component", "ts"]),
    "bar_signal_panel": (bars.bar_signal_panel, ["symbol", "ts"]),
    "crossover_backtest": (bars.crossover_backtest, ["symbol"]),
    "three_candle_bracket_orders": (signals.three_candle_bracket_orders, ["symbol", "ts"]),
    "momentum_alert_orders": (signals.momentum_alert_orders, ["quote_id"]),
    "cross_pair_jump_orders": (signals.cross_pair_jump_orders, ["ts"]),
    "quote_difference_log": (signals.quote_difference_log, ["no"]),
    "all_order_intents": (signals.all_order_intents, None),
    "ingest_trade_polls": (positions.ingest_trade_polls, ["poll_id", "ticket"]),
    "ingest_terminal_snapshots": (positions.ingest_terminal_snapshots, ["snapshot_id", "ticket"]),
    "mark_to_market": (positions.mark_to_market, ["snapshot_id", "ticket"]),
    "grid_bot_actions": (positions.grid_bot_actions, None),
    "position_lifecycle": (positions.position_lifecycle, ["account_id", "ticket"]),
    "stale_position_closes": (positions.stale_position_closes, ["poll_id", "ticket"]),
    "missing_side_entries": (positions.missing_side_entries, ["poll_id", "side"]),
    "slope_cadence_orders": (positions.slope_cadence_orders, ["poll_id"]),
    "flat_gate_intents": (positions.flat_gate_intents, ["account_id", "symbol", "ts"]),
    "backfill_candle_history": (history.backfill_candle_history, ["symbol", "granularity", "component", "ts"]),
    "ingest_terminal_bars": (history.ingest_terminal_bars, ["symbol", "timeframe", "ts"]),
    "ingest_bar_exports": (history.ingest_bar_exports, ["symbol", "ts"]),
    "order_outcome_log": (history.order_outcome_log, ["response_id"]),
    "history_repair_requests": (history.history_repair_requests, ["symbol", "granularity", "from_ts"]),
    "pair_correlation": (bars.pair_correlation, ["symbol_a", "symbol_b"]),
    "basket_episodes": (accounts.basket_episodes, ["symbol", "side", "first_snapshot_id"]),
    "order_gate_audit": (accounts.order_gate_audit, ["response_id"]),
    "entry_rule_markouts": (backtests.entry_rule_markouts, ["rule", "symbol", "minutes"]),
    "daily_grid_ledger": (ledgers.daily_grid_ledger, ["symbol", "ts"]),
    "long_grid_ledger": (ledgers.long_grid_ledger, ["symbol", "ts"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_rows(spark, data_root, name):
    fn, key = JOBS[name]
    df = fn(spark, os.path.join(data_root, "odd"))
    n = df.count()
    if key:
        assert df.select(*key).distinct().count() == n
