"""fxlake: foreign-exchange market-data analytics on Spark.

Raw quote logs, candle pages, terminal bars, exported minute bars, position
snapshots and order responses are landed as typed tables; bars, indicators,
trading signals, order intents, position summaries and grid ledgers are
derived from them with DataFrame operations, in batch and with Structured
Streaming.  Nothing here talks to a broker or sends an order: every rule
produces a table of what was due.
"""

__all__ = ["session"]
