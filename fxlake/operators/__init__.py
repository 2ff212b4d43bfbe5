"""DataFrame-in, DataFrame-out operators: bars, as-of lookups, ordered
scans, indicators, signals, positions, order intents and ledgers."""
