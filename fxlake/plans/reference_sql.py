"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the raw landed tables registered as views under
their own names (instruments, fx_quotes, trade_polls, ...).  The tests run
the Spark job and the statement on the same folder and compare the rows, so
the SQL is a second, independent statement of each job's rules -- not the
code the jobs run.
"""

from __future__ import annotations

# Clean ticks: the quote log with copies removed, symbols normalised and
# unreadable rows dropped.
CLEAN_TICKS = r"""
dim AS (
  SELECT alias AS symbol, name AS alias, digits, CAST(pow(10, digits) AS BIGINT) AS pts_per_unit FROM instruments
),
raw AS (SELECT DISTINCT ON (quote_id) * FROM fx_quotes ORDER BY quote_id),
norm AS (
  SELECT *,
    CASE WHEN regexp_full_match(s0, '[A-Z]{6}') THEN substr(s0, 1, 3) || '_' || substr(s0, 4, 3) ELSE s0 END AS norm_symbol
  FROM (SELECT *, replace(upper(trim(instrument)), '/', '_') AS s0 FROM raw)
),
parsed AS (
  SELECT n.quote_id, n.feed, n.received_ts, n.norm_symbol, d.symbol, d.digits, d.pts_per_unit,
    coalesce(
      CASE WHEN regexp_full_match(trim(n.time), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
           THEN try_cast(regexp_replace(trim(n.time), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMP) END,
      make_timestamp(n.time_msc * 1000)) AS ts,
    try_cast(trim(n.bid) AS DOUBLE) AS bid, try_cast(trim(n.ask) AS DOUBLE) AS ask,
    coalesce(n.tradeable, false) AS tradeable
  FROM norm n LEFT JOIN dim d ON n.norm_symbol = d.symbol
),
judged AS (
  SELECT *,
    CASE WHEN symbol IS NULL THEN 'unknown_symbol'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN bid IS NULL OR isnan(bid) OR bid <= 0 OR ask IS NULL OR isnan(ask) OR ask <= 0 THEN 'bad_price'
         WHEN bid > ask THEN 'crossed'
         ELSE 'clean' END AS outcome
  FROM parsed
),
ticks AS (
  SELECT quote_id, symbol, ts, bid, ask, CAST(round(bid * pts_per_unit) AS BIGINT) AS bid_pts,
         CAST(round(ask * pts_per_unit) AS BIGINT) AS ask_pts, tradeable, feed, received_ts, digits, pts_per_unit
  FROM judged WHERE outcome = 'clean'
)
"""


def with_ticks(body: str) -> str:
    """Prefix ``body`` (further CTEs then a SELECT, or just a SELECT) with
    the clean-tick CTEs."""
    body = body.strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + CLEAN_TICKS.strip() + sep + body


INGEST_INSTRUMENTS = r"""
SELECT alias AS symbol, name AS alias, digits, CAST(pow(10, digits) AS BIGINT) AS pts_per_unit,
       CAST(10 AS BIGINT) AS pts_per_pip, currency_base AS base, currency_profit AS quote,
       split_part(path, '\', 2) AS "group", visible
FROM instruments
"""

INGEST_QUOTES = with_ticks(r"""
SELECT quote_id, symbol, ts, bid, ask, bid_pts, ask_pts, tradeable, feed, received_ts FROM ticks
""")

SPREAD_GATE = with_ticks(r"""
SELECT quote_id, symbol, ts, ask_pts - bid_pts AS spread_pts,
       CASE WHEN NOT tradeable THEN 'CLOSED' WHEN ask_pts - bid_pts < 20 THEN 'GO' ELSE 'SKIP' END AS gate
FROM ticks
""")

SPREAD_HISTORY = with_ticks(r"""
SELECT symbol, date_trunc('hour', ts) AS hour, count(*) AS ticks, min(ask_pts - bid_pts) AS min_spread_pts,
       avg(ask_pts - bid_pts) AS mean_spread_pts, max(ask_pts - bid_pts) AS max_spread_pts
FROM ticks GROUP BY ALL
""")

SPREAD_QUALITY_DAILY = with_ticks(r"""
g AS (SELECT *, ask_pts - bid_pts AS spread_pts,
             CASE WHEN NOT tradeable THEN 'CLOSED' WHEN ask_pts - bid_pts < 20 THEN 'GO' ELSE 'SKIP' END AS gate
      FROM ticks)
SELECT symbol, CAST(ts AS DATE) AS date, count(*) AS ticks, count(*) FILTER (gate = 'GO') AS go,
       count(*) FILTER (gate = 'SKIP') AS skip, count(*) FILTER (gate = 'CLOSED') AS closed,
       avg(spread_pts) / 10 AS mean_spread_pips
FROM g GROUP BY ALL
""")

QUOTE_FEED_LATENCY = with_ticks(r"""
l AS (SELECT *, CAST(trunc((epoch_us(received_ts) - epoch_us(ts)) / 1000) AS BIGINT) AS latency_ms FROM ticks)
SELECT feed, date_trunc('hour', ts) AS hour, count(*) AS ticks, count(*) FILTER (latency_ms > 300000) AS late_ticks,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM l GROUP BY ALL
""")

QUOTE_QUALITY_REPORT = r"""
WITH """ + CLEAN_TICKS.strip() + r""",
copies AS (SELECT quote_id, count(*) AS n FROM fx_quotes GROUP BY quote_id),
firsts AS (
  SELECT CAST(j.received_ts AS DATE) AS date, j.feed, j.outcome, c.n,
         (epoch_us(j.received_ts) - epoch_us(j.ts)) > 300000000 AS late
  FROM judged j JOIN copies c USING (quote_id)
),
all_rows AS (
  SELECT date, feed, outcome, 1 AS rows, CASE WHEN late THEN 1 ELSE 0 END AS late FROM firsts
  UNION ALL
  SELECT date, feed, 'repeat', n - 1, CASE WHEN late THEN n - 1 ELSE 0 END FROM firsts WHERE n > 1
)
SELECT date, feed, outcome, sum(rows) AS rows, sum(late) AS late FROM all_rows GROUP BY ALL
"""

LATEST_PRICES = with_ticks(r"""
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, quote_id DESC) AS rn FROM ticks)
SELECT symbol, ts, quote_id, bid, ask, tradeable FROM r WHERE rn = 1
""")

TOKYO_DAILY_BARS = with_ticks(r"""
t AS (SELECT *, (bid + ask) / 2 AS mid, CAST(ts + INTERVAL 9 HOUR AS DATE) AS tokyo_date FROM ticks)
SELECT symbol, tokyo_date, strftime(tokyo_date, '%Y/%m/%d') AS label, count(*) AS ticks,
       arg_min(mid, (ts, quote_id)) AS open, max(mid) AS high, min(mid) AS low, arg_max(mid, (ts, quote_id)) AS close
FROM t GROUP BY ALL
""")

CALENDAR_COVERAGE = with_ticks(r"""
span AS (SELECT min(CAST(ts AS DATE)) AS a, max(CAST(ts AS DATE)) AS b FROM ticks),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
counts AS (SELECT symbol, CAST(ts AS DATE) AS date, count(*) AS ticks FROM ticks GROUP BY ALL)
SELECT i.alias AS symbol, d.date, coalesce(c.ticks, 0) AS ticks, dayofweek(d.date) IN (0, 6) AS weekend
FROM instruments i CROSS JOIN days d LEFT JOIN counts c ON c.symbol = i.alias AND c.date = d.date
""")

SELECT_SYMBOLS = r"""
SELECT alias AS symbol, name FROM instruments
WHERE upper(name) LIKE '%JPY' AND NOT upper(name) LIKE 'TRY%' AND NOT upper(name) LIKE 'ZAR%'
"""

TICK_PRICE_DIFF = with_ticks(r"""
l AS (SELECT *, lag(ask) OVER w AS pa, lag(bid) OVER w AS pb FROM ticks
      WINDOW w AS (PARTITION BY symbol ORDER BY ts, quote_id))
SELECT quote_id, symbol, ts, ask,
       round_even((ask - pa) * pow(10, digits), 0) / pow(10, digits) AS ask_diff,
       round_even((bid - pb) * pow(10, digits), 0) / pow(10, digits) AS bid_diff
FROM l
""")

_BARS = r"""
g(granularity, sec) AS (VALUES ('S5', 5), ('M1', 60), ('M5', 300), ('H1', 3600), ('H8', 28800)),
c(component) AS (VALUES ('bid'), ('ask'), ('mid')),
cut AS (SELECT max(ts) AS m FROM ticks),
tp AS (
  SELECT t.symbol, g.granularity, g.sec, c.component, t.ts, t.quote_id,
         CASE c.component WHEN 'bid' THEN t.bid WHEN 'ask' THEN t.ask ELSE (t.bid + t.ask) / 2 END AS p,
         make_timestamp(CAST(floor(epoch_us(t.ts) / (CAST(g.sec AS BIGINT) * 1000000)) AS BIGINT)
                        * CAST(g.sec AS BIGINT) * 1000000) AS bucket
  FROM ticks t CROSS JOIN g CROSS JOIN c
),
bars AS (
  SELECT symbol, granularity, component, bucket AS ts, bucket + to_seconds(any_value(sec)) AS end_ts,
         arg_min(p, (ts, quote_id)) AS open, max(p) AS high, min(p) AS low, arg_max(p, (ts, quote_id)) AS close,
         count(*) AS volume
  FROM tp GROUP BY symbol, granularity, component, bucket
)
"""

RESAMPLE_BARS = with_ticks(_BARS + r"""
SELECT b.*, b.end_ts <= (SELECT m FROM cut) AS complete FROM bars b
""")

ROLLING_MEAN_STD = with_ticks(_BARS + r""",
h AS (SELECT * FROM bars WHERE granularity = 'H1' AND component = 'mid')
SELECT symbol, ts, close,
  CASE WHEN count(close) OVER w3 = 3 THEN avg(close) OVER w3 END AS sma3,
  CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma10,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
  CASE WHEN count(close) OVER w26 = 26 THEN avg(close) OVER w26 END AS sma26,
  CASE WHEN count(close) OVER w26 = 26 THEN stddev_samp(close) OVER w26 END AS std26
FROM h
WINDOW w3 AS (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING),
       w10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
       w26 AS (PARTITION BY symbol ORDER BY ts ROWS 25 PRECEDING)
""")

BOLLINGER_BANDS = with_ticks(_BARS + r""",
h AS (SELECT * FROM bars WHERE granularity = 'H1' AND component = 'mid'),
b AS (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no, close,
    CASE WHEN count(close) OVER w = 26 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(close) OVER w = 26 THEN stddev_samp(close) OVER w END AS dev
  FROM h WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 25 PRECEDING)
)
SELECT symbol, ts, bar_no, close, mid, mid + 2 * dev AS upper, mid - 2 * dev AS lower,
  CAST(CASE WHEN bar_no <= 100 OR dev IS NULL THEN 0 WHEN close < mid - 2 * dev THEN 1
            WHEN close > mid + 2 * dev THEN -1 ELSE 0 END AS INTEGER) AS signal
FROM b
""")

LATEST_BARS = with_ticks(_BARS + r""",
h AS (SELECT * FROM bars WHERE granularity = 'H1' AND component = 'mid' AND end_ts <= (SELECT m FROM cut)),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rank FROM h)
SELECT symbol, CAST(rank AS INTEGER) AS rank, ts, open, high, low, close, volume FROM r WHERE rank <= 10
""")

PRIOR_SESSION_LEVELS = with_ticks(_BARS + r""",
h AS (SELECT * FROM bars WHERE granularity = 'H8' AND component = 'mid' AND end_ts <= (SELECT m FROM cut)),
l AS (SELECT symbol, arg_max(high, ts) AS high, arg_max(low, ts) AS low, max(ts) AS bar_ts FROM h GROUP BY symbol)
SELECT symbol, 'high' AS level, high AS value, bar_ts FROM l
UNION ALL SELECT symbol, 'low', low, bar_ts FROM l
""")

_TRADE_POSITIONS = r"""
e AS (
  SELECT poll_id, account_id, snapshot_ts, unnest(trades) AS t, generate_subscripts(trades, 1) AS pos FROM trade_polls
),
e1 AS (
  SELECT poll_id, account_id, snapshot_ts, t.id AS id, t.instrument AS instrument, t.price AS price,
         t.openTime AS openTime, t.currentUnits AS currentUnits, t.unrealizedPL AS unrealizedPL,
         row_number() OVER (PARTITION BY poll_id, t.id ORDER BY pos) AS k
  FROM e
),
positions AS (
  SELECT poll_id, account_id, snapshot_ts, try_cast(trim(id) AS BIGINT) AS ticket, instrument AS symbol,
         CAST(CASE WHEN try_cast(trim(currentUnits) AS DOUBLE) > 0 THEN 1 ELSE -1 END AS INTEGER) AS side,
         CAST(abs(try_cast(trim(currentUnits) AS DOUBLE)) AS BIGINT) AS units,
         CASE WHEN regexp_full_match(trim(openTime), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
              THEN try_cast(regexp_replace(trim(openTime), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMP) END AS open_ts,
         try_cast(trim(price) AS DOUBLE) AS open_price, try_cast(trim(unrealizedPL) AS DOUBLE) AS profit
  FROM e1 WHERE k = 1
)
"""

INGEST_TRADE_POLLS = "WITH " + _TRADE_POSITIONS.strip() + "\nSELECT * FROM positions"

NET_EXPOSURE = "WITH " + _TRADE_POSITIONS.strip() + r"""
SELECT poll_id, any_value(account_id) AS account_id, any_value(snapshot_ts) AS snapshot_ts, symbol,
       CAST(coalesce(sum(units) FILTER (side = 1), 0) AS BIGINT) AS long_units,
       CAST(coalesce(sum(units) FILTER (side = -1), 0) AS BIGINT) AS short_units,
       coalesce(sum(units) FILTER (side = 1), 0) > 0 AS has_long,
       coalesce(sum(units) FILTER (side = -1), 0) > 0 AS has_short
FROM positions GROUP BY poll_id, symbol
"""

_TERMINAL_POSITIONS = r"""
snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM terminal_snapshots ORDER BY snapshot_id),
polls AS (SELECT snapshot_id, account_id, snapshot_ts FROM snaps WHERE positions IS NOT NULL),
e AS (SELECT snapshot_id, account_id, snapshot_ts, unnest(positions) AS p FROM snaps WHERE positions IS NOT NULL),
positions AS (
  SELECT e.snapshot_id, e.account_id, e.snapshot_ts, p.ticket AS ticket, i.alias AS symbol,
         CAST(CASE WHEN p.type = 0 THEN 1 ELSE -1 END AS INTEGER) AS side,
         CAST(round(p.volume * 100) AS BIGINT) AS centilots, to_timestamp(p.time)::TIMESTAMP AS open_ts,
         p.price_open AS open_price, p.price_current AS price_current, p.swap AS swap, p.profit AS profit,
         p.magic AS magic, p.comment AS comment
  FROM e LEFT JOIN instruments i ON i.name = p.symbol
  WHERE p.type IN (0, 1)
)
"""

INGEST_TERMINAL_SNAPSHOTS = "WITH " + _TERMINAL_POSITIONS.strip() + "\nSELECT * FROM positions"

BASKET_SUMMARY = "WITH " + _TERMINAL_POSITIONS.strip() + r"""
SELECT snapshot_id, any_value(account_id) AS account_id, any_value(snapshot_ts) AS snapshot_ts, symbol, side,
       count(*) AS positions, sum(profit) AS profit, arg_max(ticket, (open_ts, ticket)) AS last_ticket,
       arg_max(centilots, (open_ts, ticket)) AS last_centilots, arg_max(open_price, (open_ts, ticket)) AS last_price
FROM positions GROUP BY snapshot_id, symbol, side
"""

ACCOUNT_PNL_TIMELINE = "WITH " + _TERMINAL_POSITIONS.strip() + r"""
SELECT p.snapshot_id, p.account_id, p.snapshot_ts, count(x.ticket) AS positions,
       CAST(coalesce(sum(x.centilots) FILTER (x.side = 1), 0) AS BIGINT) AS long_centilots,
       CAST(coalesce(sum(x.centilots) FILTER (x.side = -1), 0) AS BIGINT) AS short_centilots,
       coalesce(sum(coalesce(x.profit, 0)), 0) AS profit, coalesce(sum(coalesce(x.swap, 0)), 0) AS swap
FROM polls p LEFT JOIN positions x USING (snapshot_id)
GROUP BY p.snapshot_id, p.account_id, p.snapshot_ts
"""

CLOSE_SIDE_ORDERS = "WITH " + _TERMINAL_POSITIONS.strip() + r""",
latest AS (SELECT account_id, arg_max(snapshot_id, (snapshot_ts, snapshot_id)) AS snapshot_id FROM polls GROUP BY account_id)
SELECT p.account_id, p.snapshot_id, p.ticket, p.symbol, CAST(1 AS INTEGER) AS side, p.centilots
FROM positions p JOIN latest l USING (snapshot_id) WHERE p.side = -1
"""

ASOF_QUOTE = with_ticks(_TERMINAL_POSITIONS + r"""
SELECT p.snapshot_id, p.ticket, p.symbol, p.snapshot_ts, q.ts AS quote_ts, q.bid, q.ask
FROM positions p LEFT JOIN LATERAL (
  SELECT ts, bid, ask FROM ticks t WHERE t.symbol = p.symbol AND t.ts <= p.snapshot_ts
  ORDER BY t.ts DESC, t.quote_id DESC LIMIT 1) q ON true
""")

_CANDLES = r"""
e AS (SELECT page_id, requested_ts, instrument, granularity, price, unnest(candles) AS c FROM candle_pages),
rows AS (
  SELECT replace(upper(trim(instrument)), '/', '_') AS symbol, granularity,
         CASE price WHEN 'M' THEN 'mid' WHEN 'B' THEN 'bid' END AS component,
         try_cast(regexp_replace(trim(c.time), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMP) AS ts,
         CASE price WHEN 'M' THEN c.mid ELSE c.bid END AS o, c.volume AS volume, coalesce(c.complete, false) AS complete,
         requested_ts, page_id
  FROM e
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, granularity, component, ts
                               ORDER BY complete DESC, volume DESC NULLS LAST, requested_ts DESC NULLS LAST,
                                        page_id DESC NULLS LAST) AS r
  FROM rows WHERE ts IS NOT NULL AND component IS NOT NULL
),
history AS (
  SELECT symbol, granularity, component, ts,
         ts + to_seconds(CASE granularity WHEN 'S5' THEN 5 WHEN 'M1' THEN 60 WHEN 'M5' THEN 300
                                          WHEN 'H1' THEN 3600 WHEN 'H8' THEN 28800 END) AS end_ts,
         try_cast(trim(o.o) AS DOUBLE) AS open, try_cast(trim(o.h) AS DOUBLE) AS high,
         try_cast(trim(o.l) AS DOUBLE) AS low, try_cast(trim(o.c) AS DOUBLE) AS close, volume, complete
  FROM best WHERE r = 1
)
"""

BACKFILL_CANDLE_HISTORY = "WITH " + _CANDLES.strip() + "\nSELECT * FROM history"

HISTORY_COVERAGE = "WITH " + _CANDLES.strip() + r"""
SELECT symbol, granularity, component, count(*) AS bars, count(*) FILTER (complete) AS complete_bars,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM history GROUP BY ALL
"""

INGEST_TERMINAL_BARS = r"""
WITH d AS (
  SELECT i.alias AS symbol, b.timeframe, to_timestamp(b.time)::TIMESTAMP AS ts,
         to_timestamp(b.time)::TIMESTAMP + to_seconds(CASE b.timeframe WHEN 'M1' THEN 60 WHEN 'M5' THEN 300
                                             WHEN 'H1' THEN 3600 WHEN 'H4' THEN 14400 END) AS end_ts,
         b.open, b.high, b.low, b.close, b.tick_volume, b.spread, b.fetched_ts
  FROM terminal_bars b JOIN instruments i ON i.name = upper(trim(b.symbol))
),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts
                                   ORDER BY fetched_ts DESC, tick_volume DESC, close DESC) AS k FROM d)
SELECT symbol, timeframe, ts, end_ts, open, high, low, close, tick_volume, spread,
       end_ts <= fetched_ts AS complete, fetched_ts
FROM r WHERE k = 1
"""

ORDER_FILL_RATE = r"""
WITH o AS (
  SELECT r.*, CASE WHEN regexp_full_match(s0, '[A-Z]{6}') THEN substr(s0, 1, 3) || '_' || substr(s0, 4, 3) ELSE s0 END AS norm
  FROM (SELECT *, replace(upper(trim(instrument)), '/', '_') AS s0 FROM order_responses) r
),
l AS (
  SELECT o.account_id, i.alias AS symbol, CAST(o.sent_ts AS DATE) AS date,
    CASE WHEN o.channel = 'rest'
         THEN CASE WHEN json_extract(try_cast(o.body AS JSON), '$.orderFillTransaction') IS NOT NULL
                    AND json_type(json_extract(try_cast(o.body AS JSON), '$.orderFillTransaction')) = 'OBJECT'
                   THEN 'FILLED' ELSE 'STOP' END
         ELSE CASE WHEN o.retcode = 10009 THEN 'FILLED' ELSE 'STOP' END END AS status,
    o.channel = 'rest' AND coalesce(o.http_status IN (104, 502, 503), false) AS retryable
  FROM o LEFT JOIN instruments i ON i.alias = o.norm
)
SELECT account_id, symbol, date, count(*) AS requests, count(*) FILTER (status = 'FILLED') AS filled,
       count(*) FILTER (status = 'STOP') AS stopped, count(*) FILTER (retryable) AS retryable
FROM l GROUP BY ALL
"""


_LATEST_TICK = r"""
  SELECT ts, quote_id, bid, ask, bid_pts, ask_pts, tradeable FROM ticks t
  WHERE t.symbol = {sym} AND t.ts <= {at} ORDER BY t.ts DESC, t.quote_id DESC LIMIT 1
"""


def _latest_tick(sym: str, at: str) -> str:
    return _LATEST_TICK.format(sym=sym, at=at)


MARK_TO_MARKET = with_ticks(_TERMINAL_POSITIONS + r""",
q AS (
  SELECT p.*, d.pts_per_unit, l.bid, l.ask, l.bid_pts, l.ask_pts, l.ts AS qts
  FROM positions p LEFT JOIN dim d USING (symbol)
  LEFT JOIN LATERAL (""" + _latest_tick("p.symbol", "p.snapshot_ts") + r""") l ON true
)
SELECT snapshot_id, ticket, symbol, side, centilots, open_price,
       CASE WHEN qts IS NULL THEN NULL WHEN side = 1 THEN bid ELSE ask END AS mark,
       CASE WHEN qts IS NULL THEN NULL ELSE
         round_even(side * ((CASE WHEN side = 1 THEN bid_pts ELSE ask_pts END) - round(open_price * pts_per_unit))
                    * centilots * 135 / 1000.0, 0) END AS value
FROM q
""")

AVERAGE_ENTRY = "WITH " + _TERMINAL_POSITIONS.strip() + r""",
a AS (SELECT snapshot_id, symbol, side, sum(centilots / 100.0) AS lots, sum(centilots / 100.0 * open_price) AS cost
      FROM positions GROUP BY ALL)
SELECT a.snapshot_id, a.symbol, a.side, a.lots, a.cost,
       CASE WHEN a.lots <> 0 THEN round_even(a.cost / a.lots * pow(10, i.digits), 0) / pow(10, i.digits) END AS avg_price
FROM a LEFT JOIN instruments i ON i.alias = a.symbol
"""

POOLED_BASKET_CLOSES = "WITH " + _TERMINAL_POSITIONS.strip() + r""",
p AS (SELECT * FROM positions WHERE symbol IN ('USD_JPY', 'EUR_JPY', 'GBP_JPY')),
pooled AS (SELECT snapshot_id, side, sum(coalesce(profit, 0)) AS pooled_profit FROM p GROUP BY ALL
           HAVING sum(coalesce(profit, 0)) > 1000)
SELECT p.snapshot_id, p.account_id, p.ticket, p.symbol, CAST(-p.side AS INTEGER) AS side, p.centilots, pooled.pooled_profit
FROM p JOIN pooled USING (snapshot_id, side)
"""

STALE_POSITION_CLOSES = with_ticks(_TRADE_POSITIONS + r""",
due AS (
  SELECT *, epoch_us(snapshot_ts) - epoch_us(open_ts) AS age_us FROM positions
  WHERE epoch_us(snapshot_ts) - epoch_us(open_ts) >= 3600000000 OR profit > 0.3
)
SELECT d.account_id, d.poll_id, d.ticket, d.symbol, d.snapshot_ts AS ts, CAST(-d.side AS INTEGER) AS side, d.units,
       CAST(round_even(d.age_us / 60000000.0, 0) AS BIGINT) AS age_min,
       CASE WHEN d.age_us >= 3600000000 THEN 'age' ELSE 'profit' END AS reason,
       CASE WHEN d.side = 1 THEN l.bid ELSE l.ask END AS price
FROM due d LEFT JOIN LATERAL (""" + _latest_tick("d.symbol", "d.snapshot_ts") + r""") l ON true
""")

MISSING_SIDE_ENTRIES = with_ticks(_TRADE_POSITIONS + r""",
grid AS (SELECT account_id, poll_id, snapshot_ts, s.side
         FROM trade_polls CROSS JOIN (VALUES (1), (-1)) s(side)),
missing AS (
  SELECT g.* FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.poll_id = g.poll_id AND p.symbol = 'USD_JPY' AND p.side = g.side)
)
SELECT m.account_id, m.poll_id, 'USD_JPY' AS symbol, m.snapshot_ts AS ts, CAST(m.side AS INTEGER) AS side,
       CAST(1 AS BIGINT) AS units, CASE WHEN m.side = 1 THEN l.ask ELSE l.bid END AS price,
       CAST((CASE WHEN m.side = 1 THEN l.ask_pts ELSE l.bid_pts END) + m.side * 300 AS DOUBLE) / 1000 AS tp,
       CAST((CASE WHEN m.side = 1 THEN l.ask_pts ELSE l.bid_pts END) - m.side * 500 AS DOUBLE) / 1000 AS sl
FROM missing m LEFT JOIN LATERAL (""" + _latest_tick("'USD_JPY'", "m.snapshot_ts") + r""") l ON true
""")

POSITION_LIFECYCLE = "WITH " + _TRADE_POSITIONS.strip() + r""",
a AS (
  SELECT account_id, ticket, arg_max_null(symbol, (snapshot_ts, poll_id)) AS symbol,
         arg_max_null(side, (snapshot_ts, poll_id)) AS side, arg_max_null(units, (snapshot_ts, poll_id)) AS units,
         arg_max_null(open_ts, (snapshot_ts, poll_id)) AS open_ts, arg_max_null(open_price, (snapshot_ts, poll_id)) AS open_price,
         min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(DISTINCT poll_id) AS polls_seen,
         min(profit) AS min_profit, max(profit) AS max_profit,
         arg_max_null(profit, (snapshot_ts, poll_id)) AS last_profit
  FROM positions GROUP BY account_id, ticket
)
SELECT a.*, (SELECT min(p.snapshot_ts) FROM trade_polls p
             WHERE p.account_id = a.account_id AND p.snapshot_ts > a.last_seen) AS gone_ts
FROM a
"""

ORDER_OUTCOME_LOG = r"""
WITH o AS (
  SELECT r.*, CASE WHEN regexp_full_match(s0, '[A-Z]{6}') THEN substr(s0, 1, 3) || '_' || substr(s0, 4, 3) ELSE s0 END AS norm,
         try_cast(r.body AS JSON) AS j
  FROM (SELECT *, replace(upper(trim(instrument)), '/', '_') AS s0 FROM order_responses) r
),
f AS (
  SELECT o.*, coalesce(json_type(json_extract(j, '$.orderFillTransaction')) = 'OBJECT', false) AS has_fill,
         coalesce(json_type(json_extract(j, '$.orderCancelTransaction')) = 'OBJECT', false) AS has_cancel
  FROM o
)
SELECT f.response_id, f.account_id, f.sent_ts, f.channel, i.alias AS symbol,
  CASE WHEN f.channel = 'rest' THEN CASE WHEN has_fill THEN 'FILLED' ELSE 'STOP' END
       ELSE CASE WHEN f.retcode = 10009 THEN 'FILLED' ELSE 'STOP' END END AS status,
  CASE WHEN f.channel = 'rest' THEN
         CASE WHEN has_fill THEN json_extract_string(j, '$.orderFillTransaction.id')
              WHEN has_cancel THEN json_extract_string(j, '$.orderCancelTransaction.reason') END
       ELSE CASE WHEN f.retcode = 10009 THEN CAST(f.order_ticket AS VARCHAR) ELSE CAST(f.retcode AS VARCHAR) END
  END AS result,
  f.channel = 'rest' AND coalesce(f.http_status IN (104, 502, 503), false) AS retryable
FROM f LEFT JOIN instruments i ON i.alias = f.norm
"""

_EXPORT_BARS = r"""
e AS (
  SELECT i.alias AS symbol,
         try_strptime(replace(trim(b.bar_date), '.', '-') || ' ' || trim(b.bar_time), '%Y-%m-%d %H:%M:%S') AS ts,
         b.file_name, b.line_no, b.open, b.high, b.low, b.close, b.tickvol AS volume, b.spread
  FROM bar_exports b
  JOIN instruments i ON i.name = upper(regexp_extract(b.file_name, '([^/\\]+)_M1_[^/\\]*$', 1))
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY file_name DESC, line_no DESC) AS k
                 FROM e WHERE ts IS NOT NULL) WHERE k = 1
),
filled AS (
  SELECT symbol, ts, CAST(ts AS DATE) AS date,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close, volume, spread
  FROM one WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

INGEST_BAR_EXPORTS = "WITH " + _EXPORT_BARS.strip() + "\nSELECT * FROM filled"

TIME_SLICE = "WITH " + _EXPORT_BARS.strip() + r"""
SELECT symbol, ts, open, high, low, close, volume, spread FROM filled
WHERE ts >= TIMESTAMP '2024-03-05 00:00:00' AND ts < TIMESTAMP '2024-03-06 00:00:00'
"""

_H8_BID = r""",
cut AS (SELECT max(ts) AS m FROM ticks),
h8 AS (
  SELECT symbol, any_value(pts_per_unit) AS ppu,
         make_timestamp(CAST(floor(epoch_us(ts) / 28800000000) AS BIGINT) * 28800000000) AS bts,
         arg_min(bid_pts, (ts, quote_id)) AS o, max(bid_pts) AS h, min(bid_pts) AS l, arg_max(bid_pts, (ts, quote_id)) AS c
  FROM ticks GROUP BY symbol, bts
),
dirs AS (
  SELECT *, bts + INTERVAL 8 HOUR AS end_ts, sign(c - o) AS d FROM h8
  WHERE bts + INTERVAL 8 HOUR <= (SELECT m FROM cut)
),
sig AS (
  SELECT *, count(d) OVER w AS n, sum(d) OVER w AS s, min(l) OVER w AS lo, max(h) OVER w AS hi
  FROM dirs WINDOW w AS (PARTITION BY symbol ORDER BY bts ROWS 2 PRECEDING)
),
fired AS (
  SELECT symbol, end_ts, ppu, c, lo, hi, CASE WHEN s = 3 THEN 1 ELSE -1 END AS side
  FROM sig WHERE n = 3 AND abs(s) = 3
)
"""

THREE_CANDLE_BRACKET_ORDERS = with_ticks(_H8_BID.lstrip(",\n") + r""",
q AS (
  SELECT f.*, l.bid, l.ask, l.bid_pts, l.ask_pts, l.tradeable, l.ts AS qts
  FROM fired f LEFT JOIN LATERAL (""" + _latest_tick("f.symbol", "f.end_ts") + r""") l ON true
),
g AS (
  SELECT *, ask_pts - bid_pts AS spread_pts,
         CASE WHEN side = 1 THEN c - lo ELSE hi - c END + 20 AS distance_pts,
         CASE WHEN side = 1 THEN ask_pts ELSE bid_pts END AS price_pts
  FROM q WHERE qts IS NOT NULL AND tradeable AND ask_pts - bid_pts < 20
)
SELECT symbol, end_ts AS ts, CAST(side AS INTEGER) AS side, CAST(1 AS BIGINT) AS units,
       CASE WHEN side = 1 THEN ask ELSE bid END AS price,
       CAST(price_pts + side * distance_pts AS DOUBLE) / ppu AS tp,
       CAST(price_pts - side * distance_pts AS DOUBLE) / ppu AS sl,
       CAST(distance_pts AS BIGINT) AS distance_pts, CAST(spread_pts AS BIGINT) AS spread_pts
FROM g WHERE distance_pts >= spread_pts
""")

MOMENTUM_ALERT_ORDERS = with_ticks(r"""
m AS (
  SELECT *, ask_pts - lag(ask_pts) OVER w AS mv, lag(ask, 3) OVER w AS from_ask
  FROM ticks WINDOW w AS (PARTITION BY symbol ORDER BY ts, quote_id)
),
c AS (SELECT *, CASE WHEN mv > 50 THEN 1 WHEN mv < -50 THEN -1 ELSE 0 END AS cls FROM m),
r AS (
  SELECT *, CASE WHEN lag(mv) OVER w IS NULL OR cls <> lag(cls) OVER w THEN 1 ELSE 0 END AS new_run
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY ts, quote_id)
),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY symbol ORDER BY ts, quote_id ROWS UNBOUNDED PRECEDING) AS run FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY symbol, run ORDER BY ts, quote_id) AS pos FROM g)
SELECT symbol, ts, CAST(cls AS INTEGER) AS side, CAST(1 AS BIGINT) AS units,
       CASE WHEN cls = 1 THEN ask ELSE bid END AS price,
       CAST((CASE WHEN cls = 1 THEN ask_pts ELSE bid_pts END) + cls * 300 AS DOUBLE) / pts_per_unit AS tp,
       CAST((CASE WHEN cls = 1 THEN ask_pts ELSE bid_pts END) - cls * 500 AS DOUBLE) / pts_per_unit AS sl,
       quote_id, ask, from_ask,
       symbol || CASE WHEN cls = 1 THEN ' BUY ' ELSE ' SELL ' END || printf('%.' || digits || 'f', ask)
         || ' from ' || printf('%.' || digits || 'f', from_ask) AS message
FROM p WHERE cls <> 0 AND pos % 3 = 0
""")


_HOURLY_MID = r""",
hcut AS (SELECT max(ts) AS m FROM ticks),
hm AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS ts,
         arg_min((bid + ask) / 2, (ts, quote_id)) AS open, arg_max((bid + ask) / 2, (ts, quote_id)) AS close,
         arg_max(bid_pts + ask_pts, (ts, quote_id)) AS close2
  FROM ticks GROUP BY symbol, 2
)
"""

SMA_CROSSOVER_SIGNALS = with_ticks(_HOURLY_MID.lstrip(",\n") + r""",
s AS (
  SELECT symbol, ts, open, close,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS fast,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS slow,
    CASE WHEN count(close) OVER w20 = 20 THEN sign(sum(close2) OVER w10 * 20 - sum(close2) OVER w20 * 10) END AS d
  FROM hm
  WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
),
x AS (SELECT *, lag(d) OVER (PARTITION BY symbol ORDER BY ts) AS pd FROM s)
SELECT symbol, ts, CAST(CASE WHEN d > 0 THEN 1 ELSE -1 END AS INTEGER) AS side, fast, slow
FROM x WHERE d * pd = -1
""")

CROSSOVER_TRADES = with_ticks(_HOURLY_MID.lstrip(",\n") + r""",
s AS (
  SELECT symbol, ts, open,
    CASE WHEN count(close) OVER w20 = 20 THEN sign(sum(close2) OVER w10 * 20 - sum(close2) OVER w20 * 10) END AS d,
    lead(ts) OVER w AS nts, lead(open) OVER w AS nopen
  FROM hm
  WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
         w AS (PARTITION BY symbol ORDER BY ts)
),
x AS (SELECT *, lag(d) OVER (PARTITION BY symbol ORDER BY ts) AS pd FROM s),
fills AS (SELECT symbol, CASE WHEN d > 0 THEN 1 ELSE -1 END AS side, nts AS entry_ts, nopen AS entry_price
          FROM x WHERE d * pd = -1 AND nts IS NOT NULL),
t AS (SELECT *, lead(entry_ts) OVER w AS exit_ts, lead(entry_price) OVER w AS exit_price
      FROM fills WINDOW w AS (PARTITION BY symbol ORDER BY entry_ts))
SELECT symbol, entry_ts, CAST(side AS INTEGER) AS side, entry_price, exit_ts, exit_price,
       side * (exit_price / entry_price - 1) - 0.002 * (1 + exit_price / entry_price) AS ret
FROM t
""")

BOLLINGER_ORDERS = with_ticks(_HOURLY_MID.lstrip(",\n") + r""",
b AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no,
    CASE WHEN count(close) OVER w = 26 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(close) OVER w = 26 THEN stddev_samp(close) OVER w END AS dev
  FROM hm WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 25 PRECEDING)
),
sig AS (
  SELECT symbol, ts + INTERVAL 1 HOUR AS end_ts,
         CASE WHEN close < mid - 2 * dev THEN 1 WHEN close > mid + 2 * dev THEN -1 ELSE 0 END AS side
  FROM b WHERE bar_no > 100 AND dev IS NOT NULL AND ts + INTERVAL 1 HOUR <= (SELECT m FROM hcut)
)
SELECT s.symbol, s.end_ts AS ts, CAST(s.side AS INTEGER) AS side, CAST(10000 AS BIGINT) AS units,
       CASE WHEN s.side = 1 THEN l.ask ELSE l.bid END AS price, CAST(NULL AS DOUBLE) AS tp, CAST(NULL AS DOUBLE) AS sl
FROM sig s JOIN LATERAL (""" + _latest_tick("s.symbol", "s.end_ts") + r""") l ON true
WHERE s.side <> 0
""")

RANGE_BREAKOUT_ORDERS = with_ticks(r"""
cut AS (SELECT max(ts) AS m FROM ticks),
m1 AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS bts,
         arg_min(bid_pts + ask_pts, (ts, quote_id)) AS o2, max(bid_pts + ask_pts) AS h2,
         min(bid_pts + ask_pts) AS l2, arg_max(bid_pts + ask_pts, (ts, quote_id)) AS c2
  FROM ticks GROUP BY symbol, 2
),
sig AS (
  SELECT symbol, bts + INTERVAL 1 MINUTE AS end_ts, CASE WHEN o2 < c2 THEN 1 ELSE -1 END AS side
  FROM m1 WHERE h2 - l2 >= 200 AND bts + INTERVAL 1 MINUTE <= (SELECT m FROM cut)
)
SELECT s.symbol, s.end_ts AS ts, CAST(s.side AS INTEGER) AS side, CAST(100 AS BIGINT) AS units,
       CASE WHEN s.side = 1 THEN l.ask ELSE l.bid END AS price, CAST(NULL AS DOUBLE) AS tp, CAST(NULL AS DOUBLE) AS sl
FROM sig s JOIN LATERAL (""" + _latest_tick("s.symbol", "s.end_ts") + r""") l ON true
""")


GRID_BOT_ACTIONS = with_ticks(_TERMINAL_POSITIONS + r""",
held AS (SELECT DISTINCT account_id, symbol FROM positions WHERE symbol IS NOT NULL),
grid AS (
  SELECT p.snapshot_id, p.account_id, p.snapshot_ts, h.symbol, s.side, d.pts_per_unit
  FROM polls p JOIN held h USING (account_id) CROSS JOIN (VALUES (1), (-1)) s(side) JOIN dim d USING (symbol)
),
q AS (
  SELECT g.*, CASE WHEN g.side = 1 THEN l.ask ELSE l.bid END AS price,
         CASE WHEN g.side = 1 THEN l.ask_pts ELSE l.bid_pts END AS price_pts
  FROM grid g JOIN LATERAL (""" + _latest_tick("g.symbol", "g.snapshot_ts") + r""") l ON true
),
baskets AS (
  SELECT snapshot_id, symbol, side, count(*) AS n, sum(coalesce(profit, 0)) AS profit,
         arg_max(centilots, (open_ts, ticket)) AS last_c, arg_max(open_price, (open_ts, ticket)) AS last_price
  FROM positions GROUP BY ALL
),
j AS (SELECT q.*, b.n, b.profit, b.last_c, round(b.last_price * q.pts_per_unit) AS last_pts
      FROM q LEFT JOIN baskets b USING (snapshot_id, symbol, side))
SELECT snapshot_id, account_id, symbol, CAST(side AS INTEGER) AS side, 'open' AS action, CAST(1 AS BIGINT) AS centilots,
       price, CAST(NULL AS BIGINT) AS ticket FROM j WHERE n IS NULL
UNION ALL
SELECT snapshot_id, account_id, symbol, CAST(side AS INTEGER), 'add', CAST((3 * last_c + 1) // 2 AS BIGINT), price,
       CAST(NULL AS BIGINT)
FROM j WHERE n IS NOT NULL AND ((side = 1 AND price_pts < last_pts - 200) OR (side = -1 AND price_pts > last_pts + 200))
UNION ALL
SELECT j.snapshot_id, j.account_id, j.symbol, CAST(j.side AS INTEGER), 'close', p.centilots, j.price, p.ticket
FROM j JOIN positions p USING (snapshot_id, symbol, side) WHERE j.n IS NOT NULL AND j.profit > 143 * j.n
""")


def _snapshots(pairs: tuple[str, ...]) -> str:
    """Snapshots every 5 s with a tick of any watched pair; each pair's last
    tick at or before the bucket end."""
    names = ", ".join(f"('{p}')" for p in pairs)
    return r"""
snap_pairs(symbol) AS (VALUES """ + names + r"""),
watched AS (SELECT * FROM ticks WHERE symbol IN (SELECT symbol FROM snap_pairs)),
ends AS (SELECT DISTINCT make_timestamp(CAST(floor(epoch_us(ts) / 5000000) AS BIGINT) * 5000000 + 5000000) AS e
         FROM watched),
sq AS (
  SELECT e.e, p.symbol, l.ask, l.bid, l.ask_pts, l.bid_pts
  FROM ends e CROSS JOIN snap_pairs p
  LEFT JOIN LATERAL (SELECT ask, bid, ask_pts, bid_pts FROM watched t WHERE t.symbol = p.symbol AND t.ts <= e.e
                     ORDER BY t.ts DESC, t.quote_id DESC LIMIT 1) l ON true
),
mv AS (SELECT *, ask_pts - lag(ask_pts) OVER w AS move_pts, ask - lag(ask) OVER w AS ask_move
       FROM sq WINDOW w AS (PARTITION BY symbol ORDER BY e))
"""


CROSS_PAIR_JUMP_ORDERS = with_ticks(_snapshots(("GBP_JPY", "EUR_JPY", "USD_JPY")) + r""",
pr(symbol, k) AS (VALUES ('GBP_JPY', 1), ('EUR_JPY', 2), ('USD_JPY', 3)),
f AS (
  SELECT e, arg_min(mv.symbol, k) FILTER (abs(move_pts) >= 100) AS symbol,
         bool_or(move_pts <= -100) AS down
  FROM mv JOIN pr USING (symbol) GROUP BY e HAVING count(*) FILTER (abs(move_pts) >= 100) > 0
)
SELECT f.symbol, f.e AS ts, CAST(CASE WHEN f.down THEN -1 ELSE 1 END AS INTEGER) AS side, mv.move_pts,
       CAST(10 AS BIGINT) AS centilots,
       CASE WHEN f.down THEN mv.bid ELSE mv.ask END AS price,
       CAST(CASE WHEN f.down THEN mv.bid_pts ELSE mv.ask_pts END + CASE WHEN f.down THEN -300 ELSE 300 END AS DOUBLE)
         / 1000 AS tp,
       CAST(CASE WHEN f.down THEN mv.bid_pts ELSE mv.ask_pts END - CASE WHEN f.down THEN -300 ELSE 300 END AS DOUBLE)
         / 1000 AS sl
FROM f JOIN mv ON mv.e = f.e AND mv.symbol = f.symbol
""")

QUOTE_DIFFERENCE_LOG = with_ticks(_snapshots(("USD_JPY", "EUR_JPY", "GBP_JPY", "EUR_USD", "GBP_USD", "EUR_GBP")) + r""",
dd AS (SELECT mv.*, round_even(ask_move * pow(10, i.digits), 0) / pow(10, i.digits) AS d
       FROM mv JOIN instruments i ON i.alias = mv.symbol),
w AS (
  SELECT e - INTERVAL 5 SECOND AS ts,
    max(ask) FILTER (symbol = 'USD_JPY') AS USD_JPY, max(ask) FILTER (symbol = 'EUR_JPY') AS EUR_JPY,
    max(ask) FILTER (symbol = 'GBP_JPY') AS GBP_JPY, max(ask) FILTER (symbol = 'EUR_USD') AS EUR_USD,
    max(ask) FILTER (symbol = 'GBP_USD') AS GBP_USD, max(ask) FILTER (symbol = 'EUR_GBP') AS EUR_GBP,
    max(d) FILTER (symbol = 'USD_JPY') AS USD_JPY_d, max(d) FILTER (symbol = 'EUR_JPY') AS EUR_JPY_d,
    max(d) FILTER (symbol = 'GBP_JPY') AS GBP_JPY_d, max(d) FILTER (symbol = 'EUR_USD') AS EUR_USD_d,
    max(d) FILTER (symbol = 'GBP_USD') AS GBP_USD_d, max(d) FILTER (symbol = 'EUR_GBP') AS EUR_GBP_d
  FROM dd GROUP BY e
)
SELECT row_number() OVER (ORDER BY ts) AS no, * FROM w
""")


SNAPSHOT_PAGE = "SELECT * FROM (" + QUOTE_DIFFERENCE_LOG + ") WHERE no > 1 AND no <= 50"


SLOPE_CADENCE_ORDERS = with_ticks(_TRADE_POSITIONS + r""",
pl AS (SELECT poll_id, account_id, snapshot_ts, len(trades) = 0 AS flat,
              row_number() OVER (PARTITION BY account_id ORDER BY snapshot_ts, poll_id) AS rn FROM trade_polls),
f AS (SELECT *, coalesce(max(CASE WHEN flat THEN rn END) OVER (PARTITION BY account_id ORDER BY snapshot_ts, poll_id
                                                               ROWS UNBOUNDED PRECEDING), 0) AS f FROM pl),
due AS (SELECT * FROM f WHERE (rn - f) % 10 = 0),
cut AS (SELECT max(ts) AS m FROM ticks),
m1 AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS bts,
         arg_max(bid_pts + ask_pts, (ts, quote_id)) AS c2
  FROM ticks WHERE symbol = 'USD_JPY' GROUP BY 1
),
mm AS (
  SELECT bts + INTERVAL 1 MINUTE AS end_ts,
         CASE WHEN count(*) OVER w = 3 THEN round_even(CAST(sum(c2) OVER w AS DECIMAL(38, 6)) / 60, 0) END AS m
  FROM m1 WHERE bts + INTERVAL 1 MINUTE <= (SELECT m FROM cut)
  WINDOW w AS (ORDER BY bts ROWS 2 PRECEDING)
),
sl AS (SELECT end_ts, CASE WHEN m IS NOT NULL AND lag(m) OVER (ORDER BY end_ts) IS NOT NULL
                           THEN CASE WHEN m > lag(m) OVER (ORDER BY end_ts) THEN 1 ELSE -1 END END AS side
       FROM mm),
d AS (
  SELECT due.*, (SELECT side FROM sl WHERE sl.end_ts <= due.snapshot_ts ORDER BY sl.end_ts DESC LIMIT 1) AS side
  FROM due
)
SELECT d.account_id, d.poll_id, 'USD_JPY' AS symbol, d.snapshot_ts AS ts, CAST(d.side AS INTEGER) AS side,
       CAST(1 AS BIGINT) AS units, CASE WHEN d.side = 1 THEN l.ask ELSE l.bid END AS price,
       CAST(NULL AS DOUBLE) AS tp, CAST(NULL AS DOUBLE) AS sl
FROM d JOIN LATERAL (""" + _latest_tick("'USD_JPY'", "d.snapshot_ts") + r""") l ON true
WHERE d.side IS NOT NULL
""")


FLAT_GATE_INTENTS = r"""
WITH intents AS (""" + THREE_CANDLE_BRACKET_ORDERS + r"""),
""" + _TRADE_POSITIONS.strip() + r""",
held AS (SELECT DISTINCT account_id, symbol FROM positions WHERE symbol IS NOT NULL),
pairs AS (SELECT h.account_id, i.* FROM intents i JOIN held h USING (symbol)),
decided AS (
  SELECT p.*, l.poll_id, l.snapshot_ts AS poll_ts
  FROM pairs p JOIN LATERAL (SELECT poll_id, snapshot_ts FROM trade_polls t
                             WHERE t.account_id = p.account_id AND t.snapshot_ts <= p.ts
                             ORDER BY t.snapshot_ts DESC, t.poll_id DESC LIMIT 1) l ON true
)
SELECT account_id, symbol, ts, side, units, price, tp, sl, poll_ts FROM decided d
WHERE NOT EXISTS (SELECT 1 FROM positions x WHERE x.poll_id = d.poll_id AND x.symbol = d.symbol)
"""

HISTORY_REPAIR_REQUESTS = with_ticks(_BARS + "," + _CANDLES + r""",
needed AS (
  SELECT b.symbol, b.granularity, b.ts, b.end_ts, h.ts IS NULL AS missing
  FROM bars b LEFT JOIN history h
    ON h.symbol = b.symbol AND h.granularity = b.granularity AND h.ts = b.ts AND h.component = 'mid' AND h.complete
  WHERE b.component = 'mid' AND b.end_ts <= (SELECT m FROM cut)
),
runs AS (SELECT *, count(*) FILTER (NOT missing) OVER (PARTITION BY symbol, granularity ORDER BY ts) AS run FROM needed),
gaps AS (SELECT *, min(ts) OVER (PARTITION BY symbol, granularity, run) AS start FROM runs WHERE missing)
SELECT symbol, granularity, min(ts) AS from_ts, max(end_ts) AS to_ts, count(*) AS missing
FROM gaps
GROUP BY symbol, granularity, run, (epoch_us(ts) - epoch_us(start)) // (5000 * (epoch_us(end_ts) - epoch_us(ts)))
""")

PAIR_CORRELATION = with_ticks(_BARS + r""",
h AS (SELECT symbol, ts, close FROM bars WHERE granularity = 'H1' AND component = 'mid' AND end_ts <= (SELECT m FROM cut)),
p AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.ts, a.close AS ca, b.close AS cb
      FROM h a JOIN h b ON a.ts = b.ts AND a.symbol < b.symbol),
d AS (SELECT *, ln(ca / lag(ca) OVER w) AS ma, ln(cb / lag(cb) OVER w) AS mb FROM p
      WINDOW w AS (PARTITION BY symbol_a, symbol_b ORDER BY ts))
SELECT symbol_a, symbol_b, count(*) AS hours,
       CASE WHEN count(*) > 3 AND min(ca) < max(ca) AND min(cb) < max(cb) THEN corr(ma, mb) END AS correlation
FROM d GROUP BY symbol_a, symbol_b
""")

BASKET_EPISODES = "WITH " + _TERMINAL_POSITIONS.strip() + r""",
v AS (SELECT *, lag(snapshot_id) OVER w AS previous, lead(snapshot_ts) OVER w AS next_ts,
             row_number() OVER w AS n FROM polls WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_ts, snapshot_id)),
b AS (SELECT v.*, p.symbol, p.side, count(*) AS positions, sum(p.centilots) AS centilots,
             sum(CAST(coalesce(p.profit, 0) AS DECIMAL(28, 6))) AS profit
      FROM positions p JOIN v USING (snapshot_id) WHERE p.symbol IS NOT NULL GROUP BY ALL),
s AS (SELECT b.*, NOT EXISTS (
        SELECT 1 FROM positions x JOIN positions y ON x.ticket = y.ticket AND x.symbol = y.symbol AND x.side = y.side
        WHERE x.snapshot_id = b.snapshot_id AND y.snapshot_id = b.previous AND x.symbol = b.symbol AND x.side = b.side) AS begins FROM b),
x AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY account_id, symbol, side ORDER BY n) AS episode FROM s),
t AS (SELECT x.account_id, x.symbol, x.side, x.episode, count(DISTINCT p.ticket) AS tickets
      FROM x JOIN positions p ON p.snapshot_id = x.snapshot_id AND p.symbol = x.symbol AND p.side = x.side GROUP BY ALL)
SELECT account_id, symbol, side, arg_min(snapshot_id, n) AS first_snapshot_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       arg_max_null(next_ts, n) AS closed_ts, count(*) AS snapshots,
       any_value(t.tickets) AS tickets, max(positions) AS most_positions, max(centilots) AS most_centilots,
       CAST(min(profit) AS DOUBLE) AS worst_profit, CAST(arg_max(profit, n) AS DOUBLE) AS last_profit
FROM x JOIN t USING (account_id, symbol, side, episode) GROUP BY account_id, symbol, side, episode
"""

ORDER_GATE_AUDIT = with_ticks(r"""
orders AS (""" + ORDER_OUTCOME_LOG.strip() + r"""),
rest AS (WITH """ + _TRADE_POSITIONS.strip() + r""" SELECT poll_id, symbol FROM positions),
terminal AS (WITH """ + _TERMINAL_POSITIONS.strip() + r""" SELECT snapshot_id FROM positions),
views AS (
  SELECT 'rest' AS channel, account_id, poll_id AS view_id, snapshot_ts FROM trade_polls
  UNION ALL SELECT DISTINCT 'terminal', account_id, snapshot_id, snapshot_ts FROM terminal_snapshots WHERE positions IS NOT NULL
),
seen AS (
  SELECT o.*, (SELECT arg_max(v.view_id, (v.snapshot_ts, v.view_id)) FROM views v
               WHERE v.channel = o.channel AND v.account_id = o.account_id AND v.snapshot_ts <= o.sent_ts) AS view_id FROM orders o
),
gated AS (
  SELECT s.*, q.ask_pts - q.bid_pts AS spread_pts,
         CASE WHEN q.ts IS NULL THEN NULL WHEN NOT q.tradeable THEN 'CLOSED' WHEN q.ask_pts - q.bid_pts < 20 THEN 'GO' ELSE 'SKIP' END AS gate,
         CASE WHEN view_id IS NULL OR (channel = 'rest' AND symbol IS NULL) THEN NULL
              WHEN channel = 'rest' THEN (SELECT count(*) FROM rest r WHERE r.poll_id = s.view_id AND r.symbol = s.symbol)
              ELSE (SELECT count(*) FROM terminal t WHERE t.snapshot_id = s.view_id) END AS held
  FROM seen s LEFT JOIN LATERAL (""" + _latest_tick("s.symbol", "s.sent_ts") + r""") q ON true
)
SELECT response_id, account_id, sent_ts, channel, symbol, status, gate, spread_pts, held,
       coalesce(gate = 'GO' AND held = 0, false) AS passed
FROM gated
""")

ENTRY_RULE_MARKOUTS = with_ticks(r"""
intents AS (
""" + "\n  UNION ALL\n".join(f"SELECT '{rule}' AS rule, symbol, ts, side, price FROM ({sql.strip()})" for rule, sql in (
    ("three_candle", THREE_CANDLE_BRACKET_ORDERS), ("bollinger", BOLLINGER_ORDERS), ("momentum", MOMENTUM_ALERT_ORDERS),
    ("range_breakout", RANGE_BREAKOUT_ORDERS), ("cross_pair_jump", CROSS_PAIR_JUMP_ORDERS))) + r"""
),
h AS (SELECT i.*, m.minutes, i.ts + to_minutes(m.minutes) AS until, d.pts_per_unit
      FROM intents i JOIN dim d USING (symbol) CROSS JOIN (VALUES (1), (5), (60), (480)) m(minutes)),
r AS (
  SELECT h.*, until > (SELECT max(ts) FROM ticks) AS pending,
         side * (CASE WHEN side > 0 THEN q.bid_pts ELSE q.ask_pts END - CAST(round(price * pts_per_unit) AS BIGINT)) AS result
  FROM h LEFT JOIN LATERAL (""" + _latest_tick("h.symbol", "h.until") + r""") q ON true
)
SELECT rule, symbol, minutes, count(*) AS orders, count(*) FILTER (pending) AS pending,
       count(*) FILTER (NOT pending AND result > 0) AS won, sum(result) FILTER (NOT pending) AS total_pts,
       min(result) FILTER (NOT pending) AS worst_pts, max(result) FILTER (NOT pending) AS best_pts
FROM r GROUP BY rule, symbol, minutes
""")

BY_QUERY = {
    "ingest_instruments": INGEST_INSTRUMENTS,
    "ingest_quotes": INGEST_QUOTES,
    "spread_gate": SPREAD_GATE,
    "spread_history": SPREAD_HISTORY,
    "spread_quality_daily": SPREAD_QUALITY_DAILY,
    "quote_feed_latency": QUOTE_FEED_LATENCY,
    "quote_quality_report": QUOTE_QUALITY_REPORT,
    "latest_prices": LATEST_PRICES,
    "tokyo_daily_bars": TOKYO_DAILY_BARS,
    "calendar_coverage": CALENDAR_COVERAGE,
    "select_symbols": SELECT_SYMBOLS,
    "tick_price_diff": TICK_PRICE_DIFF,
    "resample_bars": RESAMPLE_BARS,
    "rolling_mean_std": ROLLING_MEAN_STD,
    "bollinger_bands": BOLLINGER_BANDS,
    "latest_bars": LATEST_BARS,
    "prior_session_levels": PRIOR_SESSION_LEVELS,
    "ingest_trade_polls": INGEST_TRADE_POLLS,
    "net_exposure": NET_EXPOSURE,
    "ingest_terminal_snapshots": INGEST_TERMINAL_SNAPSHOTS,
    "basket_summary": BASKET_SUMMARY,
    "account_pnl_timeline": ACCOUNT_PNL_TIMELINE,
    "close_side_orders": CLOSE_SIDE_ORDERS,
    "asof_quote": ASOF_QUOTE,
    "backfill_candle_history": BACKFILL_CANDLE_HISTORY,
    "history_coverage": HISTORY_COVERAGE,
    "ingest_terminal_bars": INGEST_TERMINAL_BARS,
    "order_fill_rate": ORDER_FILL_RATE,
    "mark_to_market": MARK_TO_MARKET,
    "average_entry": AVERAGE_ENTRY,
    "pooled_basket_closes": POOLED_BASKET_CLOSES,
    "stale_position_closes": STALE_POSITION_CLOSES,
    "missing_side_entries": MISSING_SIDE_ENTRIES,
    "position_lifecycle": POSITION_LIFECYCLE,
    "order_outcome_log": ORDER_OUTCOME_LOG,
    "ingest_bar_exports": INGEST_BAR_EXPORTS,
    "time_slice": TIME_SLICE,
    "three_candle_bracket_orders": THREE_CANDLE_BRACKET_ORDERS,
    "momentum_alert_orders": MOMENTUM_ALERT_ORDERS,
    "sma_crossover_signals": SMA_CROSSOVER_SIGNALS,
    "crossover_trades": CROSSOVER_TRADES,
    "bollinger_orders": BOLLINGER_ORDERS,
    "range_breakout_orders": RANGE_BREAKOUT_ORDERS,
    "grid_bot_actions": GRID_BOT_ACTIONS,
    "cross_pair_jump_orders": CROSS_PAIR_JUMP_ORDERS,
    "quote_difference_log": QUOTE_DIFFERENCE_LOG,
    "snapshot_page": SNAPSHOT_PAGE,
    "slope_cadence_orders": SLOPE_CADENCE_ORDERS,
    "flat_gate_intents": FLAT_GATE_INTENTS,
    "history_repair_requests": HISTORY_REPAIR_REQUESTS,
    "pair_correlation": PAIR_CORRELATION,
    "basket_episodes": BASKET_EPISODES,
    "order_gate_audit": ORDER_GATE_AUDIT,
    "entry_rule_markouts": ENTRY_RULE_MARKOUTS,
}


def all_queries() -> dict[str, str]:
    return dict(BY_QUERY)
