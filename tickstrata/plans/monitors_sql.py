"""DuckDB reference queries for the final results of the live views."""

from tickstrata.plans.inputs_sql import CLEAN_TICKS, QUOTABLE_TICKS

STREAM_SLIDING_STATS = f"""
WITH {CLEAN_TICKS}
SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS tick_count,
    avg(price) AS avg_price, min(price) AS low_price, max(price) AS high_price,
    sum(volume) AS total_volume
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM ticks)
GROUP BY topic, window_start"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {CLEAN_TICKS},
spaced AS (
    SELECT *, event_time - INTERVAL 60 SECOND
        > lag(event_time) OVER (PARTITION BY topic ORDER BY event_time) AS opens
    FROM ticks),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY event_time) AS session_no
    FROM spaced)
SELECT topic, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS tick_count,
    avg(price) AS avg_price, sum(volume) AS total_volume
FROM numbered GROUP BY topic, session_no"""

STREAM_LATEST_PRICE = f"""
WITH {QUOTABLE_TICKS}
SELECT topic, event_time, price, volume FROM credible
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY event_time DESC, price DESC, volume DESC) = 1"""

STREAM_PRICE_ALERTS = f"""
WITH {QUOTABLE_TICKS},
candidates AS (
    FROM credible
    QUALIFY row_number() OVER (PARTITION BY topic, ingest_ts ORDER BY event_time DESC, price DESC) = 1),
quotes AS (
    FROM candidates
    QUALIFY coalesce(event_time > max(event_time) OVER (PARTITION BY topic ORDER BY ingest_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT topic, ingest_ts, event_time, price,
    lag(event_time) OVER arrival AS previous_time, lag(price) OVER arrival AS previous_price
FROM quotes WINDOW arrival AS (PARTITION BY topic ORDER BY ingest_ts)
QUALIFY abs(price - previous_price) > 1e-2 * previous_price"""

STREAM_RANGE_BREAKOUTS = f"""
WITH {CLEAN_TICKS},
ranges AS (
    SELECT topic, min(avg_price) AS low, max(avg_price) AS high
    FROM gold_windows WHERE isfinite(avg_price) AND avg_price > 0 GROUP BY topic),
compared AS (
    SELECT *, date_trunc('minute', event_time) AS window_start FROM ticks JOIN ranges USING (topic))
SELECT topic, window_start, 'above' AS side, count(*) AS tick_count, high AS range_price,
    max(price) AS extreme_price
FROM compared WHERE price > high GROUP BY ALL
UNION ALL
SELECT topic, window_start, 'below', count(*), low, min(price)
FROM compared WHERE price < low GROUP BY ALL"""
