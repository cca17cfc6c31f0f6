"""DuckDB reference SQL for the history queries."""

from tickstrata.plans.inputs_sql import (
    FILE_LAYOUTS,
    HISTORY_CANDLES,
    HISTORY_RECORDS,
    SILVER_MINUTES,
    VALID_WINDOWS,
)

HISTORY_COLUMN_MAPPING = f"""
WITH {FILE_LAYOUTS}
SELECT file_id, names[time_index] AS time_name, time_index, names[price_index] AS price_name,
    price_index, names[volume_index] AS volume_name, volume_index,
    concat_ws(',', CASE WHEN time_index IS NULL THEN 'timestamp' END,
        CASE WHEN price_index IS NULL THEN 'price' END,
        CASE WHEN volume_index IS NULL THEN 'volume' END) AS missing
FROM layouts"""

HISTORY_BACKFILL = f"""
WITH {HISTORY_RECORDS}
SELECT file_id, topic, ts_text, price, volume
FROM records WHERE price IS NOT NULL AND volume IS NOT NULL"""

BACKFILL_COUNTS = f"""
WITH {HISTORY_RECORDS}
SELECT *, data_lines - sent AS skipped
FROM (
    SELECT file_id, topic, time_index + price_index + volume_index IS NOT NULL AS mapped,
        (SELECT count(*) FROM data_lines d WHERE d.file_id = l.file_id) AS data_lines,
        (SELECT count(price + volume) FROM records r WHERE r.file_id = l.file_id) AS sent
    FROM layouts l)"""

REPLAY_TIME_SLICES = f"""
WITH {HISTORY_RECORDS}
SELECT file_id, line_no, topic, event_time, price, volume,
    row_number() OVER (PARTITION BY topic ORDER BY event_time, file_id, line_no) AS seq_no,
    (seq_no - 1) // 500 AS slice_no
FROM records WHERE event_time IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL"""

HISTORY_TO_GOLD = f"""
WITH {HISTORY_RECORDS},
silver AS (
    SELECT DISTINCT topic, ts_text, price, volume, event_time
    FROM records WHERE event_time IS NOT NULL AND price > 0 AND volume >= 0)
{SILVER_MINUTES}"""

GOLD_FILL_FROM_HISTORY = f"""
WITH {HISTORY_CANDLES}
SELECT topic, start_ts AS window_start, avg_price, total_volume, 'stored' AS origin FROM gold_windows
UNION ALL
SELECT topic, minute_start, price, volume, 'history' FROM candles c
WHERE NOT EXISTS (FROM gold_windows g WHERE g.topic = c.topic AND g.start_ts = c.minute_start)
    AND minute_start > (SELECT min(start_ts) FROM gold_windows g WHERE g.topic = c.topic)
    AND minute_start < (SELECT max(start_ts) FROM gold_windows g WHERE g.topic = c.topic)"""

HISTORY_MERGE_REVISIONS = f"""
WITH {HISTORY_CANDLES}
SELECT topic, minute_start, price, volume, file_id, line_no, versions FROM candles"""

CANDLE_VALIDATION = f"""
WITH {HISTORY_RECORDS},
checked AS (
    SELECT file_id, line_no, [
        CASE WHEN NOT fits_header THEN 'field_count' END,
        CASE WHEN event_time IS NULL THEN 'bad_time' END,
        CASE WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price' END,
        CASE WHEN (isfinite(volume) AND volume >= 0) IS NOT TRUE THEN 'bad_volume' END,
        CASE WHEN event_time <= last_value(event_time IGNORE NULLS) OVER (PARTITION BY file_id
            ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'time_order' END,
        CASE WHEN isfinite(high) AND isfinite(low) AND isfinite(price)
            AND (price > high OR price < low) THEN 'price_range' END] AS rules
    FROM records)
SELECT * FROM (SELECT file_id, line_no, unnest(rules) AS rule_name FROM checked)
WHERE rule_name IS NOT NULL"""

CANDLE_RESAMPLE = f"""
WITH {HISTORY_CANDLES}
SELECT topic, size_minutes, time_bucket(to_minutes(size_minutes), minute_start) AS window_start,
    arg_min(if(isfinite(open) AND open > 0, open, price), minute_start) AS open_price,
    max(if(isfinite(high) AND high > 0, high, price)) AS high_price,
    min(if(isfinite(low) AND low > 0, low, price)) AS low_price,
    arg_max(price, minute_start) AS close_price, sum(volume) AS total_volume, count(*) AS candles
FROM (SELECT *, unnest([60, 1440]) AS size_minutes FROM candles) GROUP BY ALL"""

HISTORY_LIVE_RECONCILE = f"""
WITH {HISTORY_CANDLES}, {VALID_WINDOWS}
SELECT topic, window_start::DATE AS trade_date, count(price + avg_price) AS both_minutes,
    count(*) FILTER (price IS NULL) AS gold_only, count(*) FILTER (avg_price IS NULL) AS history_only,
    count(*) FILTER (abs(avg_price - price) > 1e-3 * price) AS price_mismatches,
    sum(total_volume) FILTER (price IS NOT NULL) AS gold_volume,
    sum(volume) FILTER (avg_price IS NOT NULL) AS history_volume
FROM series FULL JOIN (SELECT *, minute_start AS window_start FROM candles) USING (topic, window_start)
GROUP BY ALL"""

HISTORY_REQUESTS = f"""
SELECT topic, lag(window_start) OVER (PARTITION BY topic ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
    window_start AS gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM ({GOLD_FILL_FROM_HISTORY}) QUALIFY gap_start < gap_end"""
