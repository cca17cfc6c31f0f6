"""DuckDB reference SQL for the aggregation and dashboard queries."""

from tickstrata.plans.inputs_sql import (
    CLEAN_TICKS,
    QUOTABLE_TICKS,
    PARSED_MESSAGES,
    SILVER_MINUTES,
    SILVER_TICKS,
    STREAMED_LAYERS,
    WATERMARKED_TICKS,
)

_STORED = "stored AS (SELECT topic, start_ts AS window_start, avg_price, total_volume FROM gold_windows)"

GOLD_AGGREGATE = f"WITH {SILVER_TICKS} {SILVER_MINUTES}"

GOLD_UPSERT = f"""
WITH {SILVER_TICKS}, {_STORED}, live AS ({SILVER_MINUTES})
SELECT topic, window_start, coalesce(l.avg_price, s.avg_price) AS avg_price,
    coalesce(l.total_volume, s.total_volume) AS total_volume,
    CASE WHEN l.avg_price IS NULL THEN 'kept' WHEN s.avg_price IS NULL THEN 'inserted'
        ELSE 'updated' END AS origin
FROM stored s FULL JOIN live l USING (topic, window_start)"""

GOLD_CLOSED_WINDOWS = f"""
WITH {QUOTABLE_TICKS}, silver AS (SELECT DISTINCT * EXCLUDE (ingest_ts) FROM credible)
SELECT * FROM ({SILVER_MINUTES})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM silver)"""

GOLD_WINDOW_SIZES = f"""
WITH {CLEAN_TICKS}
SELECT topic, size_minutes, time_bucket(to_minutes(size_minutes), event_time) AS window_start,
    count(*) AS tick_count, avg(price) AS avg_price, sum(volume) AS total_volume
FROM (SELECT *, unnest([1, 5, 15, 60, 1440]) AS size_minutes FROM ticks) GROUP BY ALL"""

GOLD_SNAPSHOT_CHANGES = f"""
WITH {CLEAN_TICKS},
dated AS (
    SELECT *, ingest_ts::DATE AS arrival, date_trunc('minute', event_time) AS window_start FROM ticks),
gains AS (SELECT DISTINCT arrival AS snapshot_date, topic, window_start FROM dated)
SELECT snapshot_date, topic, window_start,
    CASE WHEN min(arrival) = snapshot_date THEN 'insert' ELSE 'update' END AS change_type,
    count(*) AS tick_count, avg(price) AS avg_price, sum(volume) AS total_volume
FROM gains JOIN dated USING (topic, window_start) WHERE arrival <= snapshot_date
GROUP BY snapshot_date, topic, window_start"""

GOLD_WINDOW_AUDIT = f"""
WITH {WATERMARKED_TICKS}, {_STORED},
computed AS (
    SELECT topic, date_trunc('minute', event_time) AS window_start,
        avg(price) FILTER (NOT late) AS live_price, sum(volume) FILTER (NOT late) AS live_volume,
        avg(price) AS expected_price, sum(volume) AS expected_volume
    FROM marked GROUP BY ALL),
sides AS (
    SELECT topic, window_start, coalesce(live_price, avg_price) AS published_price,
        coalesce(live_volume, total_volume) AS published_volume, expected_price, expected_volume
    FROM computed FULL JOIN stored USING (topic, window_start))
SELECT topic, window_start,
    CASE WHEN published_price IS NULL THEN 'missing' WHEN expected_price IS NULL THEN 'unbacked'
        WHEN (published_price = expected_price OR abs(published_price / expected_price - 1) <= 1e-9)
            AND (published_volume = expected_volume
                OR abs(published_volume / nullif(expected_volume, 0) - 1) <= 1e-9) THEN 'ok'
        ELSE 'differs' END AS status,
    published_price, published_volume, expected_price, expected_volume
FROM sides"""

MEDALLION_STREAM = f"WITH {STREAMED_LAYERS} {SILVER_MINUTES}"

MEDALLION_RESTART = f"""
WITH {STREAMED_LAYERS}
SELECT topic, layer, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM (
    SELECT topic, 'bronze' AS layer, event_time FROM parsed WHERE accepted
    UNION ALL SELECT topic, 'silver', event_time FROM silver
    UNION ALL SELECT topic, 'gold', window_start FROM ({SILVER_MINUTES}))
GROUP BY ALL"""

DASHBOARD_SERIES = f"""
WITH {_STORED}
SELECT topic, window_start, row_number() OVER (PARTITION BY topic ORDER BY window_start) AS seq_no,
    avg_price, total_volume
FROM stored ORDER BY topic, window_start"""

DASHBOARD_LATEST_WINDOWS = f"""
WITH {_STORED},
newest AS (
    FROM stored QUALIFY row_number() OVER (PARTITION BY topic ORDER BY window_start DESC) <= 10)
SELECT topic, window_start, row_number() OVER (PARTITION BY topic ORDER BY window_start) AS seq_no,
    avg_price, total_volume
FROM newest ORDER BY topic, window_start"""

DASHBOARD_PRICE_SERIES = (
    f"WITH {_STORED} SELECT topic, window_start, avg_price FROM stored ORDER BY ALL"
)

DASHBOARD_VOLUME_SERIES = (
    f"WITH {_STORED} SELECT topic, window_start, total_volume FROM stored ORDER BY ALL"
)

MEDALLION_SCHEMA_UPGRADE = f"""
WITH {PARSED_MESSAGES},
silver AS (
    SELECT *, list_reverse(json_extract(doc, '$.*'))[list_position(list_reverse(json_keys(doc)), 'side')] AS sent,
        CASE WHEN broker_ts >= '2024-03-04 00:10:00Z' AND json_type(sent) = 'VARCHAR' THEN sent ->> '$' END AS side
    FROM parsed WHERE accepted AND isfinite(price) AND isfinite(volume) AND price > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY topic, ts_text, price, volume
        ORDER BY broker_ts, partition_no, msg_offset) = 1)
SELECT topic, date_trunc('minute', event_time) AS window_start, avg(price) AS avg_price, sum(volume) AS total_volume,
    coalesce(sum(volume) FILTER (side = 'buy'), 0) AS buy_volume,
    coalesce(sum(volume) FILTER (side = 'sell'), 0) AS sell_volume
FROM silver GROUP BY ALL"""
