"""DuckDB reference queries for bronze-to-silver cleaning."""

from tickstrata.plans.inputs_sql import (
    CLEAN_TICKS,
    HISTORY_RECORDS,
    SILVER_TICKS,
    STREAMED_LAYERS,
    WATERMARKED_TICKS,
)

SILVER_TRANSFORM = f"""
WITH {WATERMARKED_TICKS}
SELECT topic, ts_text, price, volume, event_time, ingest_ts FROM marked WHERE NOT late"""

SILVER_LATE_TICKS = f"""
WITH {WATERMARKED_TICKS}
SELECT topic, ts_text, price, volume, event_time, ingest_ts,
    newest - INTERVAL 10 MINUTE AS watermark_ts,
    epoch_us(watermark_ts) - epoch_us(event_time) AS behind_us
FROM marked WHERE late"""

_DAILY_RUNS = """
dated AS (
    SELECT *, ingest_ts::DATE AS run_date, price > 0 AND volume >= 0 AS valid,
        event_time > ingest_ts + INTERVAL 5 MINUTE AS future
    FROM bronze_ticks),
runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) - 1 AS batch_no,
        max(max(event_time) FILTER (valid AND NOT future)) OVER earlier - INTERVAL 10 MINUTE AS guarded,
        max(max(event_time) FILTER (valid)) OVER earlier - INTERVAL 10 MINUTE AS unguarded
    FROM dated GROUP BY run_date
    WINDOW earlier AS (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

SILVER_FUTURE_GUARD = f"""
WITH {_DAILY_RUNS}
SELECT DISTINCT topic, ts_text, price, volume, event_time FROM dated JOIN runs USING (run_date)
WHERE valid AND NOT future AND coalesce(event_time > guarded, true)"""

SILVER_SHARED_WATERMARK = f"""
WITH {_DAILY_RUNS}
SELECT DISTINCT topic, ts_text, price, volume, event_time FROM dated JOIN runs USING (run_date)
WHERE valid AND event_time > greatest(to_timestamp(0), date_trunc('millisecond', unguarded))"""

SILVER_GUARD_RUNS = f"""
WITH {_DAILY_RUNS}
SELECT batch_no, guarded AS watermark_ts, count(*) FILTER (valid) AS valid_rows,
    count(*) FILTER (valid AND future) AS future_rows,
    count(*) FILTER (valid AND NOT future AND event_time <= guarded) AS late_rows
FROM dated JOIN runs USING (run_date) GROUP BY ALL"""

SILVER_REBUILD = f"""
WITH {CLEAN_TICKS}
SELECT topic, ts_text, price, volume, event_time, ingest_ts, event_time::DATE AS event_date, copies
FROM ticks"""

SILVER_MERGE_HISTORY = f"""
WITH {SILVER_TICKS}, {HISTORY_RECORDS}
SELECT topic, ts_text, price, volume, event_time, max(origin) AS origin
FROM (
    SELECT *, 'live' AS origin FROM silver
    UNION ALL BY NAME
    SELECT *, 'history' AS origin FROM records
    WHERE event_time IS NOT NULL AND price > 0 AND volume >= 0)
GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
WITH {STREAMED_LAYERS},
intake AS (
    SELECT topic, count(*) AS messages, count(*) FILTER (NOT accepted) AS rejected,
        count(*) FILTER (accepted AND (price <= 0 OR volume < 0)) AS invalid
    FROM parsed GROUP BY topic),
fates AS (
    SELECT *, (SELECT count(*) FROM arrived a WHERE a.topic = i.topic AND a.late) AS late,
        (SELECT count(*) FROM silver s WHERE s.topic = i.topic) AS kept,
        (SELECT count(DISTINCT date_trunc('minute', event_time)) FROM silver s
            WHERE s.topic = i.topic) AS minute_windows
    FROM intake i)
SELECT topic, messages, rejected, invalid, late,
    messages - rejected - invalid - late - kept AS repeated, kept, minute_windows
FROM fates"""

WATERMARK_LOSS_BY_DELAY = f"""
WITH {WATERMARKED_TICKS},
tried AS (SELECT *, unnest([1, 5, 10, 30, 60]) AS delay_minutes FROM marked),
screened AS (SELECT *, event_time + to_minutes(delay_minutes) <= newest AS lost FROM tried)
SELECT topic, delay_minutes, count(*) AS ticks, count(*) FILTER (lost) AS lost_ticks,
    count(DISTINCT date_trunc('minute', event_time)) FILTER (lost) AS affected_windows
FROM screened GROUP BY ALL"""

SILVER_PURGE_REPAIR = f"""
WITH {SILVER_TICKS},
judged AS (
    SELECT *, isfinite(price) AND isfinite(volume) AND event_time <= ingest_ts + INTERVAL 5 MINUTE AS stays
    FROM silver)
SELECT topic, date_trunc('minute', event_time) AS window_start,
    CASE WHEN bool_and(stays) THEN 'kept' WHEN bool_or(stays) THEN 'recomputed' ELSE 'deleted' END AS outcome,
    count(*) FILTER (NOT stays) AS purged_ticks,
    avg(price) FILTER (stays) AS avg_price, sum(volume) FILTER (stays) AS total_volume
FROM judged GROUP BY ALL"""

TICK_RETENTION = f"""
WITH {CLEAN_TICKS}
SELECT topic, date_trunc('hour', event_time) AS hour_start,
    CASE WHEN min(event_time)::DATE < (SELECT max(ingest_ts)::DATE - 1 FROM ticks) THEN 'summary'
        ELSE 'raw' END AS tier,
    count(*) AS tick_count, avg(price) AS avg_price, min(price) AS low_price, max(price) AS high_price,
    sum(volume) AS total_volume
FROM ticks GROUP BY topic, hour_start"""
