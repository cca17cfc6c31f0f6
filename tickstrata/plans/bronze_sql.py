"""DuckDB reference SQL for the ingestion queries."""

from tickstrata.plans.inputs_sql import PARSED_MESSAGES, REPAIRED_EVENT_TIME

_POSITIONS = """
positions AS (
    SELECT * FROM offset_commits WHERE next_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""

_MEMBERS = """
members AS (
    SELECT topic, partition_no, msg_offset, broker_ts, accepted,
        unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS content,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM parsed)"""

PARSE_TICKS = f"""
WITH {PARSED_MESSAGES}
SELECT topic, partition_no, msg_offset, ts_text, price, volume FROM parsed"""

EVENT_TIME_FORMATS = f"""
WITH {PARSED_MESSAGES}
SELECT topic, partition_no, msg_offset, ts_text,
    CASE WHEN event_time IS NULL THEN 'unreadable' WHEN ts_text LIKE '____-%' THEN 'text'
        WHEN try_cast(split_part(ts_text, '.', 1) AS BIGINT) < 1e11 THEN 'seconds'
        ELSE 'millis' END AS time_format,
    event_time
FROM parsed WHERE ts_text IS NOT NULL"""

BRONZE_INGEST = f"""
WITH {PARSED_MESSAGES}
SELECT topic, ts_text, price, volume, event_time FROM parsed WHERE accepted"""

BRONZE_DEADLETTER = f"""
WITH {PARSED_MESSAGES}
SELECT topic, partition_no, msg_offset, broker_ts,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
        WHEN price IS NULL THEN 'bad_price' WHEN volume IS NULL THEN 'bad_volume'
        ELSE 'bad_time' END AS reason,
    octet_length(payload) AS payload_bytes
FROM parsed WHERE NOT accepted"""

DEADLETTER_REPLAY = rf"""
WITH {PARSED_MESSAGES}, {_MEMBERS},
chosen AS (
    SELECT *, lower(field_name) AS name, content ->> '$' AS written,
        CASE WHEN regexp_full_match(written, 'NaN|-?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(written AS DOUBLE) END AS number
    FROM members WHERE NOT accepted
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset, name
        ORDER BY field_name = name DESC, place DESC) = 1),
repaired AS (
    SELECT topic, partition_no, msg_offset, max(written) FILTER (name = 'timestamp') AS ts_text,
        max(number) FILTER (name = 'price') AS price, max(number) FILTER (name = 'volume') AS volume
    FROM chosen GROUP BY ALL)
SELECT *, {REPAIRED_EVENT_TIME} AS event_time
FROM repaired WHERE price IS NOT NULL AND volume IS NOT NULL AND event_time IS NOT NULL"""

DEADLETTER_UNREPAIRED = f"""
SELECT topic, reason, count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM ({BRONZE_DEADLETTER}) ANTI JOIN ({DEADLETTER_REPLAY}) USING (topic, partition_no, msg_offset)
GROUP BY ALL"""

BRONZE_RESUME_OFFSETS = f"""
WITH {PARSED_MESSAGES}, {_POSITIONS}
SELECT topic, partition_no, msg_offset, ts_text, price, volume, event_time
FROM parsed LEFT JOIN (FROM positions WHERE consumer_group = 'bronze-job') USING (topic, partition_no)
WHERE accepted AND coalesce(msg_offset >= next_offset, true)"""

BRONZE_CAPPED_CATCH_UP = f"""
WITH {PARSED_MESSAGES}
SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (accepted) AS accepted,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS lost_offsets
FROM parsed GROUP BY topic, partition_no"""

BRONZE_COMPACTION = """
SELECT event_time::DATE AS event_date, topic, count(*) AS row_count, min(event_time) AS first_event,
    max(event_time) AS last_event, max(ingest_ts) AS last_ingest
FROM bronze_ticks GROUP BY ALL"""

CONSUMER_LAG = f"""
WITH {_POSITIONS},
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM tick_messages)
SELECT consumer_group, topic, partition_no, next_offset,
    count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
    min(broker_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread,
    coalesce(next_offset < min(msg_offset), false) AS expired
FROM offered LEFT JOIN positions USING (consumer_group, topic, partition_no)
GROUP BY consumer_group, topic, partition_no, next_offset"""

TOPIC_THROUGHPUT = """
WITH stamped AS (
    SELECT *, date_trunc('hour', broker_ts) AS hour_start,
        time_bucket(INTERVAL 10 SECOND, broker_ts) AS batch
    FROM tick_messages),
peaks AS (
    SELECT topic, hour_start, count(*) AS peak_messages, batch AS peak_start
    FROM stamped GROUP BY topic, hour_start, batch
    QUALIFY row_number() OVER (PARTITION BY topic, hour_start ORDER BY count(*) DESC, batch) = 1)
SELECT topic, hour_start, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT partition_no) AS active_partitions, peak_messages, peak_start
FROM stamped JOIN peaks USING (topic, hour_start) GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {PARSED_MESSAGES}, {_MEMBERS},
typed AS (
    SELECT *, CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(content), 'null')) END AS json_type
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY topic, partition_no, msg_offset, field_name))
SELECT topic, field_name, json_type, count(*) AS messages,
    min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    (field_name IN ('timestamp', 'price', 'volume') AND json_type = 'number')
        OR (field_name = 'timestamp' AND json_type = 'string') AS expected
FROM typed GROUP BY topic, field_name, json_type"""

BRONZE_LIVE_CUTOVER = f"""
WITH {PARSED_MESSAGES},
boundaries AS (
    SELECT topic, partition_no, max(msg_offset) AS boundary
    FROM tick_messages WHERE broker_ts < '2024-03-04 00:00:00Z' GROUP BY ALL)
SELECT topic, partition_no, msg_offset, ts_text, price, volume, event_time,
    CASE WHEN msg_offset <= boundary THEN 'backlog' ELSE 'live' END AS origin
FROM parsed LEFT JOIN boundaries USING (topic, partition_no) WHERE accepted"""
