"""Common table expressions shared by the other ``*_sql`` modules, in DuckDB SQL.

They favor simplicity over performance because they serve as an independent reference implementation.
"""


def _event_time_sql(ts_expr: str) -> str:
    hh_mm_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    integer_part = f"try_cast(split_part({ts_expr}, '.', 1) AS BIGINT)"
    fractional_part = f"try_cast(rpad(split_part({ts_expr}, '.', 2), 6, '0') AS BIGINT)"
    return rf"""CASE
        WHEN regexp_full_match({ts_expr}, '\d+(\.\d+)?') THEN make_timestamptz(CASE
            WHEN {integer_part} < 100000000000 THEN {integer_part} * 1000000 + {fractional_part}
            WHEN {integer_part} < 100000000000000 THEN {integer_part} * 1000 + {fractional_part} // 1000 END)
        WHEN regexp_full_match({ts_expr},
            '\d\d\d\d-\d\d-\d\d([ T]{hh_mm_pattern}(:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?)?)?')
        THEN try_cast({ts_expr} AS TIMESTAMPTZ) END"""


def _json_number_sql(field_name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field_name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (doc ->> '$.{field_name}') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(doc ->> '$.{field_name}' AS DOUBLE) END"""


def _csv_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%'
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END)"""


def _csv_number_sql(index_expr: str) -> str:
    pattern = r" *(NaN|[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)) *"
    field = f"fields[{index_expr}]"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


def _column_index_sql(preferred_name_expr: str, *aliases: str) -> str:
    conditions = [
        f"name = {preferred_name_expr}",
        *(f"lower(name) = '{alias}'" for alias in aliases),
    ]
    return f"coalesce({', '.join(f'max(place) FILTER ({condition})' for condition in conditions)})::INTEGER"


def _late_flag_sql(source_table: str, arrival_col: str) -> str:
    return f"""
    SELECT *, coalesce(event_time <= newest - INTERVAL 10 MINUTE, false) AS late
    FROM {source_table} JOIN (
        SELECT topic, {arrival_col}, max(max(event_time)) OVER (PARTITION BY topic ORDER BY {arrival_col}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM {source_table} GROUP BY topic, {arrival_col}) USING (topic, {arrival_col})"""


REPAIRED_EVENT_TIME = rf"""coalesce({_event_time_sql("ts_text")}, CASE
    WHEN regexp_full_match(ts_text, '0*[1-9]\d{{14,16}}') THEN make_timestamptz(ts_text::BIGINT) END)"""

PARSED_MESSAGES = f"""
texts AS (SELECT *, decode(payload, 'replace') AS body FROM tick_messages),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END AS doc
    FROM texts),
fields AS (
    SELECT *, doc ->> '$.timestamp' AS ts_text,
        {_json_number_sql("price")} AS price, {_json_number_sql("volume")} AS volume
    FROM documents),
parsed AS MATERIALIZED (
    SELECT *, {_event_time_sql("ts_text")} AS event_time,
        price IS NOT NULL AND volume IS NOT NULL AND event_time IS NOT NULL AS accepted
    FROM fields)"""

STREAMED_LAYERS = f"""{PARSED_MESSAGES},
valid AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, broker_ts) AS batch
    FROM parsed WHERE accepted AND price > 0 AND volume >= 0),
arrived AS ({_late_flag_sql("valid", "batch")}),
silver AS (SELECT DISTINCT topic, ts_text, price, volume, event_time FROM arrived WHERE NOT late)"""

SILVER_TICKS = """
silver AS (
    SELECT topic, ts_text, price, volume, event_time, min(ingest_ts) AS ingest_ts, count(*) AS copies
    FROM bronze_ticks WHERE price > 0 AND volume >= 0 GROUP BY ALL)"""

CLEAN_TICKS = f"""{SILVER_TICKS},
ticks AS (SELECT * FROM silver WHERE isfinite(price) AND isfinite(volume))"""

QUOTABLE_TICKS = """
credible AS (
    SELECT * FROM bronze_ticks
    WHERE isfinite(price) AND isfinite(volume) AND price > 0 AND volume >= 0
        AND event_time <= ingest_ts + INTERVAL 5 MINUTE)"""

WATERMARKED_TICKS = f"""{SILVER_TICKS},
marked AS ({_late_flag_sql("silver", "ingest_ts")})"""

SILVER_MINUTES = """
SELECT topic, date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    avg(price) AS avg_price, sum(volume) AS total_volume
FROM silver GROUP BY ALL"""

VALID_WINDOWS = """
series AS (
    SELECT topic, start_ts AS window_start, epoch(start_ts)::BIGINT // 60 AS minute_no,
        avg_price, total_volume
    FROM gold_windows
    WHERE isfinite(avg_price) AND isfinite(total_volume) AND avg_price > 0 AND total_volume >= 0)"""

WINDOW_RETURNS = f"""{VALID_WINDOWS},
moves AS (
    SELECT w.*, ln(w.avg_price / b.avg_price) AS ret
    FROM series w LEFT JOIN series b ON b.topic = w.topic AND b.minute_no = w.minute_no - 1),
returns AS (SELECT * FROM moves WHERE ret IS NOT NULL)"""

_TIME_ALIASES = ("open time", "open_time", "timestamp", "time")
_VOLUME_ALIASES = ("volume", "basevolume", "base_volume", "taker_buy_base_asset_volume")

FILE_LAYOUTS = f"""
headers AS (SELECT file_id, {_csv_fields_sql("line_text")} AS names FROM history_lines WHERE line_no = 0),
header_names AS (
    SELECT file_id, names, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers),
layouts AS (
    SELECT file_id, topic, delivered_at, names,
        {_column_index_sql("coalesce(timestamp_col, 'timestamp')", *_TIME_ALIASES)} AS time_index,
        {_column_index_sql("coalesce(price_col, 'price')", "close", "price")} AS price_index,
        {_column_index_sql("coalesce(volume_col, 'volume')", *_VOLUME_ALIASES)} AS volume_index,
        {_column_index_sql("NULL", "open")} AS open_index,
        {_column_index_sql("NULL", "high")} AS high_index,
        {_column_index_sql("NULL", "low")} AS low_index
    FROM history_files LEFT JOIN header_names USING (file_id)
    GROUP BY file_id, topic, delivered_at, names)"""

HISTORY_RECORDS = f"""{FILE_LAYOUTS},
data_lines AS (
    SELECT *, {_csv_fields_sql("line_text")} AS fields
    FROM history_lines WHERE line_no > 0 AND line_text <> ''),
records AS MATERIALIZED (
    SELECT file_id, line_no, topic, delivered_at, len(fields) = len(names) AS fits_header,
        fields[time_index] AS ts_text, {_event_time_sql("fields[time_index]")} AS event_time,
        {_csv_number_sql("price_index")} AS price, {_csv_number_sql("volume_index")} AS volume,
        {_csv_number_sql("open_index")} AS open, {_csv_number_sql("high_index")} AS high,
        {_csv_number_sql("low_index")} AS low
    FROM data_lines JOIN layouts USING (file_id)
    WHERE time_index + price_index + volume_index IS NOT NULL)"""

HISTORY_CANDLES = f"""{HISTORY_RECORDS},
candles AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start,
        count(*) OVER (PARTITION BY topic, minute_start) AS versions
    FROM records
    WHERE event_time IS NOT NULL AND isfinite(price) AND isfinite(volume) AND price > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY topic, minute_start
        ORDER BY delivered_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1)"""
