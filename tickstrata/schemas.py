"""Schema definitions for the input tables and the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Select the expected columns, or raise ``ValueError`` listing every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {expected_type}, found {actual_types.get(field.name, 'no such column')}"
        for field in expected_schema.fields
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise ValueError(
            "The input does not match its declared schema: " + "; ".join(mismatches)
        )
    return df.select(*expected_schema.names)


PARTITION = schema(topic=STRING, partition_no=LONG)
ADDRESS = schema(PARTITION, msg_offset=LONG)
MESSAGE = schema(ADDRESS, broker_ts=TIMESTAMP, msg_key=BINARY, payload=BINARY)
DEAD_LETTER = schema(ADDRESS, broker_ts=TIMESTAMP, reason=STRING, payload=BINARY)
OFFSET_COMMIT = schema(
    PARTITION, consumer_group=STRING, next_offset=LONG, committed_at=TIMESTAMP
)

# These five columns form the deduplication key for ticks.
TICK = schema(
    topic=STRING, ts_text=STRING, price=DOUBLE, volume=DOUBLE, event_time=TIMESTAMP
)
BRONZE = schema(TICK, ingest_ts=TIMESTAMP)
ADDRESSED_BRONZE = schema(BRONZE, partition_no=LONG, msg_offset=LONG)
SILVER = BRONZE

WINDOW_STATS = schema(avg_price=DOUBLE, total_volume=DOUBLE)
GOLD = schema(
    schema(topic=STRING, window=schema(start=TIMESTAMP, end=TIMESTAMP)), WINDOW_STATS
)
FLAT_GOLD = schema(
    schema(topic=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP), WINDOW_STATS
)
SERIES = schema(schema(topic=STRING, window_start=TIMESTAMP), WINDOW_STATS)
MERGED_GOLD = schema(SERIES, origin=STRING)

# Layer schemas for a single-instrument deployment.
FEED_TICK = schema(
    timestamp=STRING,
    price=DOUBLE,
    volume=DOUBLE,
    event_time=TIMESTAMP,
    ingest_ts=TIMESTAMP,
)
FEED_GOLD = GOLD[1:]

PREFERRED_NAMES = schema(timestamp_col=STRING, price_col=STRING, volume_col=STRING)
HISTORY_FILE = schema(
    schema(file_id=LONG, topic=STRING, file_name=STRING, delivered_at=TIMESTAMP),
    PREFERRED_NAMES,
)
HISTORY_LINE = schema(file_id=LONG, line_no=LONG, line_text=STRING)
HISTORY_DOWNLOAD = schema(
    download_id=LONG,
    topic=STRING,
    file_name=STRING,
    content_type=STRING,
    file_bytes=BINARY,
)
