"""Convert between broker messages and bronze ticks. All operators support batch and streaming input."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    isnotnull,
    length,
    lit,
    try_element_at,
    when,
)

from tickstrata.functions import payloads
from tickstrata.functions.text import ascii_lower
from tickstrata.functions.times import (
    SECOND,
    event_time,
    floor_time,
    parse_epoch_micros,
)
from tickstrata.operators.shaping import with_pushdown_barrier

TRIGGER_INTERVAL = 10 * SECOND


def decode_payload() -> Column:
    """Decode the ``payload`` bytes to a string. Invalid UTF-8 bytes become U+FFFD once parsed."""
    return col("payload").cast("string")


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Add ``ts_text``, ``price`` and ``volume``, each null if its field is missing or has the wrong type.

    ``is_object`` indicates whether the payload is a single JSON object. Field names are case-sensitive
    and other fields are ignored.
    """
    text = decode_payload()
    is_canonical = col("_usual")
    parsed = messages.withColumn(
        "_usual", payloads.is_canonical_payload(text)
    ).withColumn("_parsed", when(~is_canonical, payloads.parse_tick_tokens(text)))
    tokens = col("_tokens")
    fallback = {
        "ts_text": payloads.token_text(tokens[":timestamp"]),
        "price": payloads.token_number(tokens[":price"]),
        "volume": payloads.token_number(tokens[":volume"]),
    }
    fast_path = payloads.parse_canonical_tick(text)
    return with_pushdown_barrier(
        parsed.withColumn("_tokens", payloads.get_single_object(col("_parsed"))),
        is_object=when(is_canonical, True).otherwise(tokens.isNotNull()),
        **{
            name: when(is_canonical, fast_path[name]).otherwise(fallback[name])
            for name in fallback
        },
    ).drop("_usual", "_parsed", "_tokens")


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time``, null where ``ts_text`` cannot be parsed."""
    return with_pushdown_barrier(ticks, event_time=event_time(col("ts_text")))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add the first applicable rejection ``reason``, null for valid messages."""
    reason = (
        when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(col("price").isNull(), "bad_price")
        .when(col("volume").isNull(), "bad_volume")
        .when(col("event_time").isNull(), "bad_time")
    )
    return (
        with_event_time(parse_ticks(messages))
        .withColumn("reason", reason)
        .drop("is_object")
    )


def drop_incomplete_ticks(ticks: DataFrame) -> DataFrame:
    """Drop rows with a null price, volume or event time. Values are not otherwise validated."""
    return ticks.filter(
        isnotnull("price") & isnotnull("volume") & isnotnull("event_time")
    )


def broker_batch_start(interval: timedelta = TRIGGER_INTERVAL) -> Column:
    """Return the start of the trigger interval in which the broker received a message."""
    return floor_time("broker_ts", interval)


def with_ingest_ts(ticks: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Add ``ingest_ts``: by default the processing time, which is constant within a micro-batch."""
    return ticks.withColumn(
        "ingest_ts", current_timestamp() if ingest_ts is None else ingest_ts
    )


def with_json_members(messages: DataFrame) -> DataFrame:
    """Add ``members``, the payload's top-level names and tokens; null unless it is a single JSON object."""
    text = decode_payload()
    is_canonical = col("_usual")
    parsed = messages.withColumn(
        "_usual", payloads.is_canonical_payload(text)
    ).withColumn("_parsed", when(~is_canonical, payloads.parse_all_tokens(text)))
    fallback = payloads.get_members(payloads.get_single_object(col("_parsed")))
    members = when(is_canonical, payloads.parse_canonical_members(text)).otherwise(
        fallback
    )
    return with_pushdown_barrier(parsed, members=members).drop("_usual", "_parsed")


def with_string_field(messages: DataFrame, name: str) -> DataFrame:
    """Add a top-level payload field as a column, using its last occurrence; null unless it is a string."""
    token = try_element_at(
        F.filter("members", lambda member: member["name"] == name), lit(-1)
    )["token"]
    text = when(token.startswith(":"), payloads.token_text(token))
    return with_json_members(messages).withColumn(name, text).drop("members")


def repair_ticks(dead_letters: DataFrame) -> DataFrame:
    """Reparse rejected messages, tolerating three known producer errors.

    These are field names in the wrong case, decimals sent as strings, and epochs in microseconds.
    Fields that still cannot be parsed remain null.
    """

    def find_token(name: str) -> Column:
        exact_matches = F.filter("members", lambda member: member["name"] == name)
        case_insensitive_matches = F.filter(
            "members", lambda member: ascii_lower(member["name"]) == name
        )
        return try_element_at(concat(case_insensitive_matches, exact_matches), lit(-1))[
            "token"
        ]

    tokens = {f"_{name}": find_token(name) for name in payloads.TICK_FIELDS}
    ticks = with_pushdown_barrier(
        with_json_members(dead_letters).withColumns(tokens),
        ts_text=payloads.token_text(col("_timestamp")),
        price=payloads.token_number(col("_price"), quoted_decimals=True),
        volume=payloads.token_number(col("_volume"), quoted_decimals=True),
    ).drop("members", *tokens)
    ts_text = col("ts_text")
    return with_pushdown_barrier(
        ticks, event_time=coalesce(event_time(ts_text), parse_epoch_micros(ts_text))
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Replace ``ts_text``, ``price`` and ``volume`` with a JSON ``payload``."""
    fields = ("ts_text", "price", "volume")
    return ticks.withColumn("payload", payloads.serialize_tick(*map(col, fields))).drop(
        *fields
    )
