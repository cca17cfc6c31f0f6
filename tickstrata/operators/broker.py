"""Broker reports: consumer positions, lost offsets, throughput and payload schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from tickstrata.functions.numbers import sum_where
from tickstrata.functions.payloads import token_type
from tickstrata.functions.times import HOUR, floor_time
from tickstrata.operators.ingest import broker_batch_start, with_json_members
from tickstrata.operators.shaping import join_lookup
from tickstrata.schemas import LONG, PARTITION, schema

POSITION = schema(PARTITION, next_offset=LONG)
OFFSET_RANGE = schema(
    PARTITION, messages=LONG, accepted=LONG, first_offset=LONG, last_offset=LONG
)


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest committed ``next_offset`` per partition, even if it rewinds."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return (
        commits.filter(isnotnull("next_offset"))
        .groupBy("consumer_group", *PARTITION.names)
        .agg(latest_commit["next_offset"].alias("next_offset"))
    )


def filter_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's position. Partitions without one are kept in full."""
    joined = join_lookup(messages, positions, PARTITION.names, ["msg_offset"], "left")
    is_unread = isnull("next_offset") | (col("msg_offset") >= col("next_offset"))
    return joined.filter(is_unread).drop("next_offset")


def filter_before_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep exactly the messages that ``filter_from_positions`` drops."""
    joined = join_lookup(messages, positions, PARTITION.names, ["msg_offset"])
    return joined.filter(col("msg_offset") < col("next_offset")).drop("next_offset")


def get_end_positions(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset, one past its last message."""
    return messages.groupBy(*PARTITION.names).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def compute_offset_ranges(validated_messages: DataFrame) -> DataFrame:
    """Compute the total and accepted message counts and the offset range for each partition."""
    return validated_messages.groupBy(*PARTITION.names).agg(
        count("*").alias("messages"),
        count_if(isnull("reason")).alias("accepted"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def summarize_offset_ranges(ranges: DataFrame) -> DataFrame:
    """Aggregate ``compute_offset_ranges`` output across batches and count the missing offsets."""
    expected_count = col("last_offset") - col("first_offset") + 1
    return (
        ranges.groupBy(*PARTITION.names)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("accepted").alias("accepted"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .withColumn("lost_offsets", expected_count - col("messages"))
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unread messages per consumer group and partition, and flag whether any have expired.

    Committed offsets split each partition into segments. Messages are counted once per segment, and a
    group's lag is the running total of the segments from the end of the partition back to its position.
    """
    positions = get_committed_positions(commits)
    boundaries = positions.groupBy(*PARTITION.names).agg(
        collect_set("next_offset").alias("cuts")
    )
    segment_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("msg_offset"))
    )
    segments = (
        join_lookup(messages, boundaries, PARTITION.names, ["msg_offset"], "left")
        .groupBy(*PARTITION.names, segment_start.alias("segment"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("oldest"),
            F.min("msg_offset").alias("first_offset"),
        )
    )
    key_cols = ["consumer_group", *PARTITION.names]
    consumers = _cross_join_consumer_groups(
        messages.select(*PARTITION.names).distinct(), commits
    ).join(positions, key_cols, "left")
    partition_window = Window.partitionBy(*PARTITION.names)
    descending_window = partition_window.orderBy(
        coalesce("first_offset", "next_offset").desc_nulls_last()
    )
    is_expired = col("next_offset") < F.min("first_offset").over(partition_window)
    return (
        consumers.unionByName(segments, allowMissingColumns=True)
        .select(
            *key_cols,
            "next_offset",
            coalesce(F.sum("messages").over(descending_window), lit(0)).alias("unread"),
            F.min("oldest").over(descending_window).alias("oldest_unread"),
            coalesce(is_expired, lit(False)).alias("expired"),
        )
        .filter(isnotnull("consumer_group"))
    )


def _cross_join_consumer_groups(
    partitions: DataFrame, commits: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Cross join partitions with consumer groups, hashing names into pages to scale to any group count."""
    groups = commits.select("consumer_group").distinct()
    num_pages = groups.count() // page_size + 1
    group_pages = groups.groupBy(
        pmod(F.hash("consumer_group"), lit(num_pages)).alias("page")
    ).agg(collect_list("consumer_group").alias("names"))
    partition_pages = partitions.withColumn(
        "page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    return join_lookup(partition_pages, group_pages, ["page"], PARTITION.names).select(
        *PARTITION.names, explode("names").alias("consumer_group")
    )


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Compute each topic's hourly message count, payload bytes, active partitions and peak batch."""
    batch_stats = messages.groupBy(
        "topic", broker_batch_start().alias("batch"), "partition_no"
    ).agg(
        count("*").alias("messages"),
        F.sum(coalesce(length("payload"), lit(0))).alias("payload_bytes"),
    )
    key_cols = ["topic", "hour_start"]
    by_batch_or_partition = (
        batch_stats.withColumn("hour_start", floor_time("batch", HOUR))
        .groupingSets(
            [[*key_cols, "batch"], [*key_cols, "partition_no"]],
            *key_cols,
            "batch",
            "partition_no",
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
    is_batch = isnotnull("batch")
    peak = F.min(when(is_batch, struct((-col("messages")).alias("rank"), "batch")))
    return by_batch_or_partition.groupBy(*key_cols).agg(
        sum_where(is_batch, "messages").alias("messages"),
        sum_where(is_batch, "payload_bytes").alias("payload_bytes"),
        count("partition_no").alias("active_partitions"),
        (-peak["rank"]).alias("peak_messages"),
        peak["batch"].alias("peak_start"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the count and first/last seen times of each top-level field and JSON type per topic."""
    member_names = col("members.name")
    # Finding each key's last occurrence is expensive, so it only runs on payloads with duplicate keys.
    deduplicated_members = F.filter(
        reverse("members"),
        lambda member, index: array_position(reverse(member_names), member["name"])
        == index + 1,
    )
    has_duplicate_keys = size(array_distinct(member_names)) < size(member_names)
    field_name = col("field_name")
    json_type = col("json_type")
    is_expected = (field_name.isin("price", "volume") & (json_type == "number")) | (
        (field_name == "timestamp") & json_type.isin("string", "number")
    )
    return (
        with_json_members(messages)
        .select(
            "topic",
            "broker_ts",
            inline(
                when(has_duplicate_keys, deduplicated_members).otherwise(col("members"))
            ),
        )
        .groupBy(
            "topic",
            col("name").alias("field_name"),
            token_type(col("token")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )
