"""Prices relative to a benchmark instrument, computed with an as-of join.

A typical as-of join sorts both sides by time within a join key. Here every tick is matched against the
same series, so there is no key to partition on and the work is partitioned by time instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tickstrata.functions.times import DAY, MINUTE, shift_time, time_bucket_index
from tickstrata.operators.bursts import RangePartitioner
from tickstrata.operators.clean import clean_ticks, filter_valid_ticks
from tickstrata.operators.trading import QUOTE_TTL, instant_prices
from tickstrata.schemas import TICK


def find_busiest_topic(bronze: DataFrame) -> str | None:
    """Return the topic with the most clean ticks, breaking ties by name, or None if there are no ticks.

    If the topic with the most rows still leads after deduplication, the others are not deduplicated.
    """

    def get_top_two_topics(df: DataFrame) -> list[Row]:
        return df.groupBy("topic").count().orderBy(desc("count"), "topic").take(2)

    top_topics = get_top_two_topics(filter_valid_ticks(bronze, finite_only=True))
    if (
        len(top_topics) == 2
        and clean_ticks(bronze.filter(col("topic") == top_topics[0].topic)).count()
        <= top_topics[1]["count"]
    ):
        top_topics = get_top_two_topics(clean_ticks(bronze))
    return top_topics[0].topic if top_topics else None


def quotes_as_of(
    times: DataFrame, quotes: DataFrame, partitioner: RangePartitioner, ttl: timedelta
) -> DataFrame:
    """Return the latest ``quote`` as of each distinct ``event_time``, if it is at most ``ttl`` old.

    ``quotes`` has one ``price`` per ``event_time``. A block is a minute or a subrange of one. Its last
    quote is replicated to the later blocks where it is still valid, so blocks are independent.
    """
    block = col("block")
    block_index = time_bucket_index("event_time", MINUTE) + col("piece")
    block_quotes = partitioner.assign(quotes).select(
        block_index.alias("block"),
        "event_time",
        struct("event_time", "price").alias("offer"),
    )
    last_quotes = block_quotes.groupBy(block).agg(F.max("offer").alias("offer"))
    expiries = partitioner.assign(
        last_quotes.withColumn("event_time", shift_time("offer.event_time", ttl))
    )
    next_quote_block = lead(block).over(
        Window.partitionBy(time_bucket_index("offer.event_time", DAY)).orderBy(block)
    )
    replicated_quotes = (
        expiries.withColumn("last_served", least(block_index, next_quote_block))
        .filter(col("last_served") > block)
        .select(
            explode(sequence(block + 1, "last_served")).alias("block"),
            "offer.event_time",
            "offer",
        )
    )
    lookup_times = partitioner.assign(times.select("event_time").distinct()).select(
        block_index.alias("block"), "event_time"
    )
    quotes_first_window = Window.partitionBy(block).orderBy(
        "event_time", isnull("offer")
    )
    return (
        block_quotes.union(replicated_quotes)
        .unionByName(lookup_times, allowMissingColumns=True)
        .withColumn("quote", last("offer", ignorenulls=True).over(quotes_first_window))
        .filter(
            isnull("offer") & (col("event_time") <= shift_time("quote.event_time", ttl))
        )
        .select("event_time", "quote")
    )


def relative_prices(
    bronze: DataFrame, benchmark: str | None, ttl: timedelta = QUOTE_TTL
) -> DataFrame:
    """Express the clean ticks of all other topics in units of the benchmark's latest price."""
    is_benchmark = col("topic") == lit(benchmark).cast("string")
    other_ticks = bronze.filter(~is_benchmark)
    quotes = instant_prices(clean_ticks(bronze.filter(is_benchmark)))
    as_of_quotes = quotes_as_of(
        other_ticks, quotes, RangePartitioner(bronze, ["event_time"]), ttl
    )
    return (
        clean_ticks(other_ticks)
        .join(as_of_quotes, "event_time", "left")
        .select(
            *TICK.names,
            col("quote.event_time").alias("benchmark_time"),
            col("quote.price").alias("benchmark_price"),
            (col("price") / col("quote.price")).alias("relative_price"),
        )
    )
