"""Latest quote per topic, and alerts on price changes between consecutive quotes.

A tick replaces the quote only if its event time is strictly later. The quote at any moment is
therefore the maximum of all prior ticks under a single sort key, so no iteration is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from tickstrata.functions.times import HOUR, time_bucket_index
from tickstrata.operators.ordered import running_max, with_running_aggregates
from tickstrata.schemas import DOUBLE, STRING, TIMESTAMP, schema

QUOTE = schema(topic=STRING, ingest_ts=TIMESTAMP, event_time=TIMESTAMP, price=DOUBLE)
PRICE_ALERT = schema(QUOTE, previous_time=TIMESTAMP, previous_price=DOUBLE)
ALERT_THRESHOLD = 0.01


def _precedence() -> Column:
    """Build a sort key that prefers the latest event time, then the earliest ingest time, then the highest price."""
    return struct(
        "event_time", (-unix_micros("ingest_ts")).alias("lead"), "price", "ingest_ts"
    )


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return the latest quote for each topic in ``ticks``."""
    latest_quotes = ticks.groupBy("topic").agg(F.max(_precedence()).alias("quote"))
    return latest_quotes.select("topic", "quote.*").select(*QUOTE.names)


def detect_price_alerts(
    ticks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per quote update whose relative price change exceeds ``threshold``."""
    candidates = (
        ticks.groupBy("topic", "ingest_ts")
        .agg(F.max(struct("event_time", "price")).alias("candidate"))
        .select("topic", "ingest_ts", "candidate.*")
    )
    with_previous_quote = with_running_aggregates(
        candidates,
        ["topic"],
        time_bucket_index("ingest_ts", HOUR),
        ["ingest_ts"],
        quote=running_max(_precedence()),
    )
    previous_price = col("previous_price")
    return (
        with_previous_quote.withColumns(
            {
                "previous_time": col("quote.event_time"),
                "previous_price": col("quote.price"),
            }
        )
        .filter(col("event_time") > col("previous_time"))
        .filter(F.abs(col("price") - previous_price) > threshold * previous_price)
        .select(*PRICE_ALERT.names)
    )
