"""Dashboard serving queries: each topic's series in chronological order, and its latest windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tickstrata.functions.times import DAY, time_bucket_index
from tickstrata.operators.ordered import with_seq_no
from tickstrata.schemas import SERIES

SERVED_COLUMNS = ("topic", "window_start", "seq_no", "avg_price", "total_volume")
LATEST_WINDOWS = 10


def flatten_window(gold: DataFrame) -> DataFrame:
    """Normalize a gold table to the ``SERIES`` schema, mapping any supported window column to ``window_start``.

    Single-feed tables may lack the topic column, in which case it defaults to an empty string.
    """
    if "window" in gold.columns:
        gold = gold.withColumn("window_start", col("window.start"))
    if "topic" not in gold.columns:
        gold = gold.withColumn("topic", lit(""))
    return gold.withColumnRenamed("start_ts", "window_start").select(*SERIES.names)


def chronological(series: DataFrame) -> DataFrame:
    """Number each topic's windows from 1 and sort them by topic and time."""
    numbered = with_seq_no(
        series, ["topic"], time_bucket_index("window_start", DAY), ["window_start"]
    )
    return numbered.select(*SERVED_COLUMNS).orderBy("topic", "window_start")


def latest(series: DataFrame, count: int = LATEST_WINDOWS) -> DataFrame:
    """Return each topic's latest ``count`` windows, oldest first. Each task applies the limit before the shuffle."""
    topic_window = Window.partitionBy("topic")
    return (
        series.withColumn(
            "age", row_number().over(topic_window.orderBy(desc("window_start")))
        )
        .filter(col("age") <= count)
        .withColumn(
            "seq_no",
            row_number().over(topic_window.orderBy("window_start")).cast("long"),
        )
        .select(*SERVED_COLUMNS)
        .orderBy("topic", "seq_no")
    )


def price_series(series: DataFrame) -> DataFrame:
    """Return the price chart data, sorted by topic and time."""
    return series.select("topic", "window_start", "avg_price").orderBy(
        "topic", "window_start"
    )


def volume_series(series: DataFrame) -> DataFrame:
    """Return the volume chart data, sorted by topic and time."""
    return series.select("topic", "window_start", "total_volume").orderBy(
        "topic", "window_start"
    )
