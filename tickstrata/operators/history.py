"""Historical CSV deliveries: map each file's columns and parse its lines into ticks and candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tickstrata.functions.csv_fields import parse_csv_number, split_csv_record, unquote
from tickstrata.functions.numbers import (
    floor_divide,
    is_finite,
    is_valid_price,
    is_valid_volume,
)
from tickstrata.functions.text import ascii_lower
from tickstrata.functions.times import HOUR, MINUTE, floor_time, time_bucket_index
from tickstrata.operators.aggregate import roll_up_minutes
from tickstrata.operators.bursts import RangePartitioner
from tickstrata.operators.clean import filter_valid_ticks
from tickstrata.operators.ingest import drop_incomplete_ticks, with_event_time
from tickstrata.operators.ordered import (
    running_max,
    with_running_aggregates,
    with_seq_no,
)
from tickstrata.operators.shaping import with_pushdown_barrier, join_lookup
from tickstrata.schemas import TICK
from tickstrata.sources.storage import materialize

# Accepted header names for each tick field, in priority order and matched case-insensitively.
COLUMN_ALIASES = {
    "timestamp": ("open time", "open_time", "timestamp", "time"),
    "price": ("close", "price"),
    "volume": ("volume", "basevolume", "base_volume", "taker_buy_base_asset_volume"),
}
# One 10-second trigger at the typical replay rate of 50 rows per second.
REPLAY_SLICE_ROWS = 500

MAPPED_INDEXES = ("time_index", "price_index", "volume_index")
_INDEX_PREFIXES = {"timestamp": "time", "price": "price", "volume": "volume"}
_CANDLE_PRICES = ("open", "high", "low")
_LINES_PER_BLOCK = 50_000


def split_header(line: Column) -> Column:
    """Split a header line into unquoted column names."""
    return transform(split_csv_record(line), unquote)


def map_columns(files: DataFrame) -> DataFrame:
    """Find the tick columns in each file's ``header`` array, and list unmatched fields in ``missing``.

    A column resolves to an exact match on the file's preferred name, falling back to the first alias
    that matches case-insensitively. If several headers match that name, the last one is used.
    """
    indexes = {
        f"{prefix}_index": _find_column_index(
            coalesce(f"{field}_col", lit(field)), COLUMN_ALIASES[field]
        )
        for field, prefix in _INDEX_PREFIXES.items()
    }
    normalized = files.withColumn("_backwards", reverse("header")).withColumn(
        "_folded", transform("_backwards", ascii_lower)
    )
    names = {
        f"{p}_name": try_element_at("header", f"{p}_index")
        for p in _INDEX_PREFIXES.values()
    }
    missing = (
        when(isnull(f"{prefix}_index"), field)
        for field, prefix in _INDEX_PREFIXES.items()
    )
    return with_pushdown_barrier(normalized, **indexes).withColumns(
        {**names, "missing": concat_ws(",", *missing)}
    )


def _find_column_index(exact_name: Column | None, aliases: Sequence[str]) -> Column:
    """Return the 1-based header index of the first matching candidate, using its last occurrence."""
    positions = [array_position("_folded", alias) for alias in aliases]
    if exact_name is not None:
        positions.insert(0, array_position("_backwards", exact_name))
    reverse_index = coalesce(*(when(position > 0, position) for position in positions))
    return (size("header") + 1 - reverse_index).cast("int")


def is_mapped() -> Column:
    """Return whether a layout has all three tick columns."""
    return col("missing") == ""


def infer_file_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file with ``map_columns`` applied to its header (line 0)."""
    headers = lines.filter(col("line_no") == 0).select(
        "file_id", split_header(col("line_text")).alias("header")
    )
    return map_columns(files.join(headers, "file_id", "left"))


def coerce_ticks(records: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Extract ``ts_text``, ``price``, ``volume`` and additional ``numeric_cols`` from a ``fields`` array.

    Each field's position comes from its ``*_index`` column. Missing fields and invalid numbers become null.
    """
    numeric_cols = ("price", "volume", *numeric_cols)
    # One projection per step keeps the generated code small enough for the JVM to compile.
    raw_fields = {
        f"_{name}": try_element_at("fields", f"{name}_index")
        for name in ("time", *numeric_cols)
    }
    unquoted = records.withColumns(raw_fields).withColumns(
        {name: unquote(col(name)) for name in raw_fields}
    )
    values = {name: parse_csv_number(col(f"_{name}")) for name in numeric_cols}
    return with_pushdown_barrier(unquoted, ts_text=col("_time"), **values).drop(
        *raw_fields
    )


def is_publishable() -> Column:
    """Return whether a record has a numeric price and volume. Timestamp validation is left to bronze."""
    return isnotnull("price") & isnotnull("volume")


def _parse_lines(
    layouts: DataFrame, lines: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    extra_indexes = {
        f"{name}_index": _find_column_index(None, [name]) for name in numeric_cols
    }
    layouts = layouts.withColumns({"header_size": size("header"), **extra_indexes})
    data_lines = lines.filter((col("line_no") > 0) & (col("line_text") != ""))
    joined = join_lookup(data_lines, layouts, ["file_id"], ["line_no"])
    return coerce_ticks(
        joined.withColumn("fields", split_csv_record(col("line_text"))), numeric_cols
    )


def parse_history_records(
    files: DataFrame, lines: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the non-empty data lines of all mapped files into ticks, with null for unparseable values.

    ``numeric_cols`` lists additional columns to parse, in lowercase, such as ``high``.
    """
    layouts = infer_file_layouts(files, lines).filter(is_mapped())
    return with_event_time(_parse_lines(layouts, lines, numeric_cols))


def parse_history_ticks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the parsed records that bronze would accept."""
    return drop_incomplete_ticks(parse_history_records(files, lines))


def count_backfill_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the data lines that a backfill sends and skips for each file."""
    layouts = infer_file_layouts(files, lines).withColumn("mapped", is_mapped())
    counts = (
        _parse_lines(layouts, lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            count_if(col("mapped") & is_publishable()).alias("sent"),
        )
    )
    return (
        layouts.select("file_id", "topic", "mapped")
        .join(counts, "file_id", "left")
        .fillna(0, ["data_lines", "sent"])
        .withColumn("skipped", col("data_lines") - col("sent"))
    )


def assign_replay_slices(
    ticks: DataFrame, slice_rows: int = REPLAY_SLICE_ROWS
) -> DataFrame:
    """Number each topic's history ticks in time order, and split them into fixed-size slices.

    Timestamp ties are broken by ``file_id`` and ``line_no`` if present, and by tick values otherwise.
    """
    lineage_cols = [name for name in ("file_id", "line_no") if name in ticks.columns]
    parsed = materialize(ticks.select(*lineage_cols, *TICK.names), "history_ticks")
    order_cols = ["event_time", *(lineage_cols or ("ts_text", "price", "volume"))]
    partitioned = RangePartitioner(parsed, ["topic", *order_cols]).assign(parsed)
    numbered = with_seq_no(
        partitioned,
        ["topic"],
        time_bucket_index("event_time", HOUR) + col("piece"),
        order_cols,
    )
    return numbered.withColumn("slice_no", floor_divide(col("seq_no") - 1, slice_rows))


def to_candle_versions(records: DataFrame) -> DataFrame:
    """Convert each valid record into one version of its minute's candle."""
    valid_ticks = filter_valid_ticks(drop_incomplete_ticks(records), finite_only=True)
    return valid_ticks.withColumns(
        {
            "minute_start": floor_time("event_time", MINUTE),
            "versions": lit(1).cast("long"),
        }
    )


def get_latest_candles(
    versions: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest delivery's candle for each topic and minute, and count the ``versions``.

    The output is also valid input, so deliveries can be merged in any order.
    """
    candle = struct(
        "delivered_at", "file_id", "line_no", "price", "volume", *numeric_cols
    )
    return (
        versions.groupBy("topic", "minute_start")
        .agg(F.max(candle).alias("newest"), F.sum("versions").alias("versions"))
        .select("topic", "minute_start", "newest.*", "versions")
    )


def build_history_candles(
    files: DataFrame, lines: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse history files and return the latest valid candle for each topic and minute."""
    return get_latest_candles(
        to_candle_versions(parse_history_records(files, lines, numeric_cols)),
        numeric_cols,
    )


def resample_candles(
    files: DataFrame, lines: DataFrame, window_sizes: Sequence[int] = (60, 1440)
) -> DataFrame:
    """Resample minute candles to longer intervals. An invalid open, high or low falls back to the close."""
    candles = build_history_candles(files, lines, _CANDLE_PRICES).withColumns(
        {
            name: when(is_valid_price(name), col(name)).otherwise(col("price"))
            for name in _CANDLE_PRICES
        }
    )
    aggregates = [
        min_by("open", "minute_start").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("price", "minute_start").alias("close_price"),
        F.sum("volume").alias("total_volume"),
        count("*").alias("candles"),
    ]
    return roll_up_minutes(candles, "minute_start", window_sizes, aggregates)


def find_rule_violations(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their raw text and the violated ``rules``."""
    price, high, low, event_time = map(col, ("price", "high", "low", "event_time"))
    rules = {
        "field_count": size("fields") != col("header_size"),
        "bad_time": event_time.isNull(),
        "bad_price": price.isNull() | ~is_valid_price(price),
        "bad_volume": isnull("volume") | ~is_valid_volume("volume"),
        "price_range": is_finite(price)
        & is_finite(high)
        & is_finite(low)
        & ~price.between(low, high),
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    records = parse_history_records(files, lines, ("high", "low")).select(
        "file_id", "line_no", "line_text", event_time, violations.alias("rules")
    )
    with_previous_time = with_running_aggregates(
        materialize(records, "checked_lines"),
        ["file_id"],
        floor_divide(col("line_no"), _LINES_PER_BLOCK),
        ["line_no"],
        last_timed=running_max(
            when(event_time.isNotNull(), struct("line_no", event_time))
        ),
    )
    out_of_order = when(event_time <= col("last_timed.event_time"), "time_order")
    return (
        with_previous_time.withColumn(
            "rules", array_compact(array_append("rules", out_of_order))
        )
        .filter(size("rules") > 0)
        .select("file_id", "line_no", "line_text", "rules")
    )
