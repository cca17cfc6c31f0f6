"""Command-line interface with one subcommand per job.

Credentials are read from environment variables: ``KAFKA_*`` (see ``sources.kafka.Security``), and
``STORAGE_ACCOUNT_NAME`` with ``STORAGE_ACCOUNT_KEY`` for ``abfss://`` paths. So are the defaults for
starting offsets, data-loss handling and the per-trigger limit (see ``sources.kafka.ReaderSettings``).
"""

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickstrata.functions.times import DAY, utc_date
from tickstrata.jobs import backfill, repair
from tickstrata.jobs import history as loads
from tickstrata.jobs.compaction import TARGET_FILE_BYTES, CompactedTicks, read_ticks
from tickstrata.jobs.retention import TieredTicks
from tickstrata.jobs.single_feed import rebuild_feed
from tickstrata.operators import quality, serve
from tickstrata.operators.aggregate import window_stats
from tickstrata.operators.clean import filter_valid_ticks
from tickstrata.operators.ingest import drop_incomplete_ticks, with_event_time
from tickstrata.plans import (
    bronze,
    gold,
    history,
    models,
    monitors,
    silver,
    ticks,
    windows,
)
from tickstrata.schemas import GOLD, PREFERRED_NAMES
from tickstrata.session import build_session, cached
from tickstrata.sources.csv_files import FetchedFiles, LineFiles
from tickstrata.sources.datasets import read_gold, read_history
from tickstrata.sources.kafka import KafkaSink, KafkaSource, ReaderSettings, Security
from tickstrata.sources.landing import build_folder_manifest
from tickstrata.sources.layouts import Grid
from tickstrata.sources.messages import FileSource, MessageFolder
from tickstrata.sources.storage import Folder, azure_key_settings
from tickstrata.sources.tables import VersionedTable
from tickstrata.streaming.bronze import backfill_skipped_messages
from tickstrata.streaming.medallion import (
    GOLD_MODES,
    LAYERS,
    TABLE_FORMATS,
    WATERMARK_MODES,
    Medallion,
)
from tickstrata.streaming.monitors import LIVE_VIEWS

QUERIES = {
    name: function
    for module in (bronze, silver, gold, history, monitors, ticks, windows, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SERVING_QUERIES = {
    "series": serve.chronological,
    "latest": serve.latest,
    "price": serve.price_series,
    "volume": serve.volume_series,
}


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected bronze, silver and gold streaming jobs."""
    source = None
    if args.servers:
        if not args.topics:
            raise SystemExit("--servers needs --topics")
        source = KafkaSource(
            args.servers,
            args.topics,
            Security.from_environment(os.environ),
            args.starting_offsets,
            args.fail_on_data_loss,
            args.max_per_trigger,
        )
    elif args.messages:
        source = FileSource(
            args.messages, args.max_per_trigger, args.text_topic, args.starting_offsets
        )
    # The Kafka connector performs its own data-loss check.
    check_offsets = args.fail_on_data_loss and not args.servers
    _build_medallion(spark, args, source=source, fail_on_data_loss=check_offsets).run(
        args.layers
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of a deployment's ticks in <base>/<view>."""
    pipeline = _build_medallion(spark, args)
    view = LIVE_VIEWS[args.view]
    valid_ticks = filter_valid_ticks(
        getattr(pipeline, view.layer).stream(), finite_only=True
    )
    view_kwargs = {}
    if args.view == "breakouts":
        view_kwargs["gold"] = read_gold(
            spark, args.ranges_from or pipeline.gold.folder.path
        )
    table = view.table(pipeline.base / args.view, pipeline.grid)
    view.start(
        valid_ticks, pipeline.options(args.view), table, **view_kwargs
    ).awaitTermination()


def backfill_files(spark: SparkSession, args: Namespace) -> None:
    """Publish rows from a folder of historical CSV files as tick messages."""
    files, manifest = _resolve_csv_source(spark, args)
    result = backfill.backfill(
        files,
        manifest,
        _build_sink(spark, args),
        Folder(spark, args.quarantine),
        args.strict,
    )
    print(
        f"Sent {result.sent} messages and skipped {result.rejected_files.count()} files"
    )


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Backfill bronze with the message files skipped when its stream started at the latest offsets."""
    pipeline = _build_medallion(spark, args)
    backfill_skipped_messages(
        FileSource(args.messages).retained(spark),
        pipeline.options("bronze"),
        pipeline.bronze,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish silver ticks with finite values as messages to feed another environment."""
    valid_ticks = filter_valid_ticks(
        read_ticks(_build_medallion(spark, args).silver), finite_only=True
    )
    print(
        f"Sent {backfill.publish_ticks(valid_ticks, _build_sink(spark, args))} messages"
    )


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold from historical data only, in a separate base folder."""
    target = Folder(spark, args.target)
    loads.load_history(
        _read_history_ticks(spark, args, target / "rejected_files"), target
    )


def load_candles(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new history deliveries into a candle table."""
    store = loads.CandleStore(
        Folder(spark, args.target), Grid(args.partition_span, args.topic_buckets)
    )
    store.load(*read_history(spark, args.data_dir))


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Insert missing historical ticks into silver for the gold job to process."""
    pipeline = _build_medallion(spark, args)
    table = pipeline.silver
    loads.merge_into_silver(
        _read_history_ticks(spark, args, pipeline.base / "rejected_files"), table
    )


def fill_gold(spark: SparkSession, args: Namespace) -> None:
    """Copy a gold table and fill gaps in the copy with historical candles."""
    grid = Grid(args.partition_span, args.topic_buckets)
    table = repair.import_gold(
        read_gold(spark, args.gold), Folder(spark, args.target), "stored", grid
    )
    loads.fill_gold_gaps(*read_history(spark, args.data_dir), table)


def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages and add the recovered ticks to bronze."""
    pipeline = _build_medallion(spark, args)
    repair.replay_dead_letters(pipeline.dead_letters, pipeline.bronze)
    print(
        f"{repair.get_unrecoverable_dead_letters(pipeline.dead_letters).count()} messages stay quarantined"
    )


def admit_late_ticks(spark: SparkSession, args: Namespace) -> None:
    """Merge stored late ticks into silver so the gold job can update the affected windows."""
    pipeline = _build_medallion(spark, args)
    repair.merge_late_ticks(pipeline.late_ticks, pipeline.silver)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a table's superseded version folders for storage cleanup."""
    table = VersionedTable(Folder(spark, args.table), GOLD, keep=args.keep)
    for version in table.superseded():
        print((table.folder / version).path)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a layer's new small files by event date for batch reads."""
    CompactedTicks(getattr(_build_medallion(spark, args), args.layer)).compact(
        args.target_file_bytes
    )


def rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver in a separate folder from all bronze data, including late ticks."""
    repair.rebuild_silver(
        read_ticks(_build_medallion(spark, args).bronze), Folder(spark, args.target)
    )


def rebuild_single_feed(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from a single-instrument bronze or silver table with no topic column."""
    rebuild_feed(Folder(spark, args.table), Folder(spark, args.target))


def retain(spark: SparkSession, args: Namespace) -> None:
    """Load one ingestion date from silver into a two-tier store and roll up expired ticks by hour."""
    store = TieredTicks(Folder(spark, args.target), args.retention)
    valid_ticks = filter_valid_ticks(
        read_ticks(_build_medallion(spark, args).silver), finite_only=True
    )
    store.run(args.day, valid_ticks.filter(utc_date("ingest_ts") == args.day))


def audit(spark: SparkSession, args: Namespace) -> int:
    """Recompute gold from silver and list mismatched windows; exit with 1 if any are found."""
    pipeline = _build_medallion(spark, args)
    expected = serve.flatten_window(
        window_stats(read_ticks(pipeline.silver), pipeline.window)
    )
    published = read_gold(spark, pipeline.gold.folder.path)
    with cached(
        quality.audit_windows(published, expected).filter(col("status") != "ok")
    ) as mismatches:
        _write_or_show(mismatches, args)
        return 0 if mismatches.isEmpty() else 1


def serve_gold(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard query against a gold table."""
    _write_or_show(SERVING_QUERIES[args.view](read_gold(spark, args.gold)), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _build_medallion(
    spark: SparkSession, args: Namespace, **overrides: object
) -> Medallion:
    """Build a pipeline from the CLI options matching its field names; unset options use the field defaults."""
    options = {name: value for name, value in vars(args).items() if value is not None}
    settings = {
        field.name: options[field.name]
        for field in fields(Medallion)
        if field.name in options
    }
    folders = {
        name: Folder(spark, options[name])
        for name in ("base", "checkpoints")
        if name in options
    }
    return Medallion(**settings | folders | overrides)


def _resolve_csv_source(
    spark: SparkSession, args: Namespace
) -> tuple[LineFiles | FetchedFiles, DataFrame]:
    if args.topic is None:
        raise SystemExit("--files needs --topic")
    folder = Folder(spark, args.files)
    preferred_names = {name: getattr(args, name) for name in PREFERRED_NAMES.names}
    reader_cls = FetchedFiles if args.fetched else LineFiles
    return reader_cls(folder), build_folder_manifest(
        folder, args.topic, **preferred_names
    )


def _read_history_ticks(
    spark: SparkSession, args: Namespace, quarantine: Folder
) -> DataFrame:
    if args.data_dir:
        return loads.extract_history_ticks(
            *read_history(spark, args.data_dir), quarantine
        )
    raw_ticks, _ = backfill.read_history_folder(
        *_resolve_csv_source(spark, args), quarantine
    )
    return drop_incomplete_ticks(with_event_time(raw_ticks))


def _build_sink(spark: SparkSession, args: Namespace) -> KafkaSink | MessageFolder:
    if args.servers:
        return KafkaSink(args.servers, Security.from_environment(os.environ))
    return MessageFolder(Folder(spark, args.messages))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        Folder(df.sparkSession, args.output).write_parquet(df)
    else:
        df.show(args.show, truncate=False)


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 5m, 1h or 2d."""
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units:
        raise argparse.ArgumentTypeError(
            f"{text!r} must end in one of {', '.join(units)}"
        )
    return timedelta(**{units[text[-1]]: float(text[:-1])})


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--base", required=True, help="folder of the deployment's tables"
    )


def _format_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table-format",
        choices=TABLE_FORMATS,
        help="a folder in another format is refused",
    )


def _job_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--checkpoints", help="folder of the checkpoints (default: <base>/_checkpoints)"
    )
    add("--drain", action="store_true", help="work off the backlog and stop")
    add("--interval", type=duration, help="time between triggers (default: 10s)")
    add("--state-partitions", type=int, help="fixed by a stateful job's first run")
    _grid_options(parser)


def _grid_options(parser: ArgumentParser, default: Grid = Grid()) -> None:
    add = parser.add_argument_group(
        "the cells of a merged table, fixed by its first write"
    ).add_argument
    add(
        "--partition-span",
        type=duration,
        default=default.span,
        help="time in one cell (default: %(default)s)",
    )
    add(
        "--topic-buckets",
        type=int,
        default=default.buckets,
        help="cells per span (default: %(default)s)",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    parser.set_defaults(**ReaderSettings.from_environment(os.environ)._asdict())
    add = parser.add_argument_group("bronze").add_argument
    add("--servers", help="Kafka bootstrap servers")
    add("--topics", nargs="+", default=(), help="Kafka topics")
    add("--starting-offsets", help="earliest, latest, or offsets as JSON")
    add("--messages", help="read message files instead of Kafka")
    add("--text-topic", help="the files are JSON lines, all of this topic")
    add(
        "--max-per-trigger",
        type=int,
        help="most messages (Kafka) or files in one batch",
    )
    add(
        "--fail-on-data-loss",
        action=argparse.BooleanOptionalAction,
        help="stop when offsets are missing",
    )
    add("--resume-from", help="Parquet log of another reader's commits")
    add("--consumer-group", help="whose commits to resume from")
    add(
        "--broker-clock", action="store_true", help="stamp ticks with the broker's time"
    )
    add("--keep-dead-letters", action="store_true", help="quarantine rejected messages")
    add = parser.add_argument_group("silver").add_argument
    add("--watermark", choices=WATERMARK_MODES)
    add("--delay", type=duration, help="allowed lateness (default: 10m)")
    add("--finite-only", action="store_true", help="also drop NaN and infinite values")
    add(
        "--keep-late-ticks",
        action="store_true",
        help="keep late ticks in a table of their own",
    )
    add(
        "--commits-per-trigger",
        type=int,
        help="watermark per topic: most bronze commits in a batch",
    )
    add = parser.add_argument_group("gold").add_argument
    add("--gold-mode", choices=GOLD_MODES)
    add("--window", type=duration, help="window size (default: 1m)")
    add(
        "--forget-after",
        type=duration,
        help="upserts: ignore older ticks, and so bound the state",
    )
    add(
        "--gold-bytes-per-trigger",
        type=int,
        help="without a watermark: about the most silver bytes in a batch",
    )


def _sink_options(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--servers", help="Kafka bootstrap servers")
    sink_group.add_argument("--messages", help="message folder to publish to")


def _data_options(parser: ArgumentParser) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")


def _csv_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("CSV files").add_argument
    add("--topic", help="the instrument that the files describe")
    add(
        "--fetched",
        action="store_true",
        help="allow quoted line breaks and damaged files",
    )
    for name in PREFERRED_NAMES.names:
        add(f"--{name.replace('_', '-')}", help="header name to try before the aliases")


def _history_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder of the input tables")
    source_group.add_argument("--files", help="folder of CSV files, plain or gzip")
    _csv_options(parser)


def _target_options(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="folder to keep the result in")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new Parquet folder for the whole result")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_builders: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_builders:
            add_options(subparser)
        return subparser.add_argument

    add_command(
        "stream", stream, _table_options, _format_options, _job_options, _stream_options
    )
    add = add_command("watch", watch, _table_options, _format_options, _job_options)
    add("view", choices=LIVE_VIEWS)
    add(
        "--ranges-from",
        help="gold table for the breakouts' ranges (default: the deployment's)",
    )
    add = add_command("backfill", backfill_files, _sink_options, _csv_options)
    add("--files", required=True, help="folder of CSV files, plain or gzip")
    add("--quarantine", required=True, help="folder for the list of unusable files")
    add("--strict", action="store_true", help="send nothing if any file is unusable")
    add = add_command("load-backlog", backlog, _table_options)
    add("--messages", required=True, help="the message files that bronze streams")
    add(
        "--checkpoints", help="folder of the checkpoints (default: <base>/_checkpoints)"
    )
    add_command("publish", publish, _table_options, _format_options, _sink_options)
    add_command("load-history", load_history, _history_options, _target_options)
    candle_grid_options = partial(_grid_options, default=loads.CANDLE_GRID)
    add_command(
        "load-candles",
        load_candles,
        _data_options,
        _target_options,
        candle_grid_options,
    )
    add_command("merge-history", merge_history, _history_options, _table_options)
    add = add_command(
        "fill-gold", fill_gold, _data_options, _target_options, _grid_options
    )
    add("--gold", required=True, help="gold table to copy")
    add_command("replay-dead-letters", replay_dead_letters, _table_options)
    add_command("admit-late-ticks", admit_late_ticks, _table_options)
    add = add_command("superseded", superseded)
    add("--table", required=True, help="folder of a versioned table, such as gold")
    add(
        "--keep",
        type=int,
        default=1,
        help="recent changes whose readers may still be running",
    )
    add = add_command("compact", compact, _table_options)
    add("--layer", choices=LAYERS[:2], default="bronze")
    add("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)
    add_command(
        "rebuild-silver",
        rebuild_silver,
        _table_options,
        _format_options,
        _target_options,
    )
    add = add_command("rebuild-feed", rebuild_single_feed, _target_options)
    add(
        "--table",
        required=True,
        help="the feed's bronze or silver table, in Parquet or Delta",
    )
    add = add_command(
        "retain", retain, _table_options, _format_options, _target_options
    )
    add(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the UTC date of the arrivals",
    )
    add(
        "--retention",
        type=duration,
        default=DAY,
        help="how long ticks are kept in full (default: 1d)",
    )
    add = add_command("audit", audit, _table_options, _format_options, _output_options)
    add("--window", type=duration, help="gold's window size (default: 1m)")
    add = add_command("serve", serve_gold, _output_options)
    add("view", choices=SERVING_QUERIES)
    add("--gold", required=True, help="gold table to read")
    add = add_command("query", query, _data_options, _output_options)
    add("name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickstrata").setLevel(logging.INFO)
    storage_settings = azure_key_settings(
        os.getenv("STORAGE_ACCOUNT_NAME"), os.getenv("STORAGE_ACCOUNT_KEY")
    )
    spark = spark or build_session(
        f"tickstrata {args.command}", settings=storage_settings
    )
    return args.run(spark, args) or 0
