"""CLI with one subcommand per job. Exits with status 1 when a job's checks fail, so a scheduler can gate on it."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import (
    audit,
    catalog,
    corrections,
    experiments,
    file_loads,
    maintenance,
    repair,
    reports,
    studies,
)
from tillstream.jobs import publish as publishing
from tillstream.jobs.outcome import Outcome
from tillstream.operators import dashboard, sampling, telemetry
from tillstream.operators.checks import Thresholds
from tillstream.plans.index import QUERIES
from tillstream.schemas import FACTS, LOG
from tillstream.session import build_session
from tillstream.sources import csv_files
from tillstream.sources.log import FileLog, KafkaLog, Log, Reading, StartingOffsets
from tillstream.sources.store import Store
from tillstream.sources.tables import read_table
from tillstream.streaming import ingest as ingestion
from tillstream.streaming.load import MODES, SINKS, Load, run_load

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], DataFrame | Outcome | None]
Option = tuple[str, dict]

_COMMANDS: dict[Handler, tuple[Option, ...]] = {}


def option(name: str, help: str, **kwargs: object) -> Option:
    return name, {"help": help, **kwargs}


def flag_option(name: str, help: str) -> Option:
    return option(name, help, action="store_true")


def command(*options: Option) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand named after it."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = options
        return handler

    return register


def start_offsets(text: str) -> StartingOffsets:
    return (
        text
        if text in ("earliest", "latest")
        else {
            int(partition): int(offset)
            for partition, offset in json.loads(text).items()
        }
    )


STORE_OPTION = option("store", "the store's folder")
OUTPUT_OPTION = option("output", "a new folder to write to")
LOG_OPTIONS = (
    option(
        "--log",
        "a Parquet file or folder of log records (default: the store's own log)",
    ),
    option(
        "--kafka",
        "read the log from this Kafka topic instead",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
    ),
)


def _open_store_and_log(spark: SparkSession, args: Namespace) -> tuple[Store, Log]:
    store = Store(spark, args.store)
    return store, (
        KafkaLog(*args.kafka) if args.kafka else FileLog(args.log or store.path(LOG))
    )


@command(STORE_OPTION)
def init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store with empty tables."""
    Store(spark, args.store).create()


@command(
    STORE_OPTION,
    option("drop", "the drop folder, which holds inbox, finished and error"),
    option(
        "--log-partitions",
        "partitions of the log",
        type=int,
        default=ingestion.LOG_PARTITIONS,
    ),
    option(
        "--trigger-seconds",
        "keep running at this interval rather than drain and stop",
        type=float,
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV files from a drop folder into the store's log."""
    store = Store(spark, args.store)
    landing_zone = ingestion.DropFolder(args.drop)
    ingestion.run_ingest(
        store, landing_zone, args.log_partitions, trigger_seconds=args.trigger_seconds
    )


@command(
    STORE_OPTION,
    *LOG_OPTIONS,
    option(
        "--mode",
        "clean the records, or keep the hourly funnel",
        choices=MODES,
        default=Load.mode,
    ),
    option("--sink", "where clean batches go", choices=SINKS, default=Load.sink),
    option(
        "--start",
        'earliest, latest or offsets such as {"0": 120}',
        type=start_offsets,
        default=Reading.start,
    ),
    option(
        "--batch-size",
        "the most records per batch",
        type=int,
        default=Reading.batch_size,
    ),
    option(
        "--files-per-trigger",
        "the most log files taken in at once (default: 64 GB of them)",
        type=int,
    ),
    option("--min-partitions", "tasks per batch", type=int),
    option(
        "--trigger-seconds",
        "keep running at this interval rather than drain and stop",
        type=float,
    ),
    flag_option("--resume", "do not even parse the records that the ledger covers"),
    flag_option("--allow-data-loss", "go on when unread records have left the log"),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Stream the log through validation and deduplication."""
    fail_on_data_loss = not args.allow_data_loss
    read_options = Reading(
        args.start,
        args.batch_size,
        args.min_partitions,
        fail_on_data_loss,
        args.files_per_trigger,
    )
    config = Load(
        args.mode,
        args.sink,
        read_options,
        args.trigger_seconds,
        args.resume,
        record_progress=True,
    )
    run_load(*_open_store_and_log(spark, args), config)


@command(
    STORE_OPTION,
    option("folder", "the data folder"),
    option("names", "files in it (default: all)", nargs="*"),
)
def load_files(spark: SparkSession, args: Namespace) -> Outcome:
    """Load CSV files and reconcile row counts against the source."""
    return file_loads.load_files(
        Store(spark, args.store), args.folder, args.names or None
    )


@command(STORE_OPTION, option("paths", "CSV files or folders of them", nargs="+"))
def full_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Truncate the store, load CSV files and print summary metrics."""
    return file_loads.run_from_files(Store(spark, args.store), args.paths)


@command(option("path", "a CSV file or a folder of them"), OUTPUT_OPTION)
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile CSV files without loading them."""
    return file_loads.profile_files(spark, args.path, args.output)


@command(option("path", "a CSV file"), OUTPUT_OPTION)
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a development sample of five contiguous blocks of rows."""
    file_loads.write_sample(
        sampling.sample_contiguous_blocks(csv_files.read_export(spark, args.path)),
        args.output,
    )


@command(
    STORE_OPTION,
    option("path", "a CSV export"),
    option("topic", "the topic to send it to"),
    option("--servers", "a Kafka cluster (default: the store's outbox table)"),
    option(
        "--batch-size",
        "messages between two notes of progress",
        type=int,
        default=publishing.BATCH_MESSAGES,
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an export's rows as keyed JSON messages, resuming from the last checkpoint."""
    sink = publishing.Broker(args.servers) if args.servers else publishing.Outbox()
    export_df = csv_files.read_export(spark, args.path)
    publishing.publish(
        Store(spark, args.store), export_df, args.topic, sink, args.batch_size
    )


@command(STORE_OPTION, option("facts", "a Parquet file or folder of fact rows"))
def import_facts(spark: SparkSession, args: Namespace) -> None:
    """Insert already transformed rows into the fact table."""
    corrections.import_facts(
        Store(spark, args.store), read_table(spark, FACTS, args.facts)
    )


@command(
    STORE_OPTION,
    option("path", "a CSV export"),
    option("day", "yyyy-mm-dd", type=date.fromisoformat),
)
def reload_day(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one date partition of the fact table from an export."""
    corrections.reload_day(
        Store(spark, args.store), csv_files.read_export(spark, args.path), args.day
    )


@command(STORE_OPTION, option("batch", "a Parquet file or folder of log records"))
def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new, late and corrected events into the fact table."""
    return (
        corrections.upsert(Store(spark, args.store), FileLog(args.batch).read(spark))
        .groupBy("merge_action")
        .count()
    )


@command(STORE_OPTION)
def replay_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move quarantined records that pass the current validation rules into the fact table."""
    return corrections.replay_quarantine(Store(spark, args.store))


@command(
    STORE_OPTION,
    *LOG_OPTIONS,
    flag_option("--confirm", "really replace every rollup"),
    flag_option("--force", "even while a load is running"),
    flag_option("--compact", "compact the facts first"),
)
def rebuild(spark: SparkSession, args: Namespace) -> Outcome:
    """Rebuild and verify all rollups."""
    store, log = _open_store_and_log(spark, args)
    return repair.rebuild(
        store,
        audit.get_latest_offsets(store, log, "rebuild"),
        args.confirm,
        args.force,
        args.compact,
    )


@command(STORE_OPTION)
def repair_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild only the days on which the rollups have drifted."""
    return repair.repair_drift(Store(spark, args.store))


@command(STORE_OPTION)
def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add and backfill hourly revenue and daily buyers."""
    return repair.migrate(Store(spark, args.store))


@command(STORE_OPTION)
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the fact table and compact each date partition into a few sorted files."""
    return maintenance.compact_facts(Store(spark, args.store))


@command(STORE_OPTION)
def compact_rollups(spark: SparkSession, args: Namespace) -> Outcome:
    """Merge the rollups' partial aggregates and report row and file counts before and after."""
    return maintenance.run_rollup_compaction(Store(spark, args.store))


@command(STORE_OPTION)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Complete transactions left partially applied by interrupted writers."""
    Store(spark, args.store).recover()


@command(
    STORE_OPTION,
    option(
        "--as-of",
        "the time to judge age by (default: now)",
        type=datetime.fromisoformat,
    ),
    option(
        "--file-limit",
        "files in a partition that fail",
        type=int,
        default=maintenance.PARTITION_FILE_LIMIT,
    ),
    flag_option("--compact", "also compact the rollups and the ledger"),
)
def maintain(spark: SparkSession, args: Namespace) -> Outcome:
    """Expire old rows and report sizes, file health and recent rejects."""
    return maintenance.run_maintenance(
        Store(spark, args.store), args.as_of, args.file_limit, args.compact
    )


@command(STORE_OPTION, flag_option("--with-log", "empty the store's log too"))
def reset(spark: SparkSession, args: Namespace) -> None:
    """Truncate the loaded tables and clear streaming checkpoints."""
    maintenance.reset_store(Store(spark, args.store), args.with_log)


@command(
    STORE_OPTION,
    *LOG_OPTIONS,
    option(
        "--first-day",
        "the first day expected",
        type=date.fromisoformat,
        default=Thresholds.first_day,
    ),
    option(
        "--last-day",
        "the last day expected",
        type=date.fromisoformat,
        default=Thresholds.last_day,
    ),
    option(
        "--max-sessionless",
        "share of facts that warns",
        type=float,
        default=Thresholds.max_sessionless_ratio,
    ),
    option(
        "--max-quarantined",
        "share of records that warns",
        type=float,
        default=Thresholds.max_quarantine_ratio,
    ),
    option("--run-id", "the name under which the results are recorded"),
)
def quality(spark: SparkSession, args: Namespace) -> Outcome:
    """Run the daily quality gate."""
    store, log = _open_store_and_log(spark, args)
    thresholds = Thresholds(
        args.first_day, args.last_day, args.max_sessionless, args.max_quarantined
    )
    return audit.run_quality_gate(
        store,
        audit.get_latest_offsets(store, log, "quality"),
        thresholds,
        run_id=args.run_id,
    )


@command(
    STORE_OPTION, *LOG_OPTIONS, flag_option("--strict", "treat warnings as failures")
)
def health(spark: SparkSession, args: Namespace) -> Outcome:
    """Check consumer lag and the required tables."""
    store, log = _open_store_and_log(spark, args)
    return audit.check_health(
        store, audit.get_latest_offsets(store, log, "health"), args.strict
    )


@command(
    STORE_OPTION,
    *LOG_OPTIONS,
    option("--readings", "how many to take", type=int, default=6),
    option("--interval-seconds", "the pause between them", type=float, default=10),
)
def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll a running load and print its lag and ingestion rates."""
    samples_df = experiments.watch(
        *_open_store_and_log(spark, args), args.readings, args.interval_seconds
    )
    return telemetry.ingestion_rates(samples_df).orderBy("sample_no")


@command(STORE_OPTION, OUTPUT_OPTION)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the fifteen analytics reports."""
    return reports.write_reports(Store(spark, args.store), args.output)


@command(
    STORE_OPTION,
    option("page", "what to show", choices=("cards", *dashboard.PAGES)),
    option("--first-day", "yyyy-mm-dd", type=date.fromisoformat),
    option("--last-day", "yyyy-mm-dd", type=date.fromisoformat),
    option("--types", "event types", nargs="+", default=()),
    option("--categories", "top categories", nargs="+", default=()),
    option("--sub-categories", "second-level categories", nargs="+", default=()),
    option("--brands", "brands", nargs="+", default=()),
)
def charts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a dashboard page's data with the given filters applied."""
    store = Store(spark, args.store)
    filter_values = (args.types, args.categories, args.sub_categories, args.brands)
    filters = dashboard.Filters(
        args.first_day, args.last_day, *map(tuple, filter_values)
    )
    if args.page == "cards":
        return reports.load_cards(store, filters)
    return reports.load_charts(store, filters, dashboard.PAGES[args.page])


@command(
    STORE_OPTION,
    option("until", "train on the facts before this time", type=datetime.fromisoformat),
    OUTPUT_OPTION,
)
def train_cart_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the cart abandonment model and print its evaluation metrics on later sessions."""
    studies.train_cart_model(
        Store(spark, args.store).read(FACTS), args.until, args.output
    )
    return spark.read.parquet(f"{args.output}/quality")


@command(
    STORE_OPTION,
    option("model", "the folder that train-cart-model wrote"),
    option(
        "since",
        "score the sessions that first cart from this time on",
        type=datetime.fromisoformat,
    ),
    OUTPUT_OPTION,
)
def score_carts(spark: SparkSession, args: Namespace) -> None:
    """Write the predicted abandonment probability for each recent cart."""
    studies.score_carts(
        Store(spark, args.store).read(FACTS), args.since, args.model
    ).write.parquet(args.output)


@command(
    STORE_OPTION,
    option("as_of", "the day to measure recency from", type=date.fromisoformat),
    OUTPUT_OPTION,
)
def segment_buyers(spark: SparkSession, args: Namespace) -> None:
    """Write five buyer segments and each buyer's segment assignment."""
    buyers_df = studies.segment_buyers(
        Store(spark, args.store).current_facts(), args.as_of, args.output
    )
    buyers_df.write.parquet(f"{args.output}/buyers")


@command(STORE_OPTION, option("statement", "Spark SQL"))
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the store's tables, rollups and KPI views by name."""
    catalog.register_store(Store(spark, args.store))
    return spark.sql(args.statement)


@command(
    option("name", "the query", choices=QUERIES, metavar="name"),
    option("folder", "a folder of Parquet tables"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    return QUERIES[args.name](spark, args.folder)


def _format_query_help() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )


def parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    parser.add_argument("--rows", help="result rows to print", type=int, default=100)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    subparsers.choices["query"].epilog = _format_query_help()
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    result = args.handler(
        SparkSession.getActiveSession()
        or build_session(f"tillstream {args.handler.__name__}"),
        args,
    )
    result_df, failed_checks = (
        (result.rows, result.failed_checks)
        if isinstance(result, Outcome)
        else (result, ())
    )
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
    if failed_checks:
        logger.error("failed checks: %s", ", ".join(failed_checks))
    return 1 if failed_checks else 0
