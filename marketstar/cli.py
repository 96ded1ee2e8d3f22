"""CLI entry point: `python -m marketstar <command>` or `spark-submit marketstar/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from marketstar.jobs import (
    daily,
    database,
    reconcile,
    snapshots,
    upkeep,
    warehouse,
    withdrawals,
)
from marketstar.queries.catalog import discover_queries
from marketstar.schema import RECORD_TYPES, Star
from marketstar.session import build_session
from marketstar.sources.database import configured_database
from marketstar.sources.files import exists
from marketstar.sources.kafka import KafkaTopics
from marketstar.sources.messages import decode_delimited, decode_json
from marketstar.sources.responses import DETAILS, LISTINGS, read_crawl
from marketstar.sources.snapshots import read_snapshot
from marketstar.sources.tables import create_catalog_tables, empty_star, stream_table
from marketstar.sources.topics import DailyTopicLog, FileTopics, TopicLog
from marketstar.streaming.archives import (
    CsvArchiveStream,
    DeadLetterStream,
    RecordLogStream,
)
from marketstar.streaming.brand_sales import BrandSalesStream
from marketstar.streaming.database import DatabaseLoader
from marketstar.streaming.enrichment import EnrichmentStream
from marketstar.streaming.job import StreamJob
from marketstar.streaming.loaders import StarLoader, TopicLoader
from marketstar.streaming.monitors import PriceDropStream, ThroughputStream
from marketstar.streaming.retention import Retention
from marketstar.streaming.warehouse import LoadedWarehouse, expired_folders, open_star

_KAFKA = "kafka://"
_RECORD_TYPES_BY_TOPIC = {kind.topic: kind for kind in RECORD_TYPES}
_DECODERS = {"json": decode_json, "csv": decode_delimited}
_MONITOR_STREAMS = {
    "dead-letters": DeadLetterStream,
    "record-log": RecordLogStream,
    "csv-archive": CsvArchiveStream,
    "throughput": ThroughputStream,
    "price-drops": PriceDropStream,
}

# Shared option definitions. Each command selects its options through its parameter names.
_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder with the input tables, each as <name>.parquet",
    },
    "out": {"required": True, "help": "folder to write below"},
    "topics": {
        "required": True,
        "help": "folder of file-backed topics, or kafka://host:port",
    },
    "publish_to": {"help": "folder of file-backed topics, or kafka://host:port"},
    "source": {
        "required": True,
        "help": "as --topics, or a log: <name>.parquet or day= folders",
    },
    "snapshot": {
        "required": True,
        "help": "folder with the four CSV files, or a table of lines",
    },
    "star": {
        "required": True,
        "help": "folder with the four tables, or the --out of a loader",
    },
    "stored": {
        "help": "the warehouse to start from, as --star; by default an empty one"
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "every": {"help": "keep running, with a batch every so often, such as '1 minute'"},
    "run_date": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "by default all that landed",
    },
    "sent_at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "time of the messages",
    },
    "journal": {"help": "folder for the outcomes of sends; needed to publish to Kafka"},
    "files": {
        "required": True,
        "nargs": "+",
        "metavar": "TOPIC=PATH",
        "help": "CSV files",
    },
    "loaded": {"required": True, "help": "the --out of a loader"},
    "after_days": {
        "type": int,
        "default": 3,
        "help": "load days that a product may miss",
    },
    "keep_hours": {
        "type": float,
        "default": 12,
        "help": "how long a superseded version stays",
    },
    "products": {
        "type": int,
        "default": 0,
        "help": "how many to expect, if more than are stored",
    },
    "in_line_order": {
        "action": "store_true",
        "help": "so an id's last line wins, not its first",
    },
    "topic": {
        "choices": _RECORD_TYPES_BY_TOPIC,
        "nargs": "+",
        "default": list(_RECORD_TYPES_BY_TOPIC),
    },
    "payloads": {"choices": _DECODERS, "default": "json"},
    "job": {"choices": _MONITOR_STREAMS, "required": True},
    "namespace": {
        "default": "default",
        "help": "an existing database of Spark's catalog",
    },
    "name": {"choices": discover_queries(), "required": True, "metavar": "NAME"},
    "save_to": {
        "help": "new folder for the result as Parquet; by default its start is shown"
    },
}


def publish(spark: SparkSession, data, topics, journal, run_date) -> None:
    """Extract and publish the records for each run date from the landed responses."""
    daily.publish_crawl(
        read_crawl(spark, data), _open_topics(spark, topics, journal), run_date
    )


def correct(spark: SparkSession, data, topics, journal, out, run_date) -> None:
    """Republish records changed by late-arriving responses and write the withdrawn ids."""
    daily.correct_crawl(
        read_crawl(spark, data), _open_topics(spark, topics, journal), out, run_date
    )


def withdraw(spark: SparkSession, topics, journal, stored, loaded) -> None:
    """Remove records withdrawn by corrections from a loader's tables."""
    publisher = _open_topics(spark, topics, journal).publisher
    withdrawals.apply_withdrawals(publisher, _load_star_or_empty(spark, stored), loaded)


def snapshot(spark: SparkSession, data, out, publish_to, journal, run_date) -> None:
    """Write each run date's records to sorted CSV files and optionally publish them."""
    topics = _open_topics(spark, publish_to, journal) if publish_to else None
    daily.snapshot_crawl(read_crawl(spark, data), out, topics, run_date)


def build_stars(spark: SparkSession, data, out, run_date) -> None:
    """Build a validated star schema for each run date."""
    daily.build_daily_stars(read_crawl(spark, data), out, run_date)


def chain(spark: SparkSession, data, stored, topics, journal, out, run_date) -> None:
    """Run the pipeline end to end: extract, publish, load and build the brand report."""
    crawl = read_crawl(spark, data)
    initial_star = _load_star_or_empty(spark, stored)
    warehouse.crawl_to_brand_report(
        crawl, initial_star, _open_topics(spark, topics, journal), out, run_date
    )


def replay(
    spark: SparkSession, snapshot, topics, journal, out, sent_at, in_line_order
) -> None:
    """Publish the lines of a CSV snapshot, recording a delivery receipt for each."""
    sink = _open_topics(spark, topics, journal)
    snapshots.replay_snapshot(spark, snapshot, sink, out, sent_at, in_line_order)


def merge(spark: SparkSession, snapshot, stored, out) -> None:
    """Upsert a CSV snapshot into a copy of the warehouse."""
    snapshots.merge_snapshot(
        read_snapshot(spark, snapshot), _load_star_or_empty(spark, stored), out
    )


def import_csv(spark: SparkSession, files, out) -> None:
    """Import CSV files into new tables, mapping columns by header."""
    paths = {}
    for topic, path in (entry.split("=", 1) for entry in files):
        paths.setdefault(_RECORD_TYPES_BY_TOPIC[topic], []).append(path)
    snapshots.import_csv(spark, paths, out).refused_files.show(truncate=False)


def recover(spark: SparkSession, loaded, out) -> None:
    """Reprocess dead letters that parse as CSV into a copy of a loader's tables."""
    state = LoadedWarehouse.open(spark, loaded)
    if state is None:
        raise ValueError(f"No loader has finished a batch in {loaded}")
    upkeep.recover_dead_letters(state, out)


def retire(spark: SparkSession, source, stored, out, after_days) -> None:
    """Move products that are no longer published from the fact table to an archive."""
    messages = _open_topics(spark, source).read()
    facts = _load_star_or_empty(spark, stored).products
    upkeep.retire_products(messages, facts, out, after_days)


def export(spark: SparkSession, star, out) -> None:
    """Export the warehouse as CSV files ordered by id."""
    snapshots.export_star(open_star(spark, star), out)


def create_tables(spark: SparkSession, data, namespace) -> None:
    """Register the four warehouse tables in the Spark catalog."""
    create_catalog_tables(spark, data, namespace)


def load_database(spark: SparkSession, star, out) -> None:
    """Load the warehouse into the database that --conf spark.marketstar.jdbc.url=... names."""
    database.load_database(open_star(spark, star), configured_database(spark), out)


def refresh_reports(spark: SparkSession, star, out) -> None:
    """Write the five saved reports."""
    warehouse.refresh_reports(open_star(spark, star), out)


def database_reports(spark: SparkSession, out) -> None:
    """Write the five saved reports from the database configured with --conf."""
    warehouse.refresh_reports_from(spark, configured_database(spark), out)


def reconcile_database(spark: SparkSession, star, out) -> None:
    """Reconcile the warehouse against the database configured with --conf."""
    reconcile.reconcile(spark, star, configured_database(spark), out).summary.show()


def expired(spark: SparkSession, loaded, keep_hours) -> None:
    """List expired versions from earlier loader runs that readers no longer need."""
    print(*expired_folders(spark, loaded, _build_retention(keep_hours)), sep="\n")


def compact(spark: SparkSession, source, out) -> None:
    """Compact a message log to the latest valid message per record."""
    warehouse.compact_log(_open_topics(spark, source).read(), out)


def load(
    spark: SparkSession,
    source,
    topic,
    payloads,
    stored,
    out,
    checkpoint,
    every,
    keep_hours,
) -> None:
    """Stream each topic independently into its warehouse table."""
    initial_star = _load_star_or_empty(spark, stored)
    kinds = [_RECORD_TYPES_BY_TOPIC[t] for t in topic]
    decoder = _DECODERS[payloads]
    job = TopicLoader(
        spark, out, initial_star, kinds, decoder, retention=_build_retention(keep_hours)
    )
    _run_stream(job, _open_topics(spark, source), checkpoint, every)


def load_star(
    spark: SparkSession, source, stored, out, checkpoint, every, keep_hours
) -> None:
    """Stream all topics into a star schema, buffering facts until their dimensions arrive."""
    job = StarLoader(
        spark,
        out,
        _load_star_or_empty(spark, stored),
        retention=_build_retention(keep_hours),
    )
    _run_stream(job, _open_topics(spark, source), checkpoint, every)


def stream_to_database(
    spark: SparkSession, source, payloads, stored, out, checkpoint, every, keep_hours
) -> None:
    """Stream all topics into the database that --conf spark.marketstar.jdbc.url=... names."""
    initial_star = _load_star_or_empty(spark, stored)
    decoder = _DECODERS[payloads]
    retention = _build_retention(keep_hours)
    job = DatabaseLoader(
        spark,
        out,
        initial_star,
        configured_database(spark),
        decoder,
        retention=retention,
    )
    _run_stream(job, _open_topics(spark, source), checkpoint, every)


def brand_sales(
    spark: SparkSession, source, stored, out, checkpoint, every, keep_hours, products
) -> None:
    """Keep the brand report up to date from the Product and Brand topics."""
    job = BrandSalesStream(
        spark,
        out,
        _load_star_or_empty(spark, stored),
        products,
        _build_retention(keep_hours),
    )
    _run_stream(job, _open_topics(spark, source), checkpoint, every)


def watch(spark: SparkSession, job, source, out, checkpoint, every) -> None:
    """Archive or monitor the topics."""
    _run_stream(
        _MONITOR_STREAMS[job](spark, out),
        _open_topics(spark, source),
        checkpoint,
        every,
    )


def enrich(spark: SparkSession, data, out, checkpoint, every) -> None:
    """Join listing items with their details as responses arrive."""
    streams = tuple(
        stream_table(spark, data, feed.table) for feed in (LISTINGS, DETAILS)
    )
    _run_stream(EnrichmentStream(spark, out), streams, checkpoint, every)


def query(spark: SparkSession, name, data, save_to) -> None:
    """Run a query from the query catalog by name."""
    result = discover_queries()[name](spark, data)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)


COMMANDS: Sequence[Callable[..., None]] = (
    publish,
    correct,
    withdraw,
    snapshot,
    build_stars,
    chain,
    replay,
    merge,
    import_csv,
    recover,
    retire,
    export,
    create_tables,
    load_database,
    refresh_reports,
    database_reports,
    reconcile_database,
    expired,
    compact,
    load,
    load_star,
    stream_to_database,
    brand_sales,
    watch,
    enrich,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    options.pop("command")(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketstar")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{_to_kebab_case(name)}", **_OPTIONS[name])
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _open_topics(
    spark: SparkSession, location: str, journal: str | None = None
) -> KafkaTopics | TopicLog:
    if location.startswith(_KAFKA):
        return KafkaTopics(spark, location.removeprefix(_KAFKA), journal)
    if location.endswith(".parquet"):
        return TopicLog(spark, location)
    if exists(spark, f"{location}/day=*"):
        return DailyTopicLog(spark, location)
    return FileTopics(spark, location)


def _build_retention(hours: float) -> Retention:
    return Retention(timedelta(hours=hours))


def _load_star_or_empty(spark: SparkSession, folder: str | None) -> Star:
    return open_star(spark, folder) if folder else empty_star(spark)


def _run_stream(job: StreamJob, source, checkpoint: str, every: str | None) -> None:
    if every:
        job.follow(source, checkpoint, every)
    else:
        job.run(source, checkpoint)
