"""Command-line interface: ``python -m pagetide <job> ...``. Each job function is a subcommand."""

import argparse
import json
import logging
import sys
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.pagerank import DAMPING, THRESHOLD
from pagetide.operators.pages import SITE_PREFIX, staged_objects
from pagetide.plans import chain, ingest, migration, site, training
from pagetide.queries.registry import all_queries
from pagetide.runtime.folders import Folder
from pagetide.runtime.session import build_session
from pagetide.servers import SERVERS
from pagetide.sources.catalog import Catalog
from pagetide.sources.database import LogDatabase
from pagetide.sources.files import read_staged_files, write_files
from pagetide.sources.inputs import read_table, stream_table
from pagetide.sources.jdbc import RelationalDatabase
from pagetide.sources.releases import ReleaseStore
from pagetide.sources.stores import LogStore, open_object_store
from pagetide.streaming import alerts, requests
from pagetide.streaming.runner import Checkpoint, await_streams

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame | None]

PRINT_BATCH_SIZE = 1000

OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--logs": {"required": True, "help": "folder of the log store"},
    "--objects": {"required": True, "help": "folder of the object store table"},
    "--out": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--source": {"required": True, "help": "folder of HTML files"},
    "--prefix": {"default": SITE_PREFIX, "help": "the site's folder in the store"},
    "--damping": {"type": float, "default": DAMPING},
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "relative change to stop at",
    },
    "--num-files": {"type": int, "help": "take only the pages numbered below this"},
    "--unlisted": {
        "action": "store_true",
        "help": "try each page number instead of listing",
    },
    "--edition": {
        "action": "store_true",
        "help": "write a new tree, current only once whole",
    },
    "--release": {
        "required": True,
        "type": int,
        "help": "number of the release, from 1",
    },
    "--file-mb": {
        "type": int,
        "default": 128,
        "help": "size that merged files should have",
    },
    "--buckets": {
        "type": int,
        "help": "also publish both tables in so many buckets by address",
    },
    "--pages": {"type": int, "default": 10_000},
    "--link-limit": {
        "type": int,
        "default": 250,
        "help": "a page has fewer links than this",
    },
    "--seed": {"type": int, "default": 0},
    "--server": {"choices": SERVERS, "default": "standard"},
    "--database": {"required": True, "help": "name of the database in Spark's catalog"},
    "--as-database": {
        "help": "keep the log tables readable in SQL under this database name"
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running, with this trigger interval, such as '1 minute'"
    },
    "--remember": {"help": "forget a request id after this long, such as '7 days'"},
}
STORE_OPTIONS = ("--logs", "--as-database")
SITE_SOURCES = {
    "--folder": "folder of HTML files",
    "--bucket": "root of a file tree or object store",
    "--objects": OPTIONS["--objects"]["help"],
    "--data": OPTIONS["--data"]["help"],
}


def link_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a site's link statistics and its top five pages by PageRank."""
    return site.analyze_links(
        spark, _create_site(spark, args), args.damping, args.threshold
    ).report()


def top_links(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top five pages by outgoing links and the top five targets by incoming links."""
    return site.most_linked_pages(spark, _create_site(spark, args), args.num_files)


def top_bigrams(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a site's five most frequent word bigrams."""
    return site.most_frequent_bigrams(spark, _create_site(spark, args), args.num_files)


def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a site of linked pages and write it to an object store table."""
    store = open_object_store(spark, args.objects)
    site.generate_site(store, args.pages, args.link_limit, args.seed, args.prefix)


def upload(spark: SparkSession, args: Namespace) -> None:
    """Upload a folder's HTML files into an object store table."""
    staged_df = read_staged_files(spark, args.source)
    site.upload(staged_df, open_object_store(spark, args.objects), args.prefix)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export an object store table as files."""
    objects_df = open_object_store(spark, args.objects).read()
    if args.edition:
        print(
            f"now serving {site.export_site_version(objects_df, Folder(spark, args.out)).path}"
        )
    else:
        print(f"wrote {write_files(objects_df, args.out)} files to {args.out}")


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder's HTML files as the next release. The store needs no rename support."""
    changes_df = staged_objects(read_staged_files(spark, args.source), args.prefix)
    is_new = ReleaseStore(spark, args.out).publish(args.release, changes_df)
    print(
        f"release {args.release} {'is now current' if is_new else 'was published before'}"
    )


def purge_list(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the cached objects to invalidate when moving from a given release to the current one."""
    return ReleaseStore(spark, args.out).differences(args.release)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a log store's small files and print the superseded paths."""
    for path in _create_log_store(spark, args).compact(args.file_mb << 20):
        print(path)


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Register a log store's tables in the Spark catalog and load the historical logs."""
    database = LogDatabase(spark, args.database, args.logs)
    database.load("requests", read_table(spark, args.data, "request_log"))
    database.load("errors", read_table(spark, args.data, "error_log"))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialise a log store from the existing request log, error log and IP lookup table."""
    table_names = ("request_log", "error_log", "ip_country")
    _create_log_store(spark, args).start_from(
        *[read_table(spark, args.data, name) for name in table_names]
    )


def adopt_database(spark: SparkSession, args: Namespace) -> None:
    """Initialise a log store from a relational database with either schema version."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = RelationalDatabase(spark, args.url, properties)
    _create_log_store(spark, args).start_from(*database.read_logs())


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay a server's decisions over raw requests, and record its audit events and alerts."""
    server = SERVERS[args.server]
    store = _create_log_store(spark, args)
    backends_df = read_table(spark, args.data, "backends") if server.tags else None
    return ingest.replay_decisions(
        *_read_traffic_tables(spark, args), server, store, backends_df
    )


def ingest_batch(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw requests into a log store's logs, alerts, audit events and timings."""
    raw_df, objects_df = _read_traffic_tables(spark, args)
    ingest.Ingester(_create_log_store(spark, args), objects_df).ingest(raw_df)


def ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream raw requests into a log store as new files arrive."""
    raw_df = stream_table(spark, args.data, "raw_requests")
    store = _create_log_store(spark, args)
    catalog = Catalog.of_table(args.data, store.folder / "catalog")
    await_streams(
        requests.ingest_requests(
            raw_df, ingest.Ingester(store, catalog), _create_checkpoint(args)
        )
    )


def alert_log(spark: SparkSession, args: Namespace) -> None:
    """Append one line per queued alert to a text log and quarantine malformed messages."""
    messages_df = stream_table(spark, args.data, "alert_messages")
    log_path = f"{args.out}/log"
    rejects_path = f"{args.out}/rejects"
    await_streams(
        *alerts.log_alerts(
            messages_df, log_path, rejects_path, _create_checkpoint(args)
        )
    )


def alert_console(spark: SparkSession, args: Namespace) -> None:
    """Print a line for each queued alert, and a notice for each malformed message."""
    messages_df = stream_table(spark, args.data, "alert_messages")
    await_streams(alerts.print_alerts(messages_df, _create_checkpoint(args)))


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the six standard traffic reports on a log store's requests."""
    return chain.report_traffic(_create_log_store(spark, args))


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a log store's country data into the IP lookup table."""
    store = _create_log_store(spark, args)
    migration.migrate(store)
    if args.buckets:
        migration.migrate_to_buckets(store, args.buckets)
    return migration.count_table_rows(store)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a log store if needed, then train, evaluate and publish both models."""
    store = _create_log_store(spark, args)
    output_folder = Folder(spark, args.out)
    return training.overview(training.migrate_and_train(store, output_folder))


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, log alerts, report, migrate, train and publish, as one restartable run."""
    store = _create_log_store(spark, args)
    output_folder = Folder(spark, args.out)
    return training.overview(
        chain.requests_to_models(
            *_read_traffic_tables(spark, args), store, output_folder
        )
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a registered query on a folder of input tables."""
    return all_queries()[args.name](spark, args.data)


# Options accepted by each job. Site analysis jobs also require one of SITE_SOURCES.
SITE_JOBS: dict[Job, list[str]] = {
    link_report: ["--prefix", "--damping", "--threshold", "--save"],
    top_links: ["--prefix", "--num-files", "--unlisted", "--save"],
    top_bigrams: ["--prefix", "--num-files", "--unlisted", "--save"],
}
OTHER_JOBS: dict[Job, list[str]] = {
    generate: ["--objects", "--prefix", "--pages", "--link-limit", "--seed"],
    upload: ["--source", "--objects", "--prefix"],
    export: ["--objects", "--out", "--edition"],
    release: ["--source", "--out", "--release", "--prefix"],
    purge_list: ["--out", "--release", "--save"],
    compact: [*STORE_OPTIONS, "--file-mb"],
    create_tables: ["--data", "--logs", "--database"],
    adopt: ["--data", *STORE_OPTIONS],
    adopt_database: ["--url", "--properties", *STORE_OPTIONS],
    classify: ["--data", *STORE_OPTIONS, "--server", "--save"],
    ingest_batch: ["--data", *STORE_OPTIONS],
    ingest_stream: [
        "--data",
        *STORE_OPTIONS,
        "--checkpoint",
        "--interval",
        "--remember",
    ],
    alert_log: ["--data", "--out", "--checkpoint", "--interval"],
    alert_console: ["--data", "--checkpoint", "--interval"],
    report: [*STORE_OPTIONS, "--save"],
    migrate: [*STORE_OPTIONS, "--buckets"],
    train: [*STORE_OPTIONS, "--out"],
    run_all: ["--data", *STORE_OPTIONS, "--out"],
    query: ["name", "--data", "--save"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stderr, format="%(asctime)s %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    start_time = time.monotonic()
    args.skipped = spark.sparkContext.accumulator(0)
    result_df = args.job(spark, args)
    if getattr(args, "save", None):
        result_df.write.parquet(args.save)
    elif result_df is not None:
        _print_rows(result_df)
    if args.skipped.value:
        logger.warning(
            "%d files would not open and were passed over", args.skipped.value
        )
    logger.info("finished in %.1f s", time.monotonic() - start_time)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetide", description="Spark jobs for a static site."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in (SITE_JOBS | OTHER_JOBS).items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job in SITE_JOBS:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for option, help_text in SITE_SOURCES.items():
                source_group.add_argument(option, help=help_text)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print all rows, holding only one partition and one print batch in driver memory."""
    row_iter = df.toLocalIterator()
    batch = [df.columns, *islice(row_iter, PRINT_BATCH_SIZE)]
    while batch:
        widths = [
            max(len(str(value)) for value in column)
            for column in zip(*batch, strict=True)
        ]
        for row in batch:
            print("  ".join(map(str.ljust, map(str, row), widths)).rstrip())
        batch = list(islice(row_iter, PRINT_BATCH_SIZE))


def _create_log_store(spark: SparkSession, args: Namespace) -> LogStore:
    if args.as_database:
        return LogDatabase(spark, args.as_database, args.logs)
    return LogStore(spark, args.logs)


def _create_site(spark: SparkSession, args: Namespace) -> site.Site:
    objects_df = None
    if args.objects:
        objects_df = open_object_store(spark, args.objects).read()
    elif args.data:
        objects_df = read_table(spark, args.data, "site_objects")
    use_listing = not getattr(args, "unlisted", False)
    return site.Site(
        args.folder, args.bucket, objects_df, args.prefix, args.skipped, use_listing
    )


def _read_traffic_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    raw_df = read_table(spark, args.data, "raw_requests")
    return raw_df, read_table(spark, args.data, "site_objects")


def _create_checkpoint(args: Namespace) -> Checkpoint:
    return Checkpoint(args.checkpoint, args.interval, getattr(args, "remember", None))
