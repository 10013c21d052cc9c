"""The command line. Exit status 1 means that a load failed, a check blocked the build or the lake is stale."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake import storage
from civiclake.catalog import QUERIES
from civiclake.jobs.build import build_warehouse
from civiclake.jobs.compaction import compact_lake
from civiclake.jobs.export import export_warehouse
from civiclake.jobs.ingest import IngestError, LoadOptions, ingest
from civiclake.jobs.migration import MigrationError, migrate
from civiclake.jobs.page_load import PageLoader
from civiclake.jobs.publish import publish
from civiclake.jobs.refresh import refresh
from civiclake.plans.staging import (
    ENRICHED_NAME,
    STAGING_NAME,
    enrich_requests,
    stage_requests,
)
from civiclake.quality.freshness import evaluate_lake_freshness
from civiclake.quality.quarantine import with_quarantine
from civiclake.schema import FEED_SCHEMA, PAGE_SCHEMA
from civiclake.session import build_session
from civiclake.sources import legacy
from civiclake.sources.lake import Lake
from civiclake.sources.live import HttpPageReader, Paging, live_source
from civiclake.sources.pages import landed_source
from civiclake.sources.progress import Progress
from civiclake.sources.records import RecordSource, feed_source
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.closures import ClosureMatcher
from civiclake.streaming.episodes import AddressEpisodes
from civiclake.streaming.ingest import PageIngest
from civiclake.streaming.monitors import (
    QualityMonitor,
    SlidingVolume,
    SlowClosureAlerts,
)
from civiclake.streaming.monthly_mart import MonthlyMart
from civiclake.streaming.open_requests import OpenRequests

logger = logging.getLogger(__name__)

TOKEN_ENV_VAR = "CIVICLAKE_APP_TOKEN"

STREAMS = {
    "page-ingest": PageIngest,
    "monthly-mart": MonthlyMart,
    "sliding-volume": SlidingVolume,
    "quality-monitor": QualityMonitor,
    "closure-match": ClosureMatcher,
    "address-episodes": AddressEpisodes,
    "open-requests": OpenRequests,
    "slow-closures": SlowClosureAlerts,
}

_PATH_ARG_HELP = {
    "lake": "folder of the month-partitioned lake",
    "checkpoint": "folder of the load's high-water mark",
    "log": "folder of the load's log",
    "warehouse": "folder of the marts",
    "dashboard": "folder of the released datasets",
    "export-dir": "folder for the CSV files",
    "old-lake": "folder of Parquet files written by pandas",
    "old-checkpoint": "JSON file with last_created_date",
    "old-log": "CSV file of earlier loads",
    "inbox": "folder in which new Parquet files arrive",
    "pages": "table of landed pages",
    "job-dir": "folder for the job's progress and output",
    "data-dir": "folder of the input tables",
}


def _create_source(spark: SparkSession, args: argparse.Namespace) -> RecordSource:
    if args.feed:
        source = feed_source(spark.read.schema(FEED_SCHEMA).parquet(args.feed))
    elif args.pages:
        source = landed_source(spark.read.schema(PAGE_SCHEMA).parquet(args.pages))
    else:
        headers = (
            {"X-App-Token": os.environ[TOKEN_ENV_VAR]}
            if TOKEN_ENV_VAR in os.environ
            else {}
        )
        source = live_source(
            spark,
            HttpPageReader(args.url, headers),
            Paging(connections=args.connections),
        )
    return with_quarantine(source, args.quarantine) if args.quarantine else source


def _parse_load_options(args: argparse.Namespace) -> LoadOptions:
    windows_per_commit = args.windows_per_commit or (1 if args.url else None)
    return LoadOptions(
        args.max_records, args.lookback_days, not args.hold_on_empty, windows_per_commit
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load new requests into the lake."""
    resumes = args.since is None and storage.exists(spark, args.checkpoint)
    lake = _open_existing_lake(spark, args.lake) if resumes else Lake(spark, args.lake)
    progress = Progress(spark, args.checkpoint, args.log)
    ingest(
        _create_source(spark, args),
        lake,
        progress,
        since=args.since,
        until=args.until,
        options=_parse_load_options(args),
    )
    return True


def _replay(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load an archive of landed pages month by month, and log how each read went."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(args.pages)
    PageLoader(Lake(spark, args.lake), args.job_dir).run(pages, args.max_records)
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the lake and rebuild the marts."""
    raw = _open_existing_lake(spark, args.lake).read()
    warehouse = Warehouse(spark, args.warehouse)
    return build_warehouse(
        raw, warehouse, strict=args.strict, enriched_as_table=args.enriched_as_table
    ).passed


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Release the dashboard's datasets if the latest build passed."""
    return publish(Warehouse(spark, args.warehouse), Warehouse(spark, args.dashboard))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """The daily run: ingest, build and publish."""
    return refresh(
        _create_source(spark, args),
        _open_existing_lake(spark, args.lake),
        Progress(spark, args.checkpoint, args.log),
        Warehouse(spark, args.warehouse),
        Warehouse(spark, args.dashboard),
        until=args.until,
        options=_parse_load_options(args),
    ).passed


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the warehouse's tables as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    export_warehouse(
        warehouse,
        args.export_dir,
        include_enriched=args.include_enriched,
        single_file=args.single_file,
    )
    return True


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Drop superseded rows from the lake."""
    compact_lake(_open_existing_lake(spark, args.lake)).groupBy().sum(
        "rows_before", "rows_after"
    ).show()
    return True


def _freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Tell whether loading has stalled."""
    reading = evaluate_lake_freshness(_open_existing_lake(spark, args.lake), args.as_of)
    print(
        f"{reading.status}: the newest request was created at {reading.newest_created}"
    )
    return reading.status != "error"


def _migrate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Take over the lake, checkpoint and log of a single-machine loader."""
    if storage.exists(spark, args.checkpoint):
        raise FileExistsError(
            f"{args.checkpoint} exists; migrating again would overwrite what was loaded since."
        )
    migrate(legacy.list_pandas_lake(spark, args.old_lake), Lake(spark, args.lake))
    legacy.read_csv_log(spark, args.old_log).write.parquet(args.log, mode="append")
    Progress(spark, args.checkpoint, args.log).save_mark(
        legacy.read_json_watermark(spark, args.old_checkpoint)
    )
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Let a streaming job catch up with its inbox."""
    job = STREAMS[args.job](spark, args.job_dir)
    if isinstance(job, OpenRequests | SlowClosureAlerts) and not storage.exists(
        spark, job.checkpoint
    ):
        job.seed(
            enrich_requests(
                stage_requests(_open_existing_lake(spark, args.lake).read())
            )
        )
    job.catch_up(args.inbox, args.state_partitions)
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a ready-made query on a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL on the warehouse's tables and the lake's staged and enriched rows."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = warehouse.replace_view(
        STAGING_NAME, stage_requests(_open_existing_lake(spark, args.lake).read())
    )
    warehouse.replace_view(ENRICHED_NAME, enrich_requests(staged))
    warehouse.register_tables()
    _write_or_show(spark.sql(args.statement), args)
    return True


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _open_existing_lake(spark: SparkSession, root: str | None) -> Lake:
    """A mistyped path must not pass for an empty lake: a load would go astray, and a build would empty the marts."""
    if root is None or not storage.exists(spark, root):
        raise FileNotFoundError(f"--lake must name an existing lake, not {root}.")
    return Lake(spark, root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civiclake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    moment = {"type": datetime.fromisoformat, "metavar": "DATE"}

    def command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in locations:
            added.add_argument(
                f"--{name}", required=True, metavar="PATH", help=_PATH_ARG_HELP[name]
            )
        return added

    def load_command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        added = command(run, "lake", "checkpoint", "log", *locations)
        source = added.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url",
            help=f"endpoint of the paged source; a token is read from ${TOKEN_ENV_VAR}",
        )
        source.add_argument("--pages", metavar="PATH", help=_PATH_ARG_HELP["pages"])
        source.add_argument("--feed", metavar="PATH", help="table of deliveries")
        added.add_argument(
            "--until",
            **moment,
            default=datetime.now(),
            help="end of the range (default: now)",
        )
        added.add_argument(
            "--quarantine",
            metavar="PATH",
            help="set faulty records aside here instead of loading them",
        )
        added.add_argument(
            "--max-records", type=int, help="load only the oldest so many records"
        )
        added.add_argument(
            "--lookback-days",
            type=int,
            default=0,
            help="start this much before the checkpoint",
        )
        added.add_argument(
            "--hold-on-empty",
            action="store_true",
            help="let no empty window move the checkpoint",
        )
        added.add_argument(
            "--windows-per-commit",
            type=int,
            help="months per pass (default: 1 for --url, else all)",
        )
        added.add_argument(
            "--connections",
            type=int,
            default=Paging.connections,
            help="parallel readers of --url",
        )
        return added

    load_command(_ingest).add_argument(
        "--since", **moment, help="start of the range (default: the checkpoint)"
    )
    command(_replay, "pages", "lake", "job-dir").add_argument(
        "--max-records", type=int, help="stop after so many"
    )
    build = command(_build, "lake", "warehouse")
    build.add_argument(
        "--strict", action="store_true", help="stop on an unreadable time or number"
    )
    build.add_argument(
        "--enriched-as-table", action="store_true", help="store the enriched rows too"
    )
    command(_publish, "warehouse", "dashboard")
    load_command(_refresh, "warehouse", "dashboard")
    export = command(_export, "warehouse", "export-dir")
    export.add_argument(
        "--include-enriched",
        action="store_true",
        help="export the enriched rows if they are stored",
    )
    export.add_argument(
        "--single-file",
        action="store_true",
        help="write one file per table, with a single task",
    )
    command(_compact, "lake")
    command(_freshness, "lake").add_argument(
        "--as-of", **moment, default=datetime.now(), help="default: now"
    )
    command(
        _migrate, "old-lake", "old-checkpoint", "old-log", "lake", "checkpoint", "log"
    )
    stream = command(_stream, "inbox", "job-dir")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--lake",
        metavar="PATH",
        help="history for the first run of open-requests or slow-closures",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first run (default: shuffle partitions)",
    )
    query = command(_query, "data-dir")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    sql = command(_sql, "lake", "warehouse")
    sql.add_argument("statement")
    for reader in (query, sql):
        reader.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="how many rows to print",
        )
        reader.add_argument(
            "--output",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(), args) else 1
    except (IngestError, MigrationError, FileNotFoundError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
