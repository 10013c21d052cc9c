"""Daily pipeline: ingest, build and publish."""

from datetime import datetime

from civiclake.jobs.build import BuildResult
from civiclake.jobs.ingest import LoadOptions, ingest
from civiclake.jobs.publish import build_and_publish
from civiclake.sources.lake import Lake
from civiclake.sources.progress import Progress
from civiclake.sources.records import RecordSource
from civiclake.sources.warehouse import Warehouse


def refresh(
    source: RecordSource,
    lake: Lake,
    progress: Progress,
    warehouse: Warehouse,
    dashboard: Warehouse,
    *,
    until: datetime,
    options: LoadOptions = LoadOptions(),
) -> BuildResult:
    """Ingest from the checkpoint up to `until`, rebuild the warehouse and publish if the build passed.

    Every step is an idempotent overwrite or upsert, so an interrupted run can safely be restarted.
    """
    ingest(source, lake, progress, until=until, options=options)
    build_result, _ = build_and_publish(lake.read(), warehouse, dashboard)
    return build_result
