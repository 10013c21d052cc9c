"""Load an archive of landed pages into the lake one month at a time, logging the outcome of each fetch."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civiclake import storage
from civiclake.functions.clock import calendar_date, month_start, next_month_start
from civiclake.schema import DOUBLE, LONG, TEXT, make_schema
from civiclake.sources.lake import Lake
from civiclake.sources.pages import MAX_ATTEMPTS, FetchReplay
from civiclake.sources.progress import Progress
from civiclake.sources.records import to_lake_rows

logger = logging.getLogger(__name__)

_LOG_SCHEMA = make_schema(
    fetch_id=LONG,
    status=TEXT,
    records=LONG,
    retries=LONG,
    seconds=DOUBLE,
    failed_offset=LONG,
    cause=TEXT,
)


class PageLoader:
    """Replays fetches into `lake`, storing its checkpoint and log in `state_dir` so that a new instance can resume.

    For each key, the record with the highest page ID is kept regardless of month order, so this loader must be the
    lake's only writer.
    """

    def __init__(self, lake: Lake, state_dir: str):
        self.lake = lake
        self.progress = Progress.under(lake.spark, state_dir)
        self.log_path = f"{state_dir}/fetch_log"

    def run(self, pages: DataFrame, max_records: int | None = None) -> None:
        """Load all months not yet checkpointed. Each fetch is assigned to the month of its earliest window.

        A failed fetch is logged and skipped without blocking the others. Each month's records and log are written
        idempotently before the checkpoint advances. A trial run with `max_records` stops once it reaches the limit,
        without checkpointing the month in progress.
        """
        pages = pages.where(col("attempt") <= MAX_ATTEMPTS)
        fetch_months = storage.materialize(
            pages.groupBy("fetch_id").agg(
                month_start(F.min("window_start")).alias("month")
            )
        )
        pending = fetch_months.where(
            col("month") >= calendar_date(self.progress.mark() or date.min)
        )
        for month, min_id, max_id in sorted(
            pending.groupBy("month").agg(F.min("fetch_id"), F.max("fetch_id")).collect()
        ):
            # Predicate pushdown on these date and integer bounds lets the Parquet reader skip other months' bodies.
            pushdown_filter = (col("window_start") >= calendar_date(month)) & col(
                "fetch_id"
            ).between(min_id, max_id)
            fetches = fetch_months.where(col("month") == calendar_date(month))
            with storage.scratch(self.lake.spark):
                n_records = self._store(
                    FetchReplay(
                        pages.where(pushdown_filter).join(
                            fetches, "fetch_id", "left_semi"
                        )
                    ),
                    month,
                    max_records,
                )
            if (
                max_records is not None
                and (max_records := max_records - n_records) <= 0
            ):
                return
            self.progress.save_mark(next_month_start(month))

    def log(self, pages: DataFrame) -> DataFrame:
        """Return one row per processed fetch, where `stored` counts its records currently in the lake."""
        counts_by_page = (
            self.lake.read().groupBy(col("arrival_id").alias("page_id")).count()
        )
        counts_by_fetch = (
            pages.join(counts_by_page, "page_id")
            .groupBy("fetch_id")
            .agg(F.sum("count").alias("stored"))
        )
        return (
            storage.read_or_empty(self.lake.spark, self.log_path, _LOG_SCHEMA)
            .join(counts_by_fetch, "fetch_id", "left")
            .fillna(0, "stored")
            .select(
                "fetch_id",
                "status",
                "records",
                "stored",
                "retries",
                "seconds",
                "failed_offset",
                "cause",
            )
        )

    def _store(self, replay: FetchReplay, month: date, max_records: int | None) -> int:
        """Upsert one month's records, write its fetch log and return the number of records fetched."""
        records = replay.records()
        if max_records is not None:
            records = records.orderBy("arrival_id", "record_index").limit(max_records)
        self.lake.upsert(to_lake_rows(records), out_of_order=True)

        partition_path = f"{self.log_path}/month={month}"
        replay.outcomes().select(*_LOG_SCHEMA.names).write.parquet(
            partition_path, mode="overwrite"
        )
        fetch_log = self.lake.spark.read.schema(_LOG_SCHEMA).parquet(partition_path)
        for attempt in replay.setbacks().toLocalIterator():
            logger.warning("Fetch %d, offset %d, attempt %d: %s.", *attempt)
        for failure in fetch_log.dropna(subset="cause").toLocalIterator():
            logger.error(
                "Fetch %d failed at offset %d: %s.",
                failure.fetch_id,
                failure.failed_offset,
                failure.cause,
            )
        return fetch_log.agg(F.sum("records")).first()[0]
