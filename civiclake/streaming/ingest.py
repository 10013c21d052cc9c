"""Streaming ingestion of landed API pages into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from civiclake.schema import PAGE_SCHEMA
from civiclake.sources.lake import Lake
from civiclake.sources.pages import extract_records
from civiclake.sources.records import to_lake_rows
from civiclake.storage import held
from civiclake.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Upserts records from every valid page. The highest page id takes precedence regardless of arrival order.

    Page ids are used as the lake's arrival ids, so this job must be the lake's only writer.
    """

    input_schema = PAGE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, lake: Lake | None = None):
        super().__init__(spark, folder)
        self.lake = lake or Lake(spark, f"{folder}/lake")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return to_lake_rows(extract_records(stream)).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, materializing it first to avoid parsing its pages twice."""
        with held(self.spark, batch_df) as records:
            self.lake.upsert(records, out_of_order=True)

    def result(self) -> DataFrame:
        return self.lake.records()
