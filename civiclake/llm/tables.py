"""Readers for the corpus tables in a data directory. Schemas are explicit, so extra columns are ignored."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with their language and source."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.read.schema(schema).parquet(table_path(data_dir, "documents"))


def read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema("page_id bigint, url string, html string").parquet(
        table_path(data_dir, "pages")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.schema("doc_id bigint, quality bigint, toxic bigint").parquet(
        table_path(data_dir, "labels")
    )
