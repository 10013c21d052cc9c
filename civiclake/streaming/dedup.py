"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def first_occurrences(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream with a flat schema.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily duplicated row would
    overload one task. Each Arrow batch is deduplicated first to avoid that skew.
    """
    return stream.mapInArrow(_distinct_per_batch, stream.schema).dropDuplicates()


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
