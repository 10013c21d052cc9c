"""Helpers for building small test corpora. All words, insults and credentials built with them are synthetic."""

from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from civiclake.storage import create_small_dataframe

FUNCTION_WORDS = "the of and to a in is that".split()
SYLLABLES = "ba ke li mo nu ra se ti vo wu ga he".split()


def generate_word(rng: Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def prose(seed: int | str, n_words: int = 80) -> str:
    """Generate one line of synthetic text in which about 30% of the words are function words."""
    rng = Random(seed)
    return " ".join(
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else generate_word(rng)
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with random word substitutions and insertions."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[index : index + 1] = (
            rng.choice([[generate_word(rng)], [], [words[index], generate_word(rng)]])
            or words[:1]
        )
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_keyed_documents_df(spark, enumerate(texts))


def make_keyed_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with operators' internal or output columns."""
    default_columns = (
        "id",
        "count",
        "size",
        "_fields",
        "_salt",
        "_salts",
        "_slab",
        "odd.name",
    )
    return df.withColumns(
        dict.fromkeys((*default_columns, *extra_columns), lit("untouched"))
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    return {row[key]: row for row in df.collect()}


def brute_force_groups(
    sets: list[set], is_similar: Callable[[int, int], bool]
) -> list[tuple[int, int, int, int]]:
    """Compare all pairs and return each set's index, size, connected component ID and degree."""
    components, degrees = list(range(len(sets))), [0] * len(sets)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and is_similar(overlap, len(left) + len(right) - overlap):
            degrees[i] += 1
            degrees[j] += 1
            min_id, max_id = sorted((components[i], components[j]))
            if min_id != max_id:
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return list(zip(range(len(sets)), map(len, sets), components, degrees, strict=True))


def run_sql(source: DataFrame | Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against a `documents` view backed by a DataFrame or a data directory."""
    with duckdb.connect() as connection:
        if isinstance(source, DataFrame):
            connection.register("documents", source.toArrow())
        else:
            connection.read_parquet(f"{source}/documents.parquet").create_view(
                "documents"
            )
        return connection.sql(query).to_arrow_table()
