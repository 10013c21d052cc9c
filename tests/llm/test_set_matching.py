from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size

from civiclake.llm.set_matching import joined_crowds, assign_cross_cluster_tiles
from tests.llm.corpora import table

SETS_PER_BLOCK = 50


def make_all_pairs_inputs(
    spark: SparkSession, sets: list[list[int]]
) -> tuple[DataFrame, DataFrame]:
    """Build the set and key DataFrames with one shared blocking key, so every pair of sets is a candidate."""
    sets_df = table(spark, enumerate(sets), "set bigint, elements array<bigint>")
    shared_key = array(lit(7).cast("long"))
    key_columns = {
        "size": size("elements"),
        "anchor": lit(0),
        "probes": shared_key,
        "posted": shared_key,
    }
    metadata_columns = {
        "id": col("set"),
        "digest": col("set").cast("string").cast("binary"),
        "copies": lit(1),
    }
    return sets_df.withColumns(metadata_columns), sets_df.withColumns(key_columns).drop(
        "elements"
    )


def test_cluster_merges_across_blocks_and_skips_intra_cluster_tiles(spark):
    similar_sets = [[*range(19), 100 + i] for i in range(40 * SETS_PER_BLOCK)]
    outlier_set = list(range(-10, 10))
    sets_df, keys_df = make_all_pairs_inputs(spark, [*similar_sets, outlier_set])

    clusters_df = joined_crowds(
        sets_df, keys_df, Fraction(4, 5), block_elements=120 * SETS_PER_BLOCK
    )
    assert dict(clusters_df.groupBy("crowd").count().collect()) == {
        0: len(similar_sets),
        len(similar_sets): 1,
    }
    # Each cluster member probes only the outlier's block, while the outlier probes all 41 blocks.
    # Without clustering, every set would probe every block.
    assert (
        assign_cross_cluster_tiles(sets_df, keys_df, clusters_df).count()
        == len(similar_sets) + 41
    )
