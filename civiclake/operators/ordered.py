"""Order-dependent operators for skewed groups that may be too large for one task.

A regular window sends each group to a single task. These operators split a group into partitions of consecutive rows
(identified by `_slab`), process them in parallel, and carry only a one-row summary from each partition to the next.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from civiclake.functions.clock import day_of
from civiclake.operators.joins import join_null_safe
from civiclake.storage import materialize

# Groups with up to this many rows are processed with a regular window.
MAX_UNSPLIT_GROUP_ROWS = 200_000


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_unsplit_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of up to `max_unsplit_rows` rows and larger groups (None if there are none).

    Larger groups are range-partitioned, with the partition ID in `_slab`. Partitions are evenly sized regardless of key
    or time skew, and their IDs increase with `order_by`. `df` is read more than once and should be cheap to compute.
    """
    large_groups = materialize(
        df.groupBy(*keys).count().where(col("count") > max_unsplit_rows)
    )
    if large_groups.isEmpty():
        return df, None
    range_partitioned = join_null_safe(
        df, large_groups, keys, "left_semi"
    ).repartitionByRange(*keys, *order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slab", spark_partition_id())
    )
    return join_null_safe(df, large_groups, keys, "left_anti"), with_partition_id


def cumulative_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    *,
    tallies: Mapping[str, Column] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Return inclusive running aggregates, one row per group and timestamp, accumulated in reverse if `backwards`.

    `agg_funcs` maps column names to `F.sum`, `F.min` or `F.max`; `tallies` are extra, non-cumulative aggregates per
    timestamp. Each partition holds one day's distinct timestamps, which bounds its size. `events` is read twice.
    """
    events = events.where(col(time_col).isNotNull())
    direction = desc if backwards else asc
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    extra_aggs = (expr.alias(name) for name, expr in (tallies or {}).items())
    per_timestamp = (
        events.groupBy(*keys, time_col)
        .agg(*agg_exprs, *extra_aggs)
        .withColumn("_slab", day_of(time_col))
    )

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slab"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        events.groupBy(*keys, day_of(time_col).alias("_slab"))
        .agg(*agg_exprs)
        .withColumns(
            {
                name: agg_func(name).over(preceding_partitions)
                for name, agg_func in agg_funcs.items()
            }
        )
        .dropna(how="all", subset=list(agg_funcs))
    )

    # Carryover rows have a null timestamp and sort first. The hash leads because Spark sorts by a prefix of one column.
    running_window = (
        Window.partitionBy(xxhash64(*keys, "_slab"), *keys, "_slab")
        .orderBy(desc_nulls_first(time_col) if backwards else asc_nulls_first(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_timestamp.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .dropna(subset=time_col)
        .drop("_slab")
    )


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    max_unsplit_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> DataFrame:
    """Collapse each group's consecutive rows with equal `state_cols` into one row per run, using null-safe equality.

    `order_by` must be unique within a group. The result has the keys, a 1-based `run_number`, `run_length`, and the
    structs `start` and `next_start`, which hold the non-key columns of the first row of this run and of the next run.
    Only groups with more than `max_unsplit_rows` rows incur the cost of range partitioning.
    """
    unsplit, partitioned = split_large_groups(
        materialize(df), keys, order_by, max_unsplit_rows
    )
    runs = _collapse_unsplit_runs(unsplit, keys, order_by, state_cols)
    return (
        runs
        if partitioned is None
        else runs.unionByName(
            _collapse_partitioned_runs(partitioned, keys, order_by, state_cols)
        )
    )


def _collapse_unsplit_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_row = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    end_position = coalesce(lead("_place").over(ordered_window), col("_size") + 1)
    return (
        df.withColumns(
            {
                "_continues": struct(*state_cols).eqNullSafe(
                    lag(struct(*state_cols)).over(ordered_window)
                ),
                "_place": row_number().over(ordered_window),
                "_size": count("*").over(unbounded_window),
            }
        )
        .where(~col("_continues"))
        .select(
            *keys,
            row_number().over(ordered_window).cast("long").alias("run_number"),
            (end_position - col("_place")).alias("run_length"),
            start_row.alias("start"),
            lead(start_row).over(ordered_window).alias("next_start"),
        )
    )


def _collapse_partitioned_runs(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Find partial runs within each partition, then merge them across partition boundaries."""
    partition_keys = [*keys, "_slab"]
    partial_runs = _collapse_unsplit_runs(
        partitioned, partition_keys, order_by, state_cols
    ).select(
        *partition_keys,
        col("run_number").alias("_piece"),
        col("run_length").alias("_length"),
        col("start").alias("_start"),
        struct(*(f"start.{name}" for name in state_cols)).alias("_state"),
    )
    with_offsets = join_null_safe(
        partial_runs, _partition_run_offsets(partial_runs, keys), partition_keys
    )

    # Also emit each partial run under the previous run number, so `next_start` can be computed without a window.
    is_current_run = col("_step") == 0
    return (
        with_offsets.withColumn("_step", explode(lit([0, -1])))
        .groupBy(
            *keys,
            (col("_runs_before") + col("_piece") + col("_step")).alias("run_number"),
        )
        .agg(
            F.sum(when(is_current_run, col("_length"))).alias("run_length"),
            F.min(when(is_current_run, col("_start"))).alias("start"),
            F.min(when(~is_current_run, col("_start"))).alias("next_start"),
        )
        .where(col("run_number") > 0)
    )


def _partition_run_offsets(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each partition of a group, count the runs that end before the partition begins."""
    group_window = Window.partitionBy(*keys).orderBy("_slab")
    continues_previous_run = col("_opening").eqNullSafe(
        lag("_closing").over(group_window)
    )
    return (
        partial_runs.groupBy(*keys, "_slab")
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by("_state", "_piece").alias("_opening"),
            max_by("_state", "_piece").alias("_closing"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_previous_run.cast("int"))
        .select(
            *keys,
            "_slab",
            (F.sum("_new_runs").over(group_window) - col("_pieces")).alias(
                "_runs_before"
            ),
        )
    )
