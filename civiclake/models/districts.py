"""Models of the relationship between districts and complaint types.

Both are fitted with joins and aggregations over the non-empty cells of the district-by-type cross table. No matrix is
built and only a few scalars are collected per iteration, so spurious district codes cost no more than their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    collect_set,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    size,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from civiclake.functions.places import is_residential_board
from civiclake.plans.staging import valid_requests
from civiclake.storage import materialize, stored

BOARD, TYPE = "community_board", "complaint_type"

# Convergence threshold for the largest absolute mean residual of any district.
_TOLERANCE = 1e-12
_NUM_STARTS = 8
# Decimal places for rounding squared distances. Profiles within this precision are treated as equal.
_DECIMALS = 14


@stored
def two_way_effects(requests: DataFrame) -> DataFrame:
    """Estimate least-squares effects of district and complaint type on log response time, as multipliers.

    Type effects are eliminated from the normal equations, leaving one equation per district. These are solved by
    conjugate gradients, preconditioned with district request counts. Starting from zero, every iteration keeps the
    request-weighted mean effect at 0 within each set of districts connected by shared types.
    """
    request_count = col("requests")
    cells = materialize(
        valid_requests(requests)
        .where(is_residential_board() & col(TYPE).isNotNull())
        .groupBy(BOARD, TYPE)
        .agg(count("*").alias("requests"), avg(log1p("response_time")).alias("mean"))
    )
    boards = _solve_board_effects(cells)
    types = cells.join(boards.select(BOARD, "effect"), BOARD).groupBy(TYPE)
    types = types.agg(
        F.sum(request_count).alias("requests"),
        _weighted_mean(col("mean") - col("effect")).alias("effect"),
    )
    board_rows, type_rows = (
        df.select(lit(factor), factor, request_count, exp("effect"))
        for factor, df in ((BOARD, boards), (TYPE, types))
    )
    return board_rows.union(type_rows).toDF(
        "factor", "factor_value", "valid_requests", "multiplier"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("requests") * value) / F.sum("requests")


def _mean_excess_by_board(
    cells: DataFrame, value_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return each district's `requests` and `excess`, the weighted mean deviation of `value_col` from type means."""
    type_means = cells.groupBy(TYPE).agg(
        _weighted_mean(col(value_col)).alias("type_mean")
    )
    excess = _weighted_mean(col(value_col) - col("type_mean")).alias("excess")
    return (
        cells.join(type_means, TYPE)
        .groupBy(BOARD, *passthrough_cols)
        .agg(F.sum("requests").alias("requests"), excess)
    )


def _solve_board_effects(cells: DataFrame) -> DataFrame:
    weight, effect, residual, direction, excess = map(
        col, ("requests", "effect", "residual", "direction", "excess")
    )
    checkpoint = materialize(_mean_excess_by_board(cells, "mean"))
    boards = checkpoint.select(
        BOARD,
        weight,
        lit(0.0).alias("effect"),
        excess.alias("residual"),
        lit(0.0).alias("direction"),
    )
    previous_norm = float("inf")
    while True:
        norm, max_residual = boards.agg(
            F.sum(weight * residual * residual), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual < _TOLERANCE:
            return boards
        search_directions = boards.select(
            BOARD,
            effect,
            residual,
            (residual + norm / previous_norm * direction).alias("direction"),
        )
        matvec_product = _mean_excess_by_board(
            cells.join(search_directions, BOARD),
            "direction",
            "effect",
            "residual",
            "direction",
        )
        checkpoint = materialize(matvec_product, replacing=checkpoint)
        step_size = norm / checkpoint.agg(F.sum(weight * direction * excess)).first()[0]
        boards = checkpoint.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * excess,
            }
        )
        previous_norm = norm


@stored
def peer_groups(
    requests: DataFrame, groups: int = 5, min_requests: int = 10
) -> DataFrame:
    """Cluster residential districts by complaint type mix, labelling each group with its smallest district code.

    Several k-means runs execute in parallel, and the one with the lowest inertia is selected. Each starts with one
    cluster and, while it has fewer than `groups`, seeds a new one after each iteration. As in k-means++, the seed
    district is sampled in proportion to its squared distance.
    """
    dimension = to_json(array(TYPE)).alias("dimension")
    cells = materialize(
        requests.where(is_residential_board()).groupBy(BOARD, dimension).count()
    )
    board_totals = (
        cells.groupBy(BOARD)
        .agg(F.sum("count").alias("requests"))
        .where(col("requests") >= min_requests)
    )
    share = (col("count") / col("requests")).alias("share")
    profiles = materialize(
        cells.join(board_totals, BOARD).select(BOARD, "dimension", share)
    )

    run_id = col("start")
    squared_distance = col("square")
    assignments = board_totals.select(
        BOARD,
        explode(lit(list(range(_NUM_STARTS)))).alias("start"),
        lit(0).alias("group"),
    )
    checkpoint = None
    previous_hashes = None
    iteration = 0
    while True:
        iteration += 1
        checkpoint = materialize(
            _assign_nearest_groups(profiles, assignments), replacing=checkpoint
        )
        exponential_sample = -log(
            (pmod(xxhash64(run_id, lit(iteration), BOARD), 2**30) + 0.5) / 2**30
        )
        runs = sorted(
            checkpoint.groupBy(run_id)
            .agg(
                bit_xor(xxhash64(BOARD, "group")).alias("grouping"),
                _exact_sum(squared_distance).alias("squares"),
                size(collect_set("group")).alias("groups"),
                max_by(
                    BOARD,
                    when(squared_distance > 0, squared_distance / exponential_sample),
                ).alias("founder"),
            )
            .collect()
        )
        seed_boards = [run.founder if run.groups < groups else None for run in runs]
        assignment_hashes = (
            [run.grouping for run in runs] if set(seed_boards) <= {None} else None
        )
        if assignment_hashes is not None and assignment_hashes == previous_hashes:
            break
        is_seed = col(BOARD) == get(lit(seed_boards).cast("array<string>"), run_id)
        assignments = checkpoint.select(
            BOARD,
            run_id,
            when(is_seed, iteration).otherwise(col("group")).alias("group"),
        )
        previous_hashes = assignment_hashes

    best_run = checkpoint.where(
        run_id == min(((run.squares, run.start) for run in runs), default=(0, 0))[1]
    )
    return (
        best_run.join(
            best_run.groupBy("group").agg(F.min(BOARD).alias("peer_group")), "group"
        )
        .join(board_totals, BOARD)
        .select(
            BOARD, "requests", "peer_group", sqrt(squared_distance).alias("distance")
        )
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, which is order-independent, so results are deterministic even when distances tie."""
    return F.sum(value.cast("decimal(28, 22)")).cast("double")


def _assign_nearest_groups(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the nearest centroid's `group` and squared distance (`square`) for each district and run.

    The squared distance from profile x to centroid m is |x|^2 - 2 dot(x, m) + |m|^2. The last term is included in the
    dot product as an extra bias dimension in which every x is 1.
    """
    cluster_keys = ["start", "group"]
    bias_dimension = lit("").alias("dimension")
    mean = col("total") / col("count")
    centroids = (
        profiles.join(assignments, BOARD)
        .groupBy(*cluster_keys, "dimension")
        .agg(_exact_sum(col("share")).alias("total"))
        .join(assignments.groupBy(*cluster_keys).count(), cluster_keys)
    )
    centroid_norms = centroids.groupBy(*cluster_keys, bias_dimension).agg(
        _exact_sum(mean * mean)
    )
    coefficients = centroids.select(
        *cluster_keys, "dimension", (-2 * mean).alias("factor")
    ).union(centroid_norms)
    profile_norms = profiles.groupBy(BOARD).agg(
        _exact_sum(F.pow("share", 2)).alias("norm")
    )
    return (
        profiles.union(profile_norms.select(BOARD, bias_dimension, lit(1.0)))
        .join(coefficients, "dimension")
        .groupBy(BOARD, *cluster_keys)
        .agg(_exact_sum(col("share") * col("factor")).alias("rest"))
        .groupBy(BOARD, "start")
        .agg(F.min(struct(F.round("rest", _DECIMALS), "group", "rest")).alias("best"))
        .join(profile_norms, BOARD)
        .select(
            BOARD,
            "start",
            "best.group",
            F.abs(F.round(col("norm") + col("best.rest"), _DECIMALS)),
        )
        .toDF(BOARD, *cluster_keys, "square")
    )
