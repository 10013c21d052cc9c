"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down through a tree, by default domain, language and source. Each node splits its
budget among its children by weight. Budget that a child cannot fill is redistributed to its siblings, and moves to
other branches only when all siblings are exhausted. Each leaf then samples its documents epoch by epoch, with a
different seeded order per epoch, until its budget is met.

Only token counts are shuffled. A leaf's plan consists of its number of full epochs and a cutoff for the final partial
epoch, so documents can be selected during the scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from civiclake.llm.columns import unique_column_name
from civiclake.llm.spread import salted_join, with_exclusive_prefix_sum
from civiclake.storage import materialize, stored

# Broadcast the plans for up to this many leaves; above that, use a shuffle join.
MAX_BROADCAST_LEAVES = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `weights` maps a path from the root, such as `("web",)` or `("web", "en")`, to its weight relative to its siblings.
    `"*"` in a path matches any name, and the entry with the fewest wildcards takes precedence. Unlisted nodes have
    weight 1, and a weight of 0 excludes a branch. The budget is `tokens` if set, otherwise `share` times the input
    token count. No document is sampled more than `max_epochs` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                [
                    self.tokens or 0,
                    self.share,
                    self.max_epochs - 1,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError(
                "Weights and the budget cannot be negative, and there must be at least one epoch."
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first `depth` elements of `path`."""
        weight = lit(1.0)
        for pattern in sorted(
            (p for p in self.weights if len(p) == depth), key=lambda p: -p.count("*")
        ):
            conditions = [
                path[level].eqNullSafe(name)
                for level, name in enumerate(pattern)
                if name != "*"
            ]
            matches = ~array_contains(array(lit(True), *conditions), False)
            weight = when(matches, float(self.weights[pattern])).otherwise(weight)
        return weight

    def path(self) -> Column:
        """Return a document's leaf path as an array of strings."""
        return array(*(col(level).cast("string") for level in self.levels))

    def draw(self, key: Column, epoch: Column) -> Column:
        """Return a document's seeded pseudo-random sort key for the given epoch."""
        return xxhash64(lit(self.seed), epoch.cast("long"), key)


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureConfig,
    *,
    key: str = "doc_id",
    tokens: str = "n_tokens",
    max_broadcast_leaves: int = MAX_BROADCAST_LEAVES,
) -> DataFrame:
    """Return one row per sampled document and epoch, with a 0-based `epoch` and a sort key within it (`draw`).

    Documents are never truncated, so a leaf can exceed its budget by less than the size of its last document. If the
    input cannot fill the budget, everything available is returned. Null is a valid name at every level. Rows in the
    same leaf with equal or null keys share a sort key in every epoch and are sampled together. Null `tokens` count as
    zero; such rows use no budget and are sampled in their normal order, unless their entire leaf has no tokens. Empty
    input returns an empty DataFrame.
    """
    path_col, plan_col, count_col = (
        unique_column_name(docs, name) for name in ("_path", "_plan", "_documents")
    )
    leaves = plan_leaves(docs, recipe, key=key, tokens=tokens)
    plans = leaves.select("path", struct("whole_epochs", "last_draw"), "documents")
    plans = plans.toDF(path_col, plan_col, count_col)
    docs_with_path = docs.withColumn(path_col, recipe.path())
    if leaves.count() <= max_broadcast_leaves:
        docs_with_plan = docs_with_path.join(broadcast(plans), path_col)
    else:
        docs_with_plan = salted_join(
            docs_with_path, plans, path_col, frequency=count_col, by=[key]
        )

    plan = col(plan_col)
    in_last_epoch = coalesce(
        recipe.draw(col(key), plan.whole_epochs) <= plan.last_draw, lit(False)
    )
    epochs = F.slice(
        sequence(lit(0), plan.whole_epochs),
        1,
        plan.whole_epochs + in_last_epoch.cast("int"),
    )
    return (
        docs_with_plan.withColumn("epoch", explode(epochs))
        .withColumn("draw", recipe.draw(col(key), col("epoch")))
        .drop(path_col, plan_col, count_col)
    )


@stored
def plan_leaves(
    docs: DataFrame,
    recipe: MixtureConfig,
    *,
    key: str = "doc_id",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Build the sampling plan for each leaf `path`.

    Each row has the leaf's `documents` and `tokens` counts, its `budget`, its number of `whole_epochs`, and the sort
    key cutoff for the final partial epoch (`last_draw`).
    """
    n_tokens = greatest(col(tokens).cast("long"), lit(0))
    sizes = materialize(
        docs.select(
            recipe.path().alias("path"), col(key).alias("id"), n_tokens.alias("amount")
        )
    )
    leaf_totals = materialize(
        sizes.groupBy("path").agg(
            count("*").alias("documents"), F.sum("amount").alias("tokens")
        )
    )
    leaves = materialize(
        leaf_totals.join(_compute_leaf_budgets(leaf_totals, recipe), "path", "left")
        .fillna(0, "budget")
        .withColumn("whole_epochs", expr("budget div greatest(tokens, 1)").cast("int"))
    )

    remainder = col("budget") - col("whole_epochs") * col("tokens")
    last_epoch = salted_join(
        sizes, leaves.where(remainder > 0), "path", frequency="documents", by=["id"]
    ).select(
        "path",
        "amount",
        remainder.alias("rest"),
        recipe.draw(col("id"), col("whole_epochs")).alias("draw"),
    )
    selected = with_exclusive_prefix_sum(
        last_epoch, ["path"], ["draw"], col("amount")
    ).where(col("sum_before") < col("rest"))
    return leaves.join(
        selected.groupBy("path").agg(F.max("draw").alias("last_draw")), "path", "left"
    )


def _compute_leaf_budgets(leaf_totals: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Compute the `budget` of each leaf that has tokens and a positive weight at every level."""
    path = col("path")
    depths = range(1, len(recipe.levels) + 1)
    weights = array(*(recipe.weight(path, depth) for depth in depths))
    eligible_leaves = leaf_totals.where((array_min(weights) > 0) & (col("tokens") > 0))
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.share * (leaf_totals.agg(F.sum("tokens")).first()[0] or 0)
        )

    budgets = None
    for depth in depths:
        nodes = (
            eligible_leaves.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg((F.sum("tokens") * recipe.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice(path, 1, depth - 1),
                    "weight": recipe.weight(path, depth),
                }
            )
        )
        if budgets is None:
            budgets = _allocate_by_weight(
                nodes.withColumn("inherited", lit(total_budget))
            )
        else:
            budgets = _allocate_by_weight(
                nodes.join(budgets.toDF("parent", "inherited"), "parent")
            )
    return budgets


def _allocate_by_weight(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (`inherited`) among its children by `weight`, capping each at its `capacity`.

    Sorting by capacity per unit weight puts the capped nodes first. The other nodes share the remaining budget, with
    cumulative rounding so that no tokens are lost.
    """
    capacity, weight, inherited, is_capped = (
        col(name) for name in ("capacity", "weight", "inherited", "is_short")
    )
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    preceding = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    all_rows = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_over(value: Column, frame: Window) -> Column:
        return coalesce(F.sum(value).over(frame), lit(0))

    remaining_weight = sum_over(weight, all_rows) - sum_over(weight, preceding)
    reaches_capacity = (
        capacity * remaining_weight
        <= (inherited - sum_over(capacity, preceding)) * weight
    )
    remainder = inherited - sum_over(when(is_capped, capacity), all_rows)
    uncapped_weight = when(~is_capped, weight)

    def allocate_over(frame: Window) -> Column:
        return F.round(
            remainder
            * sum_over(uncapped_weight, frame)
            / sum_over(uncapped_weight, all_rows)
        ).cast("long")

    budget = when(is_capped, capacity).otherwise(
        least(capacity, allocate_over(cumulative) - allocate_over(preceding))
    )
    return nodes.withColumn("is_short", reaches_capacity).select(
        "path", budget.alias("budget")
    )
