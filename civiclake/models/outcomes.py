"""Predict request outcomes from the features available at creation time."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from civiclake.functions.clock import wall_clock
from civiclake.functions.parsing import normalize_text
from civiclake.operators.joins import join_null_safe
from civiclake.plans.staging import closed_before_created, valid_requests
from civiclake.storage import materialize

# Factors in fitting order, from coarse to fine, mapped to their prior weight: the request count at which a value's
# observed effect is shrunk by half.
FACTORS = {
    "agency": 1,
    "complaint_type": 4,
    "borough": 20,
    "community_board": 40,
    "descriptor": 50,
    "shift": 100,
}


class LinkFunction(NamedTuple):
    """A link function and its inverse, defining the scale on which effects are additive."""

    to_score: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


def _log_odds(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))


IDENTITY = LinkFunction(lambda mean: mean, lambda score: score)
LOGIT = LinkFunction(_log_odds, lambda score: 1 / (1 + exp(-score)))


@dataclass(frozen=True)
class AdditiveModel:
    """A global mean and one effects table per factor. Values unseen in training have zero effect."""

    link: LinkFunction
    mean: float | None
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null if the model had no training data."""
        if self.mean is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        score = self.link.to_score(lit(self.mean))
        for factor, effects_df in self.effects.items():
            df = join_null_safe(
                df,
                effects_df.withColumnRenamed("effect", f"_{factor}"),
                [factor],
                "left",
            )
            score += coalesce(f"_{factor}", lit(0.0))
        return df.withColumn("prediction", self.link.to_mean(score)).drop(
            *(f"_{factor}" for factor in self.effects)
        )


def fit_additive_model(
    examples: DataFrame, link: LinkFunction, factors: Mapping[str, float] = FACTORS
) -> AdditiveModel:
    """Fit `target` stagewise, fitting each factor with shrinkage to the residuals of the previous stages.

    The examples are scanned once to count each combination of factors; each stage is one aggregation of those counts.
    Effects are stored as DataFrames, so factors can have any cardinality.
    """
    cells = materialize(
        examples.groupBy(*factors).agg(
            count("*").alias("size"), F.sum("target").alias("total")
        )
    )
    row_count = F.sum("size")
    target_sum = F.sum("total")
    model = AdditiveModel(link, cells.agg(target_sum / row_count).first()[0], {})
    if model.mean is None:
        return model
    for factor, prior_weight in factors.items():
        expected = F.sum(col("size") * col("prediction")) / row_count
        smoothed_mean = (target_sum + prior_weight * expected) / (
            row_count + prior_weight
        )
        effect = (link.to_score(smoothed_mean) - link.to_score(expected)).alias(
            "effect"
        )
        effects_df = materialize(model.predict(cells).groupBy(factor).agg(effect))
        model = replace(model, effects={**model.effects, factor: effects_df})
    return model


def derive_factors(requests: DataFrame) -> DataFrame:
    """Derive the `FACTORS` columns from enriched requests, normalizing complaint type spellings."""
    return requests.withColumns(
        {
            "complaint_type": normalize_text("complaint_type"),
            "shift": concat_ws(" ", "day_of_week", "time_of_day"),
        }
    )


def _backtest(
    requests: DataFrame,
    outcome: Column,
    target: Column,
    link: LinkFunction,
    cutoff: date,
) -> DataFrame:
    """Train on requests created before `cutoff`, and return the holdout set with `outcome` and `prediction`."""
    is_training = (col("created_date") < wall_clock(cutoff)).alias("is_training")
    label_cols = [is_training, outcome.alias("outcome"), target.alias("target")]
    examples = materialize(
        derive_factors(requests).select("unique_key", *label_cols, *FACTORS)
    )
    return fit_additive_model(examples.where("is_training"), link).predict(
        examples.where(~col("is_training"))
    )


def predict_response_times(requests: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted minutes for valid requests created on or after `cutoff`, using a log-scale model."""
    minutes = col("response_time")
    predicted_minutes = expm1("prediction")
    return _backtest(
        valid_requests(requests), minutes, log1p(minutes), IDENTITY, cutoff
    ).select(
        "unique_key",
        col("outcome").alias("actual_minutes"),
        when(predicted_minutes < 0, 0.0)
        .otherwise(predicted_minutes)
        .alias("predicted_minutes"),
    )


def predict_slow_request_risks(
    requests: DataFrame,
    cutoff: date,
    as_of: datetime,
    slow_threshold: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return whether each request stayed open longer than `slow_threshold`, with the predicted probability.

    Only requests created on or after `cutoff` are scored. Requests newer than `slow_threshold` at `as_of` have no
    known outcome and are excluded.
    """
    eligible_requests = requests.where(
        ~closed_before_created()
        & (col("created_date") <= wall_clock(as_of - slow_threshold))
    )
    is_slow = coalesce(
        col("closed_date") > col("created_date") + lit(slow_threshold), lit(True)
    )
    return _backtest(
        eligible_requests, is_slow, is_slow.cast("double"), LOGIT, cutoff
    ).select(
        "unique_key", col("outcome").alias("is_slow"), col("prediction").alias("risk")
    )
