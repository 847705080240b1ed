"""Predict the probability of a wicket, a boundary, a dot or any other score on the next ball.

The model starts from each outcome's base rate and multiplies it by a factor for the over, the
wickets down, the batter and the bowler. A factor is the ratio of the observed count to the count
expected by the model so far, shrunk towards 1. Factors are tables, not coefficients, so training
and scoring are joins and aggregations and there is no limit on the number of players.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.analytics.timelines import with_start_date
from scorebox.functions import cricket
from scorebox.keys import BALL_KEY
from scorebox.models import training
from scorebox.scoring.balls import build_ball_rows, exclusive_running_total

OUTCOMES = ("wicket", "boundary", "dot", "other")
PROBABILITY_COLUMNS = tuple(f"p_{outcome}" for outcome in OUTCOMES)

# Factor columns in fitting order, each with its prior strength: the expected event count at which
# the observed data has the same weight as the prior factor of 1.
_SHRINKAGE = {"over": 25, "wickets_down": 50, "batter": 25, "bowler": 75}
_SHARES = "shares"


def build_ball_features(delivery: DataFrame) -> DataFrame:
    """Return each ball's ``outcome`` and the features known before it was bowled."""
    outcome = (
        F.when(F.col("wickets") > 0, "wicket")
        .when(cricket.is_boundary(), "boundary")
        .when(F.col("runs") == 0, "dot")
        .otherwise("other")
    )
    wickets_down = exclusive_running_total("wickets").alias("wickets_down")
    balls = build_ball_rows(delivery, ("batter", "bowler", "runs", "wickets"))
    return balls.select(
        *BALL_KEY, "batter", "bowler", wickets_down, outcome.alias("outcome")
    )


@dataclass(frozen=True)
class OutcomeModel:
    """A multiplicative model with a base rate per outcome and a factor table per feature."""

    shares: Mapping[str, float]
    factors: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, balls: DataFrame, folder: str) -> OutcomeModel:
        """Fit on :func:`build_ball_features` output, saving each table in turn to a new folder."""
        observed_counts = {
            f"p_{outcome}": F.count_if(F.col("outcome") == outcome)
            for outcome in OUTCOMES
        }
        smoothed_total = F.count("*") + len(OUTCOMES)
        base_rates = [
            ((count + 1) / smoothed_total).alias(name)
            for name, count in observed_counts.items()
        ]
        balls.agg(*base_rates).write.parquet(posixpath.join(folder, _SHARES))

        model = cls(
            _read_part(balls.sparkSession, folder, _SHARES).first().asDict(), {}
        )
        for column, prior in _SHRINKAGE.items():
            ratios = [
                ((count + prior) / (F.sum(name) + prior)).alias(f"{name}_factor")
                for name, count in observed_counts.items()
            ]
            model.predict(balls).groupBy(column).agg(*ratios).write.parquet(
                posixpath.join(folder, column)
            )
            factor_table = _read_part(balls.sparkSession, folder, column)
            model = cls(model.shares, {**model.factors, column: factor_table})
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OutcomeModel:
        """Load a model saved by :meth:`fit`."""
        base_rates = _read_part(spark, folder, _SHARES).first().asDict()
        return cls(
            base_rates,
            {column: _read_part(spark, folder, column) for column in _SHRINKAGE},
        )

    def predict(self, balls: DataFrame) -> DataFrame:
        """Add the four outcome probabilities. Unseen players or match states get factors of 1."""
        weights = {name: F.lit(base_rate) for name, base_rate in self.shares.items()}
        scored = balls.withColumns(weights)
        for column, factor_table in self.factors.items():
            adjusted = [
                f"{name} * coalesce({name}_factor, 1) AS {name}"
                for name in PROBABILITY_COLUMNS
            ]
            scored = scored.join(factor_table, column, "left").selectExpr(
                *balls.columns, *adjusted
            )
        normalised = [
            f"{name} / ({' + '.join(PROBABILITY_COLUMNS)}) AS {name}"
            for name in PROBABILITY_COLUMNS
        ]
        return scored.selectExpr(*balls.columns, *normalised)


def _read_part(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, table_name))


def score_later_balls(
    delivery: DataFrame, match: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on matches before the cutoff, save the model, and score every remaining ball."""
    train_df, test_df = training.split_by_date(
        with_start_date(build_ball_features(delivery), match), cutoff
    )
    OutcomeModel.fit(train_df, model_folder)
    model = OutcomeModel.load(delivery.sparkSession, model_folder)
    return model.predict(test_df).select(*BALL_KEY, "outcome", *PROBABILITY_COLUMNS)
