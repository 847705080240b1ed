"""Model the batting team's win probability with a logistic regression on the match state.

Remaining runs are a sum over the balls left, so their standard deviation grows with the square root
of the ball count. Each feature is a run count, or a ball-based proxy, divided by that square root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.analytics import innings
from scorebox.functions import cricket
from scorebox.functions.cricket import WICKETS_PER_INNINGS
from scorebox.keys import BALL_KEY
from scorebox.models import training


@dataclass(frozen=True)
class WinModel:
    """A fitted logistic regression. Scoring must use the same feature set as training."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, states: DataFrame, features: Sequence[Column]) -> WinModel:
        """Fit on match states whose ``won`` label indicates whether the batting team won."""
        examples = training.build_weighted_examples(states, features, F.col("won"))
        return cls(
            LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
                examples
            )
        )

    @classmethod
    def load(cls, folder: str) -> WinModel:
        """Load a model written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already exist."""
        self.regression.save(folder)

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the batting team's win probability as a column expression, without ML vectors."""
        terms = zip(
            self.regression.coefficients.toArray().tolist(), features, strict=True
        )
        log_odds = sum(
            (weight * feature for weight, feature in terms), self.regression.intercept
        )
        return 1 / (1 + F.exp(-log_odds))


def chase_features(
    runs_needed: Column, balls_left: Column, wickets_down: Column
) -> list[Column]:
    """Build features for a second-innings match state."""
    return _scale_features(
        -F.greatest(runs_needed, F.lit(0)), balls_left, wickets_down, balls_after=1
    )


def first_innings_features(
    runs: Column, balls_left: Column, wickets_down: Column, quota: int
) -> list[Column]:
    """Build features for a first-innings match state, with a chase of ``quota`` balls to follow."""
    return _scale_features(runs, balls_left, wickets_down, balls_after=quota)


def _scale_features(
    run_margin: Column, balls_left: Column, wickets_down: Column, balls_after: int
) -> list[Column]:
    balls = F.greatest(balls_left, F.lit(0))
    wickets = F.least(wickets_down, F.lit(WICKETS_PER_INNINGS))
    scale = F.sqrt(balls + balls_after)
    terms = (run_margin, F.lit(1), balls, balls * wickets, balls * wickets * wickets)
    return [term / scale for term in terms]


def filter_decided_matches(match: DataFrame) -> DataFrame:
    """Filter to matches won by one of their two teams, and add ``chase_won`` as 1 or 0."""
    winner = cricket.match_winner()
    return match.where(
        winner.isin(F.col("batting_first"), F.col("chasing"))
    ).withColumn("chase_won", winner.eqNullSafe(F.col("chasing")).cast("int"))


def score_later_chases(
    delivery: DataFrame,
    extras: DataFrame,
    match: DataFrame,
    cutoff: date,
    model_folder: str,
) -> DataFrame:
    """Train on chases before the cutoff, save the model, and score the remaining chases by ball."""
    states = innings.compute_chase_states(
        delivery, extras, filter_decided_matches(match), "start_date", "chase_won"
    )
    train_df, test_df = training.split_by_date(
        states.withColumnRenamed("chase_won", "won"), cutoff
    )
    features = chase_features(
        F.col("runs_needed"), F.col("balls_left"), F.col("wickets_down")
    )
    WinModel.fit(train_df, features).save(model_folder)
    win_probability = WinModel.load(model_folder).chance(features)
    return test_df.select(*BALL_KEY, "won", win_probability.alias("win_chance"))
