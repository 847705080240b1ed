"""Forecast a first innings' total from its first ten overs."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.analytics.innings import select_innings_keys
from scorebox.functions.numbers import sum_if
from scorebox.keys import INNINGS_KEY
from scorebox.models import training
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.balls import build_ball_rows

KNOWN_OVERS = 10


def get_halfway_scores(delivery: DataFrame, match: DataFrame) -> DataFrame:
    """Return ten-over and final scores for first innings that passed ten overs and were chased."""
    in_known_overs = F.col("over") < KNOWN_OVERS
    scores = (
        build_ball_rows(delivery, ("total_runs", "wickets"))
        .groupBy(*INNINGS_KEY)
        .agg(
            sum_if(in_known_overs, F.col("total_runs")).alias("runs_at_ten"),
            sum_if(in_known_overs, F.col("wickets")).alias("wickets_at_ten"),
            F.sum("total_runs").alias("final_total"),
            (F.bool_or(in_known_overs) & F.bool_or(~in_known_overs)).alias("went_on"),
        )
    )
    first_innings = select_innings_keys(
        match.where(F.isnotnull("chasing")), "batting_first", "start_date"
    )
    return null_safe_join(scores.where("went_on"), first_innings, INNINGS_KEY).drop(
        "went_on", "team_batting"
    )


def _features() -> list[Column]:
    wickets = F.col("wickets_at_ten")
    return [F.col("runs_at_ten"), wickets, wickets * wickets]


def fit(scores: DataFrame) -> LinearRegressionModel:
    """Regress remaining runs on runs scored and wickets lost, in a single pass."""
    remaining_runs = F.col("final_total") - F.col("runs_at_ten")
    examples = training.build_weighted_examples(scores, _features(), remaining_runs)
    return LinearRegression(weightCol="weight", regParam=0.5, solver="normal").fit(
        examples
    )


def forecast(model: LinearRegressionModel, scores: DataFrame) -> DataFrame:
    """Add the ``forecast`` total, floored at the runs already scored."""
    total = F.col("runs_at_ten") + F.greatest("prediction", F.lit(0.0))
    predictions = model.transform(training.with_features(scores, _features()))
    return predictions.select(*scores.columns, total.alias("forecast"))


def forecast_later_totals(
    delivery: DataFrame, match: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on matches before the cutoff, save the model, and forecast the remaining matches."""
    train_df, test_df = training.split_by_date(
        get_halfway_scores(delivery, match), cutoff
    )
    fit(train_df).save(model_folder)
    return forecast(
        LinearRegressionModel.load(model_folder), test_df.drop("start_date")
    )
