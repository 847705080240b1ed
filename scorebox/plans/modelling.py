"""Rating, estimation and prediction jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebox.analytics import estimates, ratings
from scorebox.models import (
    ball_outcome,
    batter_styles,
    innings_total,
    win_added,
    win_chance,
)
from scorebox.plans import _inputs
from scorebox.sources.scratch import new_scratch_path
from scorebox.sources.tables import read_table, read_tables

# Predictive models train on matches that started before this date; the rest form the test set.
TRAINING_CUTOFF = date(2020, 1, 1)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on one Bradley-Terry scale, which accounts for opponent strength."""
    return ratings.fit_team_strength(read_table(spark, data_dir, "db_match"))


def team_elo_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating before and after every season it played."""
    return ratings.compute_team_elo(read_table(spark, data_dir, "db_match"))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the dismissal graph, so dismissing a highly ranked player has more weight."""
    return ratings.player_pagerank(
        *read_tables(spark, data_dir, "db_delivery", "db_wickets")
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate runs per ball for each batter and bowler, adjusted for opponent strength."""
    return ratings.fit_adjusted_rates(read_table(spark, data_dir, "db_delivery"))


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected remaining runs for each first-innings state, as the basis for par scores."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_extras", "db_match")
    return estimates.compute_expected_runs(*tables)


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store batter and matchup sketches per season and team, then merge them to estimate distinct counts."""
    sketches_df = estimates.build_matchup_sketches(
        read_table(spark, data_dir, "db_delivery")
    )
    database = _inputs.create_database(spark, {"matchup_sketches": sketches_df})
    return estimates.estimate_distinct_matchups(database.table("matchup_sketches"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of individual scores per season, as a benchmark for a good innings."""
    return estimates.estimate_score_percentiles(
        read_table(spark, data_dir, "db_delivery")
    )


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batters and bowlers who account for at least 0.5% of all stored balls."""
    return estimates.find_frequent_players(read_table(spark, data_dir, "db_delivery"))


def batting_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap interval for each batter's mean score to quantify sampling noise."""
    return estimates.compute_mean_score_intervals(
        read_table(spark, data_dir, "db_delivery")
    )


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's five nearest neighbours by scoring profile, for scouting."""
    profiles_df = batter_styles.build_profiles(
        read_table(spark, data_dir, "db_delivery")
    )
    return batter_styles.find_similar_batters(profiles_df)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into five styles, from conservative to aggressive, and store the cluster means."""
    profiles_df = batter_styles.build_profiles(
        read_table(spark, data_dir, "db_delivery")
    )
    clustered_df = batter_styles.with_styles(profiles_df)
    _inputs.create_database(
        spark, {"batter_styles": batter_styles.style_means(clustered_df)}
    )
    return clustered_df


def chase_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each ball of the post-cutoff matches."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_extras", "db_match")
    return win_chance.score_later_chases(
        *tables, TRAINING_CUTOFF, new_scratch_path(spark, "model")
    )


def innings_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first-innings total of each post-cutoff match from its first ten overs."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_match")
    return innings_total.forecast_later_totals(
        *tables, TRAINING_CUTOFF, new_scratch_path(spark, "model")
    )


def ball_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a wicket, boundary, dot or other score for each post-cutoff ball."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_match")
    return ball_outcome.score_later_balls(
        *tables, TRAINING_CUTOFF, new_scratch_path(spark, "model")
    )


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's players by the win probability they added for their team."""
    tables = read_tables(
        spark, data_dir, "db_delivery", "db_extras", "db_wickets", "db_match"
    )
    deltas_df = win_added.compute_win_probability_deltas(*tables)
    return win_added.aggregate_season_credits(
        deltas_df, read_table(spark, data_dir, "db_fielders")
    )
