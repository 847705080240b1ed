"""Match-level and innings-level reports."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.analytics import innings
from scorebox.scoring import balls
from scorebox.sources.tables import read_table, read_tables


def join_delivery_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each extras row to its ball's batter and bowler, flagging wides and no-balls."""
    return balls.extras_with_balls(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )


def join_delivery_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dismissal to its batter, bowler and fielders, flagging those credited to the bowler."""
    delivery_df, wickets_df = read_tables(spark, data_dir, "db_delivery", "db_wickets")
    fielders_df = read_table(spark, data_dir, "db_fielders")
    return balls.with_fielders(
        balls.dismissals_with_balls(delivery_df, wickets_df), fielders_df
    )


def bowler_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all five types of extras per match and bowler, including those scorecards omit."""
    return innings.bowler_extras(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )


def batting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each innings' batting order and the score at which each batter came in."""
    return innings.batting_order(read_table(spark, data_dir, "db_delivery"))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team score, overs and run rate for each innings."""
    return innings.compute_innings_totals(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )


def over_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring per over for run charts, including maidens and running totals."""
    return innings.summarize_overs(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs needed, balls remaining, wickets lost and required rate after each ball of a chase."""
    return innings.compute_chase_states(
        *read_tables(spark, data_dir, "db_delivery", "db_extras", "db_match")
    )


def match_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's victory margin from ball-by-ball data and check the recorded winner."""
    tables = read_tables(
        spark, data_dir, "db_delivery", "db_extras", "db_wickets", "db_match"
    )
    return innings.compute_result_margins(*tables)


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score at which each wicket fell."""
    return innings.fall_of_wickets(
        *read_tables(spark, data_dir, "db_delivery", "db_wickets")
    )


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partnership's runs, length and per-batter contributions."""
    return innings.compute_partnerships(read_table(spark, data_dir, "db_delivery"))


def bowling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bowler's overs into spells and compute the figures for each spell."""
    return innings.compute_bowling_spells(
        *read_tables(spark, data_dir, "db_delivery", "db_extras", "db_wickets")
    )


def wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wickets taken on a bowler's consecutive deliveries (hat-tricks and near misses)."""
    return innings.wicket_streaks(
        *read_tables(spark, data_dir, "db_delivery", "db_wickets")
    )


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fifties and hundreds within each season by the balls taken to reach them."""
    return innings.find_milestones(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )


def phase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring cube over season, batting team and innings phase, with all subtotals."""
    return innings.phase_cube(*read_tables(spark, data_dir, "db_delivery", "db_extras"))
