"""Reports on players and teams across matches."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.analytics import networks, players, teams, timelines
from scorebox.sources.tables import read_table, read_tables

_BALL_TABLES = ("db_delivery", "db_extras", "db_wickets")


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career batting statistics, including average and strike rate."""
    return players.career_batting(
        *read_tables(spark, data_dir, *_BALL_TABLES, "people")
    )


def career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bowler's career statistics, including best figures, economy and average."""
    return players.career_bowling(
        *read_tables(spark, data_dir, *_BALL_TABLES, "people")
    )


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per season and fielder, including substitutes."""
    return players.compute_fielding_stats(
        *read_tables(spark, data_dir, "db_fielders", "db_wickets", "db_roster")
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top ten players for runs, sixes and wickets."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_wickets", "people")
    return players.season_leaders(*tables)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's all-time record against every bowler they have faced."""
    return players.compute_matchups(*read_tables(spark, data_dir, *_BALL_TABLES))


def dismissal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batter's dismissals by type and find the bowler who dismisses them most."""
    return players.dismissal_profile(
        *read_tables(spark, data_dir, "db_delivery", "db_wickets")
    )


def runs_above_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's runs per season with the average for all batters in the same situations."""
    return players.runs_above_par(read_table(spark, data_dir, "db_delivery"))


def batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's point-in-time career runs and recent form before every match."""
    return timelines.batter_form(
        *read_tables(spark, data_dir, "db_delivery", "db_match")
    )


def bowler_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bowler's rest days and rolling one-week and four-week delivery counts."""
    return timelines.bowler_workload(
        *read_tables(spark, data_dir, "db_delivery", "db_match")
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split careers into continuous stints with one team to show transfers and guest appearances."""
    return timelines.compute_team_stints(
        *read_tables(spark, data_dir, "db_roster", "db_match")
    )


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current win streaks."""
    return timelines.find_win_streaks(read_table(spark, data_dir, "db_match"))


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the highest individual score over time, overall and per team."""
    return timelines.find_record_scores(
        *read_tables(spark, data_dir, "db_delivery", "db_match")
    )


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build season standings with points and net run rate."""
    tables = read_tables(
        spark, data_dir, "db_match", "db_roster", "db_delivery", "db_extras"
    )
    return teams.points_table(*tables)


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time results for each pair of teams that have played each other."""
    return teams.compute_head_to_head(read_table(spark, data_dir, "db_match"))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical first-innings totals and the chase success rate for each city."""
    return teams.city_profile(*read_tables(spark, data_dir, "db_match", "db_delivery"))


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the players each team retained, gained and lost between its consecutive seasons."""
    return teams.squad_turnover(read_table(spark, data_dir, "db_roster"))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches each pair of teammates played and won together."""
    return networks.teammate_pairs(
        *read_tables(spark, data_dir, "db_roster", "db_match")
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking players who shared a roster."""
    return networks.teammate_components(read_table(spark, data_dir, "db_roster"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the player with the most matches."""
    return networks.teammate_distance(read_table(spark, data_dir, "db_roster"))


def league_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's league, which no table records, and identify touring teams."""
    return networks.detect_leagues(read_table(spark, data_dir, "db_match"))
