"""Team records: standings, head-to-head results, venues and squads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebox.analytics import innings
from scorebox.functions import cricket
from scorebox.functions.cricket import BALLS_PER_OVER
from scorebox.functions.numbers import coalesce_zero, rate, sum_if
from scorebox.keys import INNINGS_KEY, MATCH_KEY
from scorebox.operators.relational import null_safe_join, union_all, with_rank
from scorebox.scoring.balls import build_ball_rows
from scorebox.sources.scratch import checkpoint_rows

POINTS_FOR_WIN = 2
POINTS_FOR_UNDECIDED = 1


def get_fixtures(match: DataFrame) -> DataFrame:
    """Return distinct matches between two different, non-null teams, with the winner as ``victor``."""
    return (
        match.where("batting_first <> chasing")
        .select(
            *MATCH_KEY,
            "start_date",
            "batting_first",
            "chasing",
            cricket.match_winner().alias("victor"),
        )
        .distinct()
    )


def get_team_fixtures(match: DataFrame) -> DataFrame:
    """Explode :func:`get_fixtures` into two rows per match, one per ``team`` with its ``opponent``."""
    team_pairs = [
        F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"))
        for team, opponent in (
            ("batting_first", "chasing"),
            ("chasing", "batting_first"),
        )
    ]
    return get_fixtures(match).select(
        "season", F.inline(F.array(*team_pairs)), "victor"
    )


def compute_head_to_head(match: DataFrame) -> DataFrame:
    """Aggregate all-time results for each pair of opponents; ``team_a`` sorts first by name."""
    a_wins = F.count_if(F.col("victor") == F.col("team_a"))
    b_wins = F.count_if(F.col("victor") == F.col("team_b"))
    return (
        get_fixtures(match)
        .withColumn("team_a", F.least("batting_first", "chasing"))
        .withColumn("team_b", F.greatest("batting_first", "chasing"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("played"),
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            (F.count("*") - a_wins - b_wins).alias("undecided"),
            F.max("start_date").alias("last_played"),
        )
    )


def points_table(
    match: DataFrame, roster: DataFrame, delivery: DataFrame, extras: DataFrame
) -> DataFrame:
    """Build season standings with net run rate, ranked by points and then wins.

    The roster determines which teams played in each match.
    """
    scoring_columns = ("runs_for", "balls_for", "runs_against", "balls_against")
    won, decided = F.col("won"), F.col("decided")
    standings = (
        _compute_team_results(
            match, roster, innings.compute_innings_totals(delivery, extras)
        )
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won).alias("won"),
            F.count_if(decided & ~won).alias("lost"),
            F.count_if(~decided).alias("undecided"),
            *[F.sum(name).alias(name) for name in scoring_columns],
        )
        .withColumn(
            "points", POINTS_FOR_WIN * won + POINTS_FOR_UNDECIDED * F.col("undecided")
        )
        .withColumn("rate_for", rate("runs_for", "balls_for", per=BALLS_PER_OVER))
        .withColumn(
            "rate_against", rate("runs_against", "balls_against", per=BALLS_PER_OVER)
        )
        .withColumn("net_run_rate", F.col("rate_for") - F.col("rate_against"))
        .drop(*scoring_columns)
    )
    return with_rank(
        checkpoint_rows(standings), "place", ["season"], F.array(-F.col("points"), -won)
    )


def _compute_team_results(
    match: DataFrame, roster: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute the result and the runs and balls for and against, per match and rostered team."""
    roster_teams = roster.select(*MATCH_KEY, "team", F.lit(True).alias("is_side"))
    batting_totals = totals.select(
        *MATCH_KEY, F.col("team_batting").alias("team"), "total_runs", "legal_balls"
    )
    team_totals = (
        union_all([roster_teams, batting_totals])
        .groupBy(*MATCH_KEY, "team")
        .agg(
            (F.count("is_side") > 0).alias("is_side"),
            coalesce_zero(F.sum("total_runs")).alias("runs_for"),
            coalesce_zero(F.sum("legal_balls")).alias("balls_for"),
        )
    )
    winners = match.select(
        *MATCH_KEY, cricket.match_winner().alias("victor")
    ).distinct()
    match_window = Window.partitionBy(*MATCH_KEY)
    return (
        null_safe_join(team_totals, winners, MATCH_KEY)
        .withColumn("won", F.col("is_side") & F.col("team").eqNullSafe(F.col("victor")))
        .withColumn("decided", F.bool_or("won").over(match_window))
        .withColumn(
            "runs_against", F.sum("runs_for").over(match_window) - F.col("runs_for")
        )
        .withColumn(
            "balls_against", F.sum("balls_for").over(match_window) - F.col("balls_for")
        )
        .where("is_side")
    )


def city_profile(match: DataFrame, delivery: DataFrame) -> DataFrame:
    """Aggregate first-innings totals and successful chases by trimmed, lowercased city name.

    The percentiles are exact; Spark computes them from a count of each distinct total.
    """
    first_innings = innings.select_innings_keys(
        match,
        "batting_first",
        F.nullif(F.lower(F.trim("city")), F.lit("")).alias("city"),
        (cricket.match_winner() == F.col("chasing")).alias("chase_won"),
    )
    balls = build_ball_rows(delivery, ["total_runs"])
    totals = balls.groupBy(*INNINGS_KEY).agg(F.sum("total_runs").alias("total"))
    percentiles = F.percentile("total", [0.5, 0.9])
    return (
        null_safe_join(totals, first_innings, INNINGS_KEY)
        .groupBy("city")
        .agg(
            F.count("*").alias("match_count"),
            F.avg("total").alias("mean_total"),
            percentiles[0].alias("median_total"),
            percentiles[1].alias("p90_total"),
            F.count_if("chase_won").alias("chases_won"),
        )
    )


def squad_turnover(roster: DataFrame) -> DataFrame:
    """Count each team's debutants and players retained, added and lost since its previous season."""
    members = roster.select("team", "season", "player_id").distinct()
    debuts = members.groupBy("player_id").agg(F.min("season").alias("debut"))
    team_player_window = Window.partitionBy("team", "player_id").orderBy("season")
    # Group each squad into cohorts by the season in which its players were last with the team.
    cohorts = (
        members.withColumn("last_here", F.lag("season").over(team_player_window))
        .join(debuts, "player_id")
        .groupBy("team", "season", "last_here")
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.col("debut") == F.col("season")).alias("debutants"),
        )
    )
    team_window = Window.partitionBy("team").orderBy("season")
    squad_size = F.col("squad_size")
    retained_count = F.col("kept")
    return (
        cohorts.withColumn(
            "seasons", F.sort_array(F.collect_set("season").over(team_window))
        )
        .withColumn("previous_season", F.try_element_at("seasons", F.lit(-2)))
        .groupBy("team", "season", "previous_season")
        .agg(
            F.sum("players").alias("squad_size"),
            sum_if(
                F.col("last_here") == F.col("previous_season"), F.col("players")
            ).alias("kept"),
            F.sum("debutants").alias("debutants"),
        )
        .select(
            "team",
            "season",
            "previous_season",
            squad_size,
            retained_count,
            (squad_size - retained_count).alias("joined"),
            (coalesce_zero(F.lag(squad_size).over(team_window)) - retained_count).alias(
                "departed"
            ),
            "debutants",
        )
    )
