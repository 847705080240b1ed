"""Time-series reports for players and teams.

Player and team keys can be heavily skewed, so no window here spans all of a key's matches: each
either runs over daily aggregates or uses :class:`OrderedGroups`. Matches without a start date are
excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebox.analytics.players import compute_match_scores
from scorebox.functions import cricket
from scorebox.functions.numbers import coalesce_zero
from scorebox.keys import INNINGS_KEY, MATCH_KEY
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.balls import build_ball_rows
from scorebox.sources.scratch import checkpoint_rows

MATCH_ORDER = ("start_date", *MATCH_KEY)
WORKLOAD_WINDOW_DAYS = (7, 28)


def with_start_date(df: DataFrame, match: DataFrame) -> DataFrame:
    """Add the match's ``start_date``, keeping only the rows whose match has one."""
    dates = (
        match.select(*MATCH_KEY, "start_date")
        .where(F.isnotnull("start_date"))
        .distinct()
    )
    return null_safe_join(df, dates, MATCH_KEY)


def batter_form(delivery: DataFrame, match: DataFrame, lookback: int = 5) -> DataFrame:
    """Compute a batter's career runs and mean of the last ``lookback`` scores before each match."""
    scores = checkpoint_rows(with_start_date(compute_match_scores(delivery), match))
    career_totals = (
        OrderedGroups.of(scores, ["batter"], MATCH_ORDER)
        .with_running_totals(innings_no=F.lit(1), runs_after=F.col("score"))
        .rows.withColumn("runs_before", F.col("runs_after") - F.col("score"))
    )
    # Compute the rolling sum as the difference between two running totals.
    lagged_totals = career_totals.select(
        "batter",
        (F.col("innings_no") + lookback).alias("innings_no"),
        F.col("runs_before").alias("runs_long_ago"),
    )
    recent_runs = F.col("runs_before") - coalesce_zero("runs_long_ago")
    return career_totals.join(lagged_totals, ["batter", "innings_no"], "left").select(
        "batter",
        *MATCH_KEY,
        "start_date",
        "score",
        F.col("innings_no").cast("int"),
        "runs_before",
        F.try_divide(
            recent_runs, F.least(F.col("innings_no") - 1, F.lit(lookback))
        ).alias("form"),
    )


def bowler_workload(delivery: DataFrame, match: DataFrame) -> DataFrame:
    """Compute deliveries, rolling 7- and 28-day totals and rest days per bowler and day bowled."""
    bowler_window = Window.partitionBy("bowler").orderBy(F.unix_date("day"))
    rolling_totals = {
        f"last_{days}_days": F.sum("deliveries").over(
            bowler_window.rangeBetween(1 - days, 0)
        )
        for days in WORKLOAD_WINDOW_DAYS
    }
    return (
        with_start_date(
            build_ball_rows(delivery, ["bowler"]).groupBy(*MATCH_KEY, "bowler").count(),
            match,
        )
        .groupBy("bowler", F.col("start_date").alias("day"))
        .agg(F.sum("count").alias("deliveries"))
        .withColumns(
            {
                **rolling_totals,
                "rest_days": F.datediff("day", F.lag("day").over(bowler_window)) - 1,
            }
        )
    )


def compute_team_stints(roster: DataFrame, match: DataFrame) -> DataFrame:
    """Group a player's consecutive appearances for a team into stints; rejoining starts a new one."""
    appearances = with_start_date(
        roster.select("player_id", *MATCH_KEY, "team").distinct(), match
    )
    team_changed = ~F.col("team").eqNullSafe(F.col("team_before"))
    return (
        OrderedGroups.of(appearances, ["player_id"], (*MATCH_ORDER, "team"))
        .with_previous(team_before=F.col("team"))
        .with_running_totals(moves=team_changed.cast("int"))
        .rows.groupBy("player_id", F.col("moves").cast("int").alias("stint_no"), "team")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.count("*").alias("appearances"),
            F.max(F.when(team_changed, F.col("team_before"))).alias("previous_team"),
        )
    )


def find_win_streaks(match: DataFrame) -> DataFrame:
    """Find each team's longest and current win streaks. Ties for longest go to the earliest."""
    results = (
        match.withColumn("team", F.explode(F.array("batting_first", "chasing")))
        .dropna(subset=["team", "start_date"])
        .select(
            "team",
            *MATCH_ORDER,
            F.col("team").eqNullSafe(cricket.match_winner()).alias("won"),
        )
        .distinct()
    )
    won = F.col("won")
    # Gaps and islands: wins in the same streak share a running count of non-wins.
    streaks = (
        OrderedGroups.of(results, ["team"], MATCH_ORDER)
        .with_running_totals(setbacks=(~won).cast("int"))
        .rows.groupBy("team", "setbacks")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won).alias("wins"),
            F.min(F.when(won, F.col("start_date"))).alias("first_win"),
            F.max(F.when(won, F.col("start_date"))).alias("last_win"),
        )
    )
    longest = F.max(F.struct("wins", -F.col("setbacks"), "first_win", "last_win"))
    return streaks.groupBy("team").agg(
        F.sum("played").alias("played"),
        longest["wins"].alias("longest_streak"),
        longest["first_win"].alias("streak_start"),
        longest["last_win"].alias("streak_end"),
        F.max_by("wins", "setbacks").alias("current_streak"),
    )


def find_record_scores(delivery: DataFrame, match: DataFrame) -> DataFrame:
    """Find individual scores that set a record, overall (``scope`` 'all') or per team ('team').

    A record must exceed all scores from earlier dates and equal the maximum on its own date.
    """
    balls = build_ball_rows(delivery, ("batter", "runs"))
    scores = balls.groupBy(*INNINGS_KEY, "batter").agg(F.sum("runs").alias("score"))
    scoped_scores = (
        checkpoint_rows(with_start_date(scores, match))
        .withColumn("scope", F.explode(F.lit(["all", "team"])))
        .withColumn("within", F.when(F.col("scope") == "team", F.col("team_batting")))
    )
    prior_days_window = (
        Window.partitionBy("within")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records = (
        scoped_scores.groupBy("within", "start_date")
        .agg(F.max("score").alias("score"))
        .withColumn("previous_record", F.max("score").over(prior_days_window))
        .where("previous_record IS NULL OR score > previous_record")
    )
    return null_safe_join(
        scoped_scores, records, ("within", "start_date", "score")
    ).select("scope", *INNINGS_KEY, "batter", "start_date", "score", "previous_record")
