"""Compute the 13-figure scorecard of every player in every match.

Each ball is exploded into one row per player involved, and a single aggregation over those rows
computes every figure. Match documents, stored tables and the live feed all share this logic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.functions.numbers import coalesce_zero
from scorebox.keys import INNINGS_KEY, MATCH_KEY
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.balls import BALL_PLAYERS, build_ball_rows

ROSTER_COLUMNS = ("name", "player_id", *MATCH_KEY, "team")

# The delivery table columns needed to compute the figures.
SCORING_COLUMNS = (*BALL_PLAYERS, "runs")

# A player's role on a ball. Dismissed players have role indexes greater than BOWLER.
STRIKER, NON_STRIKER, BOWLER = range(3)

# The scorecard's figures as aggregates over role rows, in player_match column order.
COUNTED_FIGURES = {
    "runs_scored": f"sum(IF(role = {STRIKER}, runs, 0))",
    "runs_conceded": f"sum(IF(role = {BOWLER}, charged, 0))",
    "wides": f"sum(IF(role = {BOWLER}, wides, 0))",
    "noballs": f"sum(IF(role = {BOWLER}, noballs, 0))",
    "fours_scored": f"count_if(role = {STRIKER} AND runs = 4)",
    "fours_conceded": f"count_if(role = {BOWLER} AND runs = 4)",
    "sixes_scored": f"count_if(role = {STRIKER} AND runs = 6)",
    "sixes_conceded": f"count_if(role = {BOWLER} AND runs = 6)",
    "balls_faced": f"sum(IF(role = {STRIKER}, counted, 0))",
    "balls_delivered": f"sum(IF(role = {BOWLER}, counted, 0))",
    "wickets": f"sum(IF(role = {BOWLER}, credited, 0))",
    "out": f"max(INT(role > {BOWLER}))",
}
FIGURES = (*COUNTED_FIGURES, "position")


def explode_batter_appearances(balls: DataFrame) -> DataFrame:
    """Explode each ball into striker and non-striker rows, to include batters who never face."""
    return _explode_roles(balls, F.array("batter", "non_striker"))


def first_appearance_aggs() -> list[Column]:
    """Return aggregates over role rows for the first ball at either end and the first on strike."""
    return [
        F.expr(f"min(IF(role <= {NON_STRIKER}, sequence, NULL)) AS first_ball"),
        F.expr(f"min(IF(role = {STRIKER}, sequence, NULL)) AS first_on_strike"),
    ]


def batting_position() -> Column:
    """Rank an innings' batters from 1 by :func:`first_appearance_aggs`; null if they did not bat.

    When two batters first appear on the same ball, as openers always do, the striker ranks first.
    """
    appearance_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        F.asc_nulls_last("first_ball"), F.asc_nulls_last("first_on_strike")
    )
    return F.when(F.isnotnull("first_ball"), F.row_number().over(appearance_window))


def aggregate_player_figures(balls: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate counted figures, ``faced_or_bowled`` and first appearances per group and player."""
    scored_balls = balls.withColumn("runs", coalesce_zero("runs")).withColumns(
        {
            "counted": cricket.counted_balls(),
            "charged": cricket.charged_runs(),
            "credited": cricket.credited_wickets(),
        }
    )
    player_ids = F.concat(
        F.array("batter", "non_striker", "bowler"), "dismissals.player_out"
    )
    return (
        _explode_roles(scored_balls, player_ids)
        .groupBy(*group_keys, "player_id")
        .agg(
            *[
                F.expr(f"{agg_expr} AS {figure}")
                for figure, agg_expr in COUNTED_FIGURES.items()
            ],
            F.expr(f"bool_or(role IN ({STRIKER}, {BOWLER})) AS faced_or_bowled"),
            *first_appearance_aggs(),
        )
    )


def compute_match_figures(balls: DataFrame) -> DataFrame:
    """Compute all 13 figures per match and ``player_id``, for every player involved in a ball."""
    agg_functions = {**dict.fromkeys(FIGURES, "sum"), "out": "max", "position": "min"}
    return (
        aggregate_player_figures(balls, INNINGS_KEY)
        # Repartition by match so the innings window and the match totals share one shuffle.
        .repartition(*MATCH_KEY)
        .withColumn("position", batting_position())
        .groupBy(*MATCH_KEY, "player_id")
        .agg(
            *[
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in agg_functions.items()
            ]
        )
    )


def roster_with_figures(roster: DataFrame, balls: DataFrame) -> DataFrame:
    """Left-join the roster to its figures, which are null for players not involved in any ball."""
    return null_safe_join(
        roster, compute_match_figures(balls), (*MATCH_KEY, "player_id"), "left"
    )


def fill_missing_figures(figures: DataFrame) -> DataFrame:
    """Fill null figures with 0. ``position`` stays null for players who did not bat."""
    return figures.fillna(0, list(COUNTED_FIGURES))


def build_scorecards(roster: DataFrame, balls: DataFrame) -> DataFrame:
    """Add the 13 integer figures, computed from ball rows, to the roster."""
    figures = fill_missing_figures(roster_with_figures(roster, balls))
    return figures.withColumns({figure: F.expr(f"INT({figure})") for figure in FIGURES})


def build_scorecards_from_tables(
    roster: DataFrame, delivery: DataFrame, extras: DataFrame, wickets: DataFrame
) -> DataFrame:
    """Build the player_match table from stored tables that may contain duplicate and orphan rows."""
    balls = build_ball_rows(delivery, SCORING_COLUMNS, extras, wickets)
    return build_scorecards(roster.select(*ROSTER_COLUMNS).distinct(), balls)


def _explode_roles(balls: DataFrame, player_ids: Column) -> DataFrame:
    roles = balls.select("*", F.posexplode(player_ids).alias("role", "player_id"))
    return roles.where(F.isnotnull("player_id"))
