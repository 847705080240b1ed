"""Individual ingestion and scoring steps, for tracing an unexpected value to its root cause.

Each job runs the same code as the full build and returns an intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.ingest import flatten
from scorebox.ingest.documents import REGULATION_INNINGS, parse_documents
from scorebox.keys import BALL_KEY, BALL_ORDER, INNINGS_KEY, MATCH_KEY
from scorebox.plans import _inputs
from scorebox.scoring import balls, scorecards
from scorebox.scoring.scorecards import (
    FIGURES,
    ROSTER_COLUMNS,
    SCORING_COLUMNS,
    STRIKER,
)
from scorebox.sources.tables import read_table, read_tables


def _load_summaries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return flatten.summaries(_inputs.read_matches(spark, data_dir)).select(
        "file_id", *MATCH_KEY, *columns
    )


def _balls(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    delivery_df = read_table(spark, data_dir, "db_delivery")
    return balls.build_ball_rows(
        delivery_df, SCORING_COLUMNS, *read_tables(spark, data_dir, *details)
    )


def _load_roster_and_balls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    roster_df = read_table(spark, data_dir, "db_roster").distinct()
    return roster_df, _balls(spark, data_dir, "db_extras", "db_wickets")


def _compute_figures(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    return scorecards.build_scorecards(*_load_roster_and_balls(spark, data_dir)).select(
        *ROSTER_COLUMNS, *figures
    )


def _compute_batting_figure(
    spark: SparkSession, data_dir: str, figure: str
) -> DataFrame:
    """Compute a figure that depends only on runs off the bat, without reading extras or wickets."""
    roster_df = read_table(spark, data_dir, "db_roster").distinct()
    empty_dismissals = F.array().cast("array<struct<player_out: string, type: string>>")
    placeholder_columns = {
        "wides": F.lit(0),
        "noballs": F.lit(0),
        "dismissals": empty_dismissals,
    }
    balls_df = _balls(spark, data_dir).withColumns(placeholder_columns)
    return scorecards.build_scorecards(roster_df, balls_df).select(
        *ROSTER_COLUMNS, figure
    )


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable file's match key: its season and number, or stage if it has no number."""
    documents_df = parse_documents(read_table(spark, data_dir, "match_files"))
    return documents_df.where("readable").select("file_id", "file_name", *MATCH_KEY)


def match_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match id assigned to each current file's balls."""
    return _load_summaries(spark, data_dir).withColumn("match_id", cricket.match_id())


def start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date listed in each current file, which is not necessarily the earliest."""
    return _load_summaries(spark, data_dir, "start_date")


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current file's winning team or other result, and its super over winner."""
    return _load_summaries(spark, data_dir, "winner", "eliminator")


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team batting first, the chasing team and the target for each current file."""
    return _load_summaries(
        spark, data_dir, "batting_first", "chasing", "target_overs", "target_runs"
    )


def regulation_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded innings with its over count and the number of super overs dropped from its file."""
    return flatten.extract_regulation_innings(
        _inputs.read_matches(spark, data_dir)
    ).select(
        *INNINGS_KEY,
        F.col("innings_place").alias("innings"),
        F.array_size("overs").alias("over_count"),
        F.greatest(F.array_size("innings") - REGULATION_INNINGS, F.lit(0)).alias(
            "innings_dropped"
        ),
    )


def resolve_player_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map everyone in each current file's registry to a team (null for officials and substitutes)."""
    return flatten.extract_registered_people(
        _inputs.read_matches(spark, data_dir)
    ).select(*ROSTER_COLUMNS)


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the player names in each match's balls to ids and count their mentions per role."""
    mentions_df = flatten.extract_player_mentions(_inputs.read_matches(spark, data_dir))
    return mentions_df.groupBy(*MATCH_KEY, "role", "name", "player_id").agg(
        F.count("*").alias("mentions")
    )


def wickets_on_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and bowler-credited dismissals on each loaded ball."""
    credited_wickets = cricket.credited_wickets().alias("credited_wickets")
    return flatten.balls(_inputs.read_matches(spark, data_dir)).select(
        *BALL_KEY, "wickets", credited_wickets
    )


def filter_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored balls that count as a four or a six."""
    boundaries_df = read_table(spark, data_dir, "db_delivery").where(
        cricket.is_boundary()
    )
    return boundaries_df.select(*BALL_KEY, "batter", "bowler", "runs").distinct()


def filter_illegal_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored wides and no-balls, which are excluded from balls faced and delivered."""
    extras_df = balls.extras_with_balls(
        *read_tables(spark, data_dir, "db_delivery", "db_extras")
    )
    return extras_df.where(~cricket.is_legal()).select(
        *BALL_KEY, "batter", "bowler", "wides", "noballs"
    )


def filter_bowler_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dismissals that are credited to the bowler."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_wickets")
    return (
        balls.dismissals_with_balls(*tables)
        .where("credited")
        .drop("batter", "credited")
    )


def null_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored ball's contribution to runs conceded and ball count, treating missing extras as 0."""
    return _balls(spark, data_dir, "db_extras").select(
        *BALL_KEY,
        cricket.charged_runs().alias("charged_runs"),
        cricket.counted_balls().alias("counted_balls"),
    )


def join_figure_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bowler's raw and adjusted totals per match, with wide and no-ball counts."""
    return (
        _balls(spark, data_dir, "db_extras")
        .groupBy(*MATCH_KEY, "bowler")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(cricket.is_wide()).alias("wide_balls"),
            F.count_if(cricket.is_noball()).alias("no_balls"),
            F.sum(cricket.counted_balls()).alias("balls_delivered"),
            F.sum("runs").alias("bat_runs"),
            F.sum(cricket.charged_runs()).alias("runs_conceded"),
        )
    )


def batter_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored ball into one row for the striker and one for the non-striker."""
    appearances_df = scorecards.explode_batter_appearances(_balls(spark, data_dir))
    return appearances_df.select(
        *BALL_KEY, "player_id", (F.col("role") == STRIKER).alias("on_strike")
    )


def appearance_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number batter appearances within each innings, ordered by ball with the striker first."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        *BALL_ORDER, F.desc("on_strike")
    )
    appearances_df = batter_appearances(spark, data_dir)
    return appearances_df.withColumn("appearance", F.row_number().over(innings_window))


def first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ball on which each batter first appears in an innings and whether they were on strike."""
    earliest = F.min(F.struct(*BALL_ORDER, ~F.col("on_strike"), "on_strike"))
    return (
        batter_appearances(spark, data_dir)
        .groupBy(*INNINGS_KEY, "player_id")
        .agg(*[earliest[name].alias(name) for name in (*BALL_ORDER, "on_strike")])
    )


def runs_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each rostered player's runs off the bat."""
    return _compute_batting_figure(spark, data_dir, "runs_scored")


def runs_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the runs each rostered player conceded as bowler, with a breakdown of wides and no-balls."""
    return _compute_figures(spark, data_dir, "runs_conceded", "wides", "noballs")


def fours_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balls off which each rostered player scored exactly four runs."""
    return _compute_batting_figure(spark, data_dir, "fours_scored")


def sixes_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balls off which each rostered player scored exactly six runs."""
    return _compute_batting_figure(spark, data_dir, "sixes_scored")


def fours_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fours each rostered player conceded as bowler."""
    return _compute_batting_figure(spark, data_dir, "fours_conceded")


def sixes_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sixes each rostered player conceded as bowler."""
    return _compute_batting_figure(spark, data_dir, "sixes_conceded")


def balls_faced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries each rostered player faced, excluding wides and no-balls."""
    return _compute_figures(spark, data_dir, "balls_faced")


def balls_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries each rostered player bowled, excluding wides and no-balls."""
    return _compute_figures(spark, data_dir, "balls_delivered")


def wickets_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dismissals off each rostered player's bowling, excluding run-outs."""
    return _compute_figures(spark, data_dir, "wickets")


def batter_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rostered player was dismissed in any way, including retirements."""
    return _compute_figures(spark, data_dir, "out")


def batting_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's batting position, or null if they did not bat."""
    return _compute_figures(spark, data_dir, "position")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 13 figures with their output names for every player involved in a ball, rostered or not."""
    figures_df = scorecards.compute_match_figures(
        _balls(spark, data_dir, "db_extras", "db_wickets")
    )
    return figures_df.select("player_id", *MATCH_KEY, *FIGURES)


def join_roster_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the roster to the 13 figures, leaving nulls for players not involved in any ball."""
    return scorecards.roster_with_figures(*_load_roster_and_balls(spark, data_dir))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the roster's figures with 0, except for batting position."""
    return scorecards.fill_missing_figures(join_roster_figures(spark, data_dir))


def cast_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final scorecards with figures cast to 32-bit integers, without storing them."""
    return _compute_figures(spark, data_dir, *FIGURES)
