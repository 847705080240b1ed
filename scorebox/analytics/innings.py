"""Innings-level reports: totals, overs, chases, wickets, partnerships, spells and milestones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.functions.cricket import (
    BALLS_PER_OVER,
    EXTRA_KINDS,
    TIE,
    WICKETS_PER_INNINGS,
)
from scorebox.functions.numbers import coalesce_zero, rate, sum_if
from scorebox.keys import BALL_KEY, BALL_ORDER, INNINGS_KEY, MATCH_KEY
from scorebox.operators.parallel import estimate_num_partitions
from scorebox.operators.relational import null_safe_join, with_rank
from scorebox.scoring import scorecards
from scorebox.scoring.balls import (
    BALL_COUNTS,
    build_ball_rows,
    extras_with_balls,
    ball_order_window,
    exclusive_running_total,
    running_total,
)
from scorebox.sources.scratch import checkpoint_rows

MILESTONES = (50, 100)
HAT_TRICK = 3
# Maximum gap between a bowler's overs within one spell, given that bowling alternates between ends.
SPELL_GAP = 2
# First overs of the middle and death phases.
MIDDLE_FROM, DEATH_FROM = 6, 15


def _count_legal_balls() -> Column:
    return F.count_if(cricket.is_legal()).alias("legal_balls")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _run_rate() -> Column:
    return rate("total_runs", "legal_balls", per=BALLS_PER_OVER)


def select_innings_keys(
    match: DataFrame, team_col: str, *columns: Column | str
) -> DataFrame:
    """Select each match's ``batting_first`` or ``chasing`` innings key, plus any ``columns``."""
    return match.select(
        *MATCH_KEY, F.col(team_col).alias("team_batting"), *columns
    ).distinct()


def compute_innings_totals(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Compute team totals per innings: runs, extras, wickets, overs and run rate."""
    return (
        build_ball_rows(delivery, BALL_COUNTS, extras)
        .withColumnRenamed("runs", "bat_runs")
        .groupBy(*INNINGS_KEY)
        .agg(
            *_sum_columns("total_runs", "bat_runs", "extras", "wickets"),
            _count_legal_balls(),
        )
        .withColumn("overs", cricket.balls_to_overs(F.col("legal_balls")))
        .withColumn("run_rate", _run_rate())
    )


def summarize_overs(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Summarize scoring per over, with its first bowler, a maiden flag and running totals."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over")
    over_totals = (
        build_ball_rows(delivery, ("bowler", "runs", "total_runs", "wickets"), extras)
        .groupBy(*INNINGS_KEY, "over")
        .agg(
            F.min_by("bowler", "number").alias("bowler"),
            *_sum_columns("total_runs", "wickets"),
            _count_legal_balls(),
            F.sum(cricket.charged_runs()).alias("conceded"),
        )
    )
    return over_totals.withColumns(
        {
            "maiden": (F.col("conceded") == 0)
            & (F.col("legal_balls") >= BALLS_PER_OVER),
            "runs_so_far": F.sum("total_runs").over(innings_window),
            "wickets_so_far": F.sum("wickets").over(innings_window),
        }
    )


def compute_chase_states(
    delivery: DataFrame, extras: DataFrame, match: DataFrame, *match_cols: str
) -> DataFrame:
    """Compute the state of each chase after every ball. Runs needed and balls left can be negative.

    ``match_cols`` lists additional columns of the match table to include in the output.
    """
    ball_quota = cricket.overs_to_balls(F.col("target_overs")).alias("quota")
    matches_with_target = match.dropna(subset=["target_runs", "target_overs"])
    targets = select_innings_keys(
        matches_with_target, "chasing", "target_runs", ball_quota, *match_cols
    )
    balls = build_ball_rows(delivery, ("total_runs", "wickets"), extras)
    states = null_safe_join(balls, targets, INNINGS_KEY).select(
        *BALL_KEY,
        *match_cols,
        (F.col("target_runs") - running_total("total_runs")).alias("runs_needed"),
        (F.col("quota") - running_total(cricket.is_legal().cast("int"))).alias(
            "balls_left"
        ),
        running_total("wickets").alias("wickets_down"),
    )
    required_rate = rate("runs_needed", "balls_left", per=BALLS_PER_OVER)
    return states.withColumn(
        "required_rate", F.when(F.col("runs_needed") > 0, required_rate)
    )


def compute_result_margins(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame, match: DataFrame
) -> DataFrame:
    """Derive each chase's result and margin from ball data and compare with the recorded winner.

    A successful chase wins ``by_wickets`` with ``balls_left``; a failed one loses ``by_runs``.
    Retired hurt and retired not out do not count as lost wickets.
    """
    ball_quota = cricket.overs_to_balls(F.col("target_overs")).alias("quota")
    matches_with_target = match.where(F.isnotnull("target_runs"))
    targets = select_innings_keys(
        matches_with_target,
        "chasing",
        "batting_first",
        "winner",
        "target_runs",
        ball_quota,
    )
    run_deficit = F.col("target_runs") - F.col("total_runs") - 1
    is_chased = run_deficit < 0
    is_defended = run_deficit > 0
    derived_winner = (
        F.when(is_chased, F.col("team_batting"))
        .when(is_defended, F.col("batting_first"))
        .otherwise(TIE)
    )
    scores = (
        build_ball_rows(delivery, ["total_runs"], extras, wickets)
        .groupBy(*INNINGS_KEY)
        .agg(
            *_sum_columns("total_runs"),
            F.sum(cricket.lost_wickets()).alias("wickets"),
            _count_legal_balls(),
        )
    )
    return null_safe_join(scores, targets, INNINGS_KEY).select(
        *MATCH_KEY,
        "winner",
        derived_winner.alias("winner_by_balls"),
        F.when(is_defended, run_deficit).alias("by_runs"),
        F.when(is_chased, WICKETS_PER_INNINGS - F.col("wickets")).alias("by_wickets"),
        F.when(is_chased, F.col("quota") - F.col("legal_balls")).alias("balls_left"),
        derived_winner.eqNullSafe(F.col("winner")).alias("agrees"),
    )


def batting_order(delivery: DataFrame) -> DataFrame:
    """Compute the batting order per innings, with the ball and score at each batter's entry."""
    entry_cols = {
        "entry_over": F.col("over"),
        "entry_number": F.col("number"),
        "entry_score": exclusive_running_total("total_runs"),
        "entry_wickets": exclusive_running_total("wickets"),
    }
    balls = build_ball_rows(
        delivery, ("batter", "non_striker", "total_runs", "wickets")
    )
    return (
        scorecards.explode_batter_appearances(balls.withColumns(entry_cols))
        .groupBy(*INNINGS_KEY, "player_id")
        .agg(
            *scorecards.first_appearance_aggs(),
            *[F.min_by(name, "sequence").alias(name) for name in entry_cols],
        )
        .select(
            *INNINGS_KEY,
            "player_id",
            scorecards.batting_position().alias("position"),
            *entry_cols,
        )
    )


def fall_of_wickets(delivery: DataFrame, wickets: DataFrame) -> DataFrame:
    """Compute the score at which each wicket fell and the runs added since the previous wicket."""
    wicket_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        *BALL_ORDER, "player_out", "type"
    )
    return (
        build_ball_rows(delivery, ["total_runs"], wickets=wickets)
        .repartition(estimate_num_partitions(delivery), *INNINGS_KEY)
        .withColumn("score", running_total("total_runs"))
        .select("*", F.inline("dismissals"))
        .select(
            *INNINGS_KEY,
            F.row_number().over(wicket_window).alias("wicket_no"),
            *BALL_ORDER,
            "player_out",
            "type",
            "score",
            (F.col("score") - coalesce_zero(F.lag("score").over(wicket_window))).alias(
                "runs_added"
            ),
        )
    )


def compute_partnerships(delivery: DataFrame) -> DataFrame:
    """Compute runs, deliveries and each batter's contribution for every continuous partnership."""
    pair = F.struct("player_a", "player_b")
    is_new_pair = ~pair.eqNullSafe(F.lag(pair).over(ball_order_window()))
    batter, runs = F.col("batter"), F.col("runs")
    return (
        build_ball_rows(
            delivery, ("batter", "non_striker", "runs", "total_runs", "wickets")
        )
        .withColumn("player_a", F.least("batter", "non_striker"))
        .withColumn("player_b", F.greatest("batter", "non_striker"))
        .withColumn("begins", is_new_pair.cast("int"))
        .withColumn("stand_no", running_total("begins").cast("int"))
        .groupBy(*INNINGS_KEY, "stand_no", "player_a", "player_b")
        .agg(
            F.count("*").alias("deliveries"),
            *_sum_columns("total_runs"),
            sum_if(batter == F.col("player_a"), runs).alias("runs_a"),
            sum_if(batter == F.col("player_b"), runs).alias("runs_b"),
            (F.max_by("wickets", "sequence") > 0).alias("broken"),
        )
    )


def compute_bowling_spells(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame
) -> DataFrame:
    """Split each bowler's overs in an innings into spells and compute the figures per spell."""
    bowler_window = Window.partitionBy(*INNINGS_KEY, "bowler").orderBy("over")
    is_new_spell = (
        F.col("over").cast("long") - F.lag("over").over(bowler_window) > SPELL_GAP
    )
    return (
        build_ball_rows(delivery, ("bowler", "runs"), extras, wickets)
        .groupBy(*INNINGS_KEY, "bowler", "over")
        .agg(
            F.sum(cricket.counted_balls()).alias("balls"),
            F.sum(cricket.charged_runs()).alias("runs_conceded"),
            F.count_if(cricket.charged_runs() == 0).alias("dots"),
            F.sum(cricket.credited_wickets()).alias("wickets"),
        )
        .withColumn("rested", is_new_spell)
        .withColumn(
            "spell_no", (F.count_if("rested").over(bowler_window) + 1).cast("int")
        )
        .groupBy(*INNINGS_KEY, "bowler", "spell_no")
        .agg(
            F.min("over").alias("first_over"),
            F.max("over").alias("last_over"),
            *_sum_columns("balls", "runs_conceded", "dots", "wickets"),
        )
    )


def wicket_streaks(delivery: DataFrame, wickets: DataFrame) -> DataFrame:
    """Find streaks of two or more wickets on a bowler's consecutive deliveries, even across overs."""
    took_wicket = cricket.credited_wickets() > 0
    return (
        build_ball_rows(delivery, ["bowler"], wickets=wickets)
        .withColumn("misses", running_total((~took_wicket).cast("int"), "bowler"))
        .where(took_wicket)
        .groupBy(*INNINGS_KEY, "bowler", "misses")
        .agg(
            F.min("over").alias("first_over"),
            F.min_by("number", "sequence").alias("first_number"),
            F.count("*").cast("int").alias("length"),
        )
        .drop("misses")
        .where("length >= 2")
        .withColumn("hat_trick", F.col("length") >= HAT_TRICK)
    )


def find_milestones(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Find the ball on which each fifty and hundred was reached, ranked by balls faced per season."""
    milestones = (
        build_ball_rows(delivery, ("batter", "runs"), extras)
        .withColumn("score", running_total("runs", "batter"))
        .withColumn("balls_faced", running_total(cricket.counted_balls(), "batter"))
        .withColumn("milestone", F.explode(F.lit(list(MILESTONES))))
        .where("score >= milestone")
        .groupBy(*INNINGS_KEY, "batter", "milestone")
        .agg(
            *[
                F.min_by(name, "sequence").alias(name)
                for name in (*BALL_ORDER, "balls_faced")
            ]
        )
    )
    return with_rank(
        checkpoint_rows(milestones),
        "season_rank",
        ("season", "milestone"),
        F.col("balls_faced"),
    )


def bowler_extras(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Sum all five types of extras and count wides and no-balls per match and bowler."""
    return (
        extras_with_balls(delivery, extras)
        .groupBy(*MATCH_KEY, "bowler")
        .agg(
            *_sum_columns(*EXTRA_KINDS),
            F.count_if("is_wide").alias("wide_balls"),
            F.count_if("is_noball").alias("no_balls"),
        )
    )


def phase_cube(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Build a scoring cube by season, batting team and phase; a null dimension marks a subtotal.

    Balls are pre-aggregated by dimensions and batter before expanding to the eight grouping sets.
    """
    over = F.col("over")
    phase = (
        F.when(over < MIDDLE_FROM, "powerplay")
        .when(over < DEATH_FROM, "middle")
        .otherwise("death")
    )
    dimensions = ("season", "team_batting", "phase")
    return (
        build_ball_rows(delivery, ("batter", "runs", "total_runs", "wickets"), extras)
        .withColumn("phase", phase)
        .groupBy(*dimensions, "batter")
        .agg(
            _count_legal_balls(),
            *_sum_columns("total_runs", "wickets"),
            F.count_if(cricket.is_boundary()).alias("boundaries"),
        )
        .cube(*dimensions)
        .agg(
            *_sum_columns("legal_balls", "total_runs", "wickets", "boundaries"),
            F.count_distinct("batter").alias("batters"),
        )
        .withColumn("run_rate", _run_rate())
    )
