"""Player statistics: careers, leaderboards, matchups, dismissals and fielding.

Ball data can be heavily skewed by player, so it is aggregated per match first. Grouping by player
only uses aggregates that support partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.functions.cricket import BALLS_PER_OVER, RUN_OUT
from scorebox.functions.numbers import rate
from scorebox.keys import BALL_KEY, MATCH_KEY
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.balls import (
    build_ball_rows,
    dismissals_with_balls,
    exclusive_running_total,
)
from scorebox.scoring.scorecards import SCORING_COLUMNS, aggregate_player_figures
from scorebox.sources.scratch import checkpoint_rows

# Maps output column names to the dismissal types that are counted separately.
_PROFILED_KINDS = {
    "caught": "caught",
    "bowled": "bowled",
    "lbw": "lbw",
    "stumped": "stumped",
    "run_out": RUN_OUT,
}
_FIELDING_KINDS = {"catches": "caught", "stumpings": "stumped", "run_outs": RUN_OUT}


def with_name(df: DataFrame, people: DataFrame) -> DataFrame:
    """Look up ``name`` in ``people`` and insert it after ``player_id``; null if unmatched."""
    names = people.select(F.col("identifier").alias("player_id"), "name")
    columns = list(df.columns)
    columns.insert(columns.index("player_id") + 1, "name")
    return df.join(names, "player_id", "left").select(*columns)


def compute_match_scores(delivery: DataFrame) -> DataFrame:
    """Compute the per-match ``score`` of every batter who faced a ball."""
    balls = build_ball_rows(delivery, ("batter", "runs"))
    return balls.groupBy(*MATCH_KEY, "batter").agg(F.sum("runs").alias("score"))


def career_batting(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame, people: DataFrame
) -> DataFrame:
    """Compute each player's career batting statistics over all matches in which they batted."""
    score = F.col("runs_scored")
    careers = (
        aggregate_player_figures(
            build_ball_rows(delivery, SCORING_COLUMNS, extras, wickets), MATCH_KEY
        )
        .where(F.isnotnull("first_ball"))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("innings"),
            F.sum("out").alias("outs"),
            F.sum(score).alias("runs"),
            F.max(score).alias("highest"),
            F.count_if(score.between(50, 99)).alias("fifties"),
            F.count_if(score >= 100).alias("hundreds"),
            F.count_if((score == 0) & (F.col("out") == 1)).alias("ducks"),
            F.sum("balls_faced").alias("balls"),
        )
        .withColumn("average", rate("runs", "outs"))
        .withColumn("strike_rate", rate("runs", "balls", per=100))
    )
    return with_name(careers, people)


def career_bowling(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame, people: DataFrame
) -> DataFrame:
    """Compute career bowling statistics and best match figures (most wickets, then fewest runs)."""
    best_figures = F.max(F.struct("wickets", (-F.col("runs_conceded")).alias("thrift")))
    careers = (
        build_ball_rows(delivery, ("bowler", "runs"), extras, wickets)
        .groupBy(*MATCH_KEY, F.col("bowler").alias("player_id"))
        .agg(
            F.sum(cricket.counted_balls()).alias("balls"),
            F.sum(cricket.charged_runs()).alias("runs_conceded"),
            F.sum(cricket.credited_wickets()).alias("wickets"),
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("innings"),
            *[
                F.sum(name).alias(name)
                for name in ("balls", "runs_conceded", "wickets")
            ],
            best_figures["wickets"].alias("best_wickets"),
            (-best_figures["thrift"]).alias("best_runs"),
            F.count_if(F.col("wickets") >= 5).alias("five_fors"),
        )
        .withColumn("economy", rate("runs_conceded", "balls", per=BALLS_PER_OVER))
        .withColumn("average", rate("runs_conceded", "wickets"))
    )
    return with_name(careers, people)


def compute_fielding_stats(
    fielders: DataFrame, wickets: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count catches, stumpings, run-outs and involvements as a substitute per season and fielder."""
    match_player_key = (*MATCH_KEY, "player_id")
    dismissal_flags = wickets.groupBy(*BALL_KEY).agg(
        *[
            F.bool_or(F.col("type") == kind).alias(name)
            for name, kind in _FIELDING_KINDS.items()
        ]
    )
    selected_players = roster.select(
        *match_player_key, F.lit(True).alias("picked")
    ).distinct()
    involvements = fielders.select(*BALL_KEY, F.col("id").alias("player_id")).distinct()
    return (
        null_safe_join(
            null_safe_join(involvements, dismissal_flags, BALL_KEY, "left"),
            selected_players,
            match_player_key,
            "left",
        )
        .groupBy("season", "player_id")
        .agg(
            F.count("*").alias("involvements"),
            *[F.count_if(name).alias(name) for name in _FIELDING_KINDS],
            F.count_if(F.isnull("picked")).alias("as_substitute"),
        )
    )


def season_leaders(
    delivery: DataFrame, wickets: DataFrame, people: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each season's ``top_n`` players by runs, sixes and wickets, including all ties."""
    leaderboards = {
        "runs": ("batter", F.col("runs")),
        "sixes": ("batter", (F.col("runs") == 6).cast("int")),
        "wickets": ("bowler", cricket.credited_wickets()),
    }
    entries = [
        F.struct(
            F.lit(name).alias("board"),
            F.col(role).alias("player_id"),
            metric.alias("gain"),
        )
        for name, (role, metric) in leaderboards.items()
    ]
    # Spark applies the rank limit within each partition before this window's shuffle.
    rank = F.rank().over(Window.partitionBy("season", "board").orderBy(F.desc("total")))
    leaders = (
        build_ball_rows(delivery, ("batter", "bowler", "runs"), wickets=wickets)
        .select("season", F.inline(F.array(*entries)))
        .where("gain <> 0")
        .groupBy("season", "board", "player_id")
        .agg(F.sum("gain").alias("total"))
        .where("total > 0")
        .withColumn("place", rank)
        .where(F.col("place") <= top_n)
    )
    return with_name(leaders, people)


def compute_matchups(
    delivery: DataFrame, extras: DataFrame, wickets: DataFrame
) -> DataFrame:
    """Compute all-time head-to-head statistics for every batter and each bowler they have faced."""
    batter_dismissals = F.filter(
        "dismissals",
        lambda dismissal: (dismissal["player_out"] == F.col("batter"))
        & cricket.is_credited(dismissal["type"]),
    )
    ball_metrics = {
        "balls": cricket.counted_balls(),
        "runs": F.col("runs"),
        "boundaries": cricket.is_boundary().cast("int"),
        "dismissals": F.array_size(batter_dismissals),
    }
    sum_aggs = [F.sum(name).alias(name) for name in ball_metrics]
    return (
        build_ball_rows(delivery, ("batter", "bowler", "runs"), extras, wickets)
        .withColumns(ball_metrics)
        .groupBy(*MATCH_KEY, "batter", "bowler")
        .agg(*sum_aggs)
        .groupBy("batter", "bowler")
        .agg(F.count("*").alias("match_count"), *sum_aggs)
        .withColumn("strike_rate", rate("runs", "balls", per=100))
    )


def dismissal_profile(delivery: DataFrame, wickets: DataFrame) -> DataFrame:
    """Count each batter's dismissals by type; ``nemesis`` is the bowler credited with the most."""
    kind = F.col("type")
    counts = {
        name: F.count_if(kind == value) for name, value in _PROFILED_KINDS.items()
    }
    counts["other"] = F.count_if(~kind.isin(*_PROFILED_KINDS.values()))
    bowler_sort_key = F.struct(-F.col("credited"), "bowler")
    return (
        dismissals_with_balls(delivery, wickets)
        .groupBy("player_out", "bowler")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.count_if("credited").alias("credited"),
        )
        .groupBy("player_out")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.min(F.when(F.col("credited") > 0, bowler_sort_key))["bowler"].alias(
                "nemesis"
            ),
            F.max("credited").alias("nemesis_count"),
        )
    )


def runs_above_par(delivery: DataFrame) -> DataFrame:
    """Compare each batter's runs in a season with par, the average across all batters.

    Par is computed per situation: the season, the over and the wickets down before the ball.
    """
    situation_key = ["season", "over", "wickets_down"]
    batter_totals = checkpoint_rows(
        build_ball_rows(delivery, ("batter", "runs", "wickets"))
        .withColumn("wickets_down", exclusive_running_total("wickets"))
        .groupBy(*situation_key, "batter")
        .agg(F.count("*").alias("deliveries"), F.sum("runs").alias("runs"))
    )
    par_rates = batter_totals.groupBy(*situation_key).agg(
        (F.sum("runs") / F.sum("deliveries")).alias("par")
    )
    return (
        null_safe_join(batter_totals, par_rates, situation_key)
        .groupBy("season", "batter")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("runs").alias("runs"),
            F.sum(F.col("deliveries") * F.col("par")).alias("par_runs"),
        )
        .withColumn("par_ratio", F.try_divide("runs", "par_runs"))
    )
