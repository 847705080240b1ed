"""Opponent-adjusted ratings for teams and players.

Raw rows are aggregated once to one row per pair of opponents. Ratings stay in a DataFrame because
the number of teams and players grows with the data. The pairs are partitioned once, so each
iteration shuffles only the ratings and their contributions, not the pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.analytics.teams import get_team_fixtures
from scorebox.functions.cricket import TIE
from scorebox.functions.numbers import coalesce_zero
from scorebox.operators.fixed_point import fixed_point
from scorebox.operators.relational import union_all
from scorebox.scoring.balls import build_ball_rows, dismissals_with_balls
from scorebox.sources.scratch import partitioned, materialize, saved_and_measured

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_SEASON_STEP = 200


def fit_team_strength(match: DataFrame, prior_wins: int = 5) -> DataFrame:
    """Fit a Bradley-Terry model, where strength s beats strength t with probability s / (s + t).

    Each team gets ``prior_wins`` pseudo-wins and as many losses against a team of strength 1, which
    fixes the scale and keeps unbeaten teams' strengths finite. Uses Newman's iteration (2023) in
    log space.
    """
    winner = F.col("victor")
    pairs = materialize(
        get_team_fixtures(match)
        .where((winner == F.col("team")) | (winner == F.col("opponent")))
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("played"),
            F.count_if(winner == F.col("team")).alias("won"),
        )
    )
    team_totals = pairs.groupBy("team").agg(
        F.sum("played").alias("played"), F.sum("won").alias("won")
    )

    strength = F.exp("own")
    opponent_strength = F.exp("other")
    won = F.col("won")
    prior = prior_wins / (strength + 1)
    weighted_wins = (
        F.sum(won * opponent_strength / (strength + opponent_strength)) + prior
    )
    weighted_losses = (
        F.sum((F.col("played") - won) / (strength + opponent_strength)) + prior
    )

    def update_log_strengths(
        pairs_by_opponent: DataFrame, log_strengths: DataFrame
    ) -> DataFrame:
        return (
            pairs_by_opponent.join(log_strengths.toDF("opponent", "other"), "opponent")
            .join(log_strengths.toDF("team", "own"), "team")
            .groupBy(F.col("team").alias("node"), "own")
            .agg(F.log(weighted_wins / weighted_losses).alias("value"))
            .drop("own")
        )

    odds = (won + prior_wins) / (F.col("played") - won + prior_wins)
    initial_log_strengths = team_totals.select("team", F.log(odds)).toDF(
        "node", "value"
    )
    with partitioned(pairs, "opponent") as pairs_by_opponent:
        log_strengths = fixed_point(
            initial_log_strengths, partial(update_log_strengths, pairs_by_opponent)
        )
    return team_totals.join(
        log_strengths.select("node", F.exp("value")).toDF("team", "strength"), "team"
    )


def compute_team_elo(match: DataFrame) -> DataFrame:
    """Compute Elo ratings with one rating period per season, carried forward in lexical order.

    All matches in a season use the pre-season ratings, so each season is one parallel update.
    """
    winner = F.col("victor")
    score = (
        F.when(winner == F.col("team"), 1.0)
        .when(winner == F.col("opponent"), 0.0)
        .when(winner == TIE, 0.5)
    )
    pairs = materialize(
        get_team_fixtures(match)
        .where(score.isNotNull())
        .groupBy("season", "team", "opponent")
        .agg(F.count("*").alias("played"), F.sum(score).alias("scored"))
        # Sort so that filtering on one season can skip the files and pages of other seasons.
        .orderBy("season", "team")
    )
    ratings = materialize(
        pairs.select("team", F.lit(ELO_INITIAL_RATING).alias("rating")).distinct()
    )
    season_ratings = [_update_elo_ratings(pairs.where(F.lit(False)), ratings)]
    for (season,) in sorted(pairs.select("season").distinct().collect()):
        season_ratings.append(
            materialize(
                _update_elo_ratings(pairs.where(F.col("season") == season), ratings)
            )
        )
        ratings = season_ratings[-1].select("team", "rating_after")
    return union_all(season_ratings).where(F.isnotnull("played"))


def _update_elo_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each team's rating before and after a season; ``played`` is null for inactive teams."""
    ratings_before = ratings.toDF("team", "rating_before")
    expected_score_sql = (
        f"1 / (1 + pow(10, (opponent_rating - rating_before) / {ELO_SCALE}))"
    )
    results = (
        pairs.join(ratings_before, "team")
        .join(ratings.toDF("opponent", "opponent_rating"), "opponent")
        .groupBy("season", "team")
        .agg(
            F.sum("played").alias("played"),
            F.expr(f"sum(scored - played * {expected_score_sql}) / sum(played)").alias(
                "surprise"
            ),
        )
    )
    rating_after_sql = (
        f"rating_before + {ELO_SEASON_STEP} * coalesce(surprise, 0) AS rating_after"
    )
    return ratings_before.join(results, "team", "left").selectExpr(
        "season", "team", "played", "rating_before", rating_after_sql
    )


def player_pagerank(
    delivery: DataFrame, wickets: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges from each dismissed batter to the credited bowler.

    Teleportation and the scores of dangling nodes (players never dismissed) are both distributed
    uniformly. They only scale the result, so the iteration uses a constant teleport term of 1 and
    normalises at the end. Players without a wicket keep a score of 1, so their contributions are
    precomputed and only edges between bowlers are traversed in each iteration.
    """
    edges = materialize(
        dismissals_with_balls(delivery, wickets)
        .where("credited")
        .groupBy("player_out", "bowler")
        .count()
    )
    endpoints = [
        edges.select("bowler", "count").toDF("node", "wickets"),
        edges.select("player_out", "count").toDF("node", "dismissals"),
    ]
    degree_aggs = [
        coalesce_zero(F.sum(name)).alias(name) for name in ("wickets", "dismissals")
    ]
    players = materialize(union_all(endpoints).groupBy("node").agg(*degree_aggs))
    took_wickets = F.col("wickets") > 0
    edge_weight = (damping * F.col("count") / F.col("dismissals")).alias("share")
    edges_with_degrees = edges.join(
        players.hint("merge"), F.col("player_out") == F.col("node")
    )
    weighted_edges = materialize(
        edges_with_degrees.select("node", "bowler", edge_weight, "wickets")
    )
    teleport_scores = players.where(took_wickets).select(
        "node", F.lit(1.0).alias("value")
    )
    base_scores = materialize(
        _sum_by_node(
            teleport_scores,
            weighted_edges.where(~took_wickets).select("bowler", "share"),
        )
    )

    with partitioned(
        weighted_edges.where(took_wickets).drop("wickets"), "node"
    ) as edges_by_node:

        def propagate(scores: DataFrame) -> DataFrame:
            scored_edges = edges_by_node.join(scores.hint("merge"), "node")
            return _sum_by_node(
                base_scores, scored_edges.selectExpr("bowler", "share * value")
            )

        # Propagation is cheaper than materializing and mixing scores, so run it three times per step.
        bowler_scores = fixed_point(
            base_scores, lambda scores: propagate(propagate(propagate(scores)))
        )
    scores = (
        players.where(F.isnotnull("node"))
        .join(bowler_scores.hint("merge"), "node", "left")
        .fillna(1.0, "value")
    )
    score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return scores.select(
        F.col("node").alias("player_id"), "wickets", "dismissals", score.alias("score")
    )


def _sum_by_node(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two (node, value) DataFrames and sum the values per node."""
    return left.union(right).groupBy("node").agg(F.sum("value").alias("value"))


def fit_adjusted_rates(delivery: DataFrame, shrinkage: int = 200) -> DataFrame:
    """Estimate runs per ball for every batter and bowler, adjusted for opponent quality.

    Fits a ridge regression of bat runs on one effect per batter and one per bowler, where
    ``shrinkage`` acts as that many additional balls at the overall mean. Uses alternating least
    squares, since each role's effects have a closed-form solution given the other's.
    """
    pairs, metrics = saved_and_measured(
        build_ball_rows(delivery, ("batter", "bowler", "runs"))
        .groupBy("batter", "bowler")
        .agg(F.count("*").alias("deliveries"), F.sum("runs").alias("runs")),
        mean=F.coalesce(F.sum("runs") / F.sum("deliveries"), F.lit(0.0)),
    )
    mean = metrics["mean"]
    deliveries = F.sum("deliveries")
    residual_sum = F.sum(
        F.col("runs") - F.col("deliveries") * (mean + F.col("opposed"))
    )
    effect_aggs = [
        deliveries.alias("deliveries"),
        (F.sum("runs") / deliveries).alias("raw_rate"),
        (residual_sum / (deliveries + shrinkage)).alias("value"),
    ]

    def fit_effects(
        role: str, matchups: DataFrame, opponent_effects: DataFrame
    ) -> DataFrame:
        opponent_role = "bowler" if role == "batter" else "batter"
        opponents = opponent_effects.select("node", "value").toDF(
            opponent_role, "opposed"
        )
        return (
            matchups.join(opponents, opponent_role)
            .groupBy(F.col(role).alias("node"))
            .agg(*effect_aggs)
        )

    initial_effects = pairs.select(
        F.col("bowler").alias("node"), F.lit(0.0).alias("value")
    ).distinct()
    with partitioned(pairs, "bowler") as pairs_by_bowler, partitioned(
        pairs, "batter"
    ) as pairs_by_batter:

        def run_als_step(bowler_effects: DataFrame) -> DataFrame:
            batter_effects = fit_effects("batter", pairs_by_bowler, bowler_effects)
            return fit_effects("bowler", pairs_by_batter, batter_effects).select(
                "node", "value"
            )

        batter_effects = materialize(
            fit_effects(
                "batter", pairs_by_bowler, fixed_point(initial_effects, run_als_step)
            )
        )
    effects_by_role = {
        "batter": batter_effects,
        "bowler": fit_effects("bowler", pairs, batter_effects),
    }
    return union_all(
        df.withColumn("role", F.lit(role)) for role, df in effects_by_role.items()
    ).select(
        "role",
        F.col("node").alias("player_id"),
        "deliveries",
        "raw_rate",
        (mean + F.col("value")).alias("adjusted_rate"),
    )
