"""Statistical summaries: sketches, quantiles, confidence intervals and expected runs."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.analytics.innings import select_innings_keys
from scorebox.analytics.players import compute_match_scores
from scorebox.functions import cricket
from scorebox.keys import INNINGS_KEY
from scorebox.operators.markov import solve_expected_rewards
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.balls import (
    build_ball_rows,
    ball_order_window,
    exclusive_running_total,
)
from scorebox.sources.scratch import materialize

SCORE_PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
_SKETCH_LG_CONFIG_K = 14
# Frequent-items sketches are pre-aggregated into this many groups before a final single-task merge.
_SKETCH_GROUPS = 256
_PROBABILITY_EPSILON = 1e-15


def build_matchup_sketches(delivery: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of batters and batter-bowler pairs per season and batting team."""
    return delivery.groupBy("season", "team_batting").agg(
        F.hll_sketch_agg(F.xxhash64("batter"), _SKETCH_LG_CONFIG_K).alias("batters"),
        F.hll_sketch_agg(F.xxhash64("batter", "bowler"), _SKETCH_LG_CONFIG_K).alias(
            "matchups"
        ),
    )


def estimate_distinct_matchups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the sketches by season and team, including all subtotals."""
    return sketches.cube("season", "team_batting").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("batters", "matchups")
        ]
    )


def estimate_score_percentiles(
    delivery: DataFrame, percentiles: Sequence[int] = SCORE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of individual scores per season and overall, within 0.01% rank error."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles]
    )
    return (
        compute_match_scores(delivery)
        .rollup("season")
        .agg(F.count("*").alias("score_count"), quantiles.alias("score"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("season", "score_count", F.inline(F.arrays_zip("percentile", "score")))
        .select("season", "percentile", "score_count", "score")
    )


def find_frequent_players(delivery: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find batters and bowlers in roughly ``min_share`` or more of all rows, including duplicates.

    Builds one frequent-items sketch per role in a single pass to avoid shuffling per-player counts.
    The threshold is lowered by the sketch's error bound to prevent false negatives.
    """
    max_items_tracked = int(50 / min_share)
    # The count error is less than 4 / max_items_tracked of the total row count.
    threshold = min_share - 4 / max_items_tracked
    top_k = int(1 / threshold) + 1
    roles = ["batter", "bowler"]
    sketch_aggs = [
        F.expr(f"approx_top_k_accumulate({role}, {max_items_tracked}) AS {role}")
        for role in roles
    ]
    top_k_aggs = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({role}, {max_items_tracked}), {top_k}) AS {role}"
        )
        for role in roles
    ]
    return (
        delivery.groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(F.count("*").alias("rows"), *sketch_aggs)
        .groupBy(F.lit(True).alias("any_rows"))
        .agg(F.sum("rows").alias("rows"), *top_k_aggs)
        .unpivot("rows", roles, "role", "leaders")
        .select("role", "rows", F.inline("leaders").alias("player_id", "deliveries"))
        .where(F.col("deliveries") >= threshold * F.col("rows"))
        .drop("rows")
    )


def compute_mean_score_intervals(
    delivery: DataFrame, confidence: float = 0.9, min_innings: int = 5
) -> DataFrame:
    """Compute a bootstrap confidence interval for each batter's mean score without resampling.

    Each batter's scores are aggregated into a histogram, which stays small as their innings grow.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("array<double>")
    def compute_interval(scores: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_mean_quantiles(*histogram, quantile_levels)
                for histogram in zip(scores, counts)
            ]
        )

    return (
        compute_match_scores(delivery)
        .groupBy("batter", "score")
        .count()
        .groupBy("batter")
        .agg(
            F.sum("count").alias("innings"),
            (F.sum(F.col("score") * F.col("count")) / F.sum("count")).alias(
                "mean_score"
            ),
            F.sort_array(F.collect_list(F.struct("score", "count"))).alias("tally"),
        )
        .where(F.col("innings") >= min_innings)
        .withColumn("bounds", compute_interval("tally.score", "tally.count"))
        .selectExpr(
            "batter", "innings", "mean_score", "bounds[0] AS low", "bounds[1] AS high"
        )
    )


def _bootstrap_mean_quantiles(
    scores: np.ndarray, counts: np.ndarray, quantile_levels: list[float]
) -> np.ndarray:
    """Return quantiles of the bootstrap mean, given a histogram of n scores in ascending order.

    The PMF of the sum of n draws with replacement is the n-fold convolution of the single-draw PMF.
    It is computed by circular convolution over a window of size O(sqrt(n)) around the expected sum.
    By Hoeffding's inequality, the mass outside the window is less than ``_PROBABILITY_EPSILON``.
    """
    n = int(counts.sum())
    min_score = int(scores[0])
    max_score = int(scores[-1])
    half_width = math.ceil(
        (max_score - min_score) * math.sqrt(n * math.log(2 / _PROBABILITY_EPSILON) / 2)
    )
    window_start = max(0, int(counts @ (scores - min_score)) - half_width)
    fft_size = 2 ** max(
        min(2 * half_width, n * (max_score - min_score)).bit_length(), 1
    )
    draw_pmf = np.bincount(scores - min_score, counts / n, fft_size)
    sum_pmf = np.roll(np.fft.irfft(np.fft.rfft(draw_pmf) ** n, fft_size), -window_start)
    return (
        min_score
        + (
            window_start
            + np.searchsorted(sum_pmf.clip(min=0).cumsum(), quantile_levels)
        )
        / n
    )


def compute_expected_runs(
    delivery: DataFrame, extras: DataFrame, match: DataFrame
) -> DataFrame:
    """Compute expected remaining first-innings runs by legal balls bowled and wickets down.

    A state's value is the mean, over its balls, of the runs scored plus the next state's value.
    """
    first_innings = select_innings_keys(match, "batting_first")
    state = F.struct(
        exclusive_running_total(cricket.is_legal().cast("int"))
        .cast("int")
        .alias("balls_bowled"),
        exclusive_running_total("wickets").cast("int").alias("wickets_down"),
    )
    transitions = materialize(
        null_safe_join(
            build_ball_rows(delivery, ("total_runs", "wickets"), extras),
            first_innings,
            INNINGS_KEY,
        )
        .withColumn("state", state)
        .withColumn("next_state", F.lead("state").over(ball_order_window()))
        .groupBy("state", "next_state")
        .agg(F.count("*").alias("count"), F.sum("total_runs").alias("reward"))
    )
    state_counts = transitions.groupBy("state").agg(
        F.sum("count").alias("observations")
    )
    return state_counts.join(solve_expected_rewards(transitions), "state").select(
        "state.*", "observations", F.col("value").alias("expected_runs")
    )
