"""Compare sketch estimates and confidence intervals with exact reference results."""

from collections import defaultdict

import numpy as np
import pytest

from scorebox.analytics import estimates
from scorebox.plans import modelling
from tests.building import table
from tests.comparing import query, collect_rows


def scores_by(column, data_folder):
    scores = defaultdict(list)
    sql = f"SELECT any_value({column}), sum(runs)::INT FROM balls GROUP BY game, batter"
    for key, score in query(data_folder, sql):
        scores[key].append(score)
    return scores


def test_approx_distinct_counts_are_within_tolerance_for_every_subtotal(
    spark, data_folder
):
    exact = query(
        data_folder,
        """SELECT season, team_batting, count(DISTINCT batter), count(DISTINCT (batter, bowler))
           FROM db_delivery GROUP BY CUBE (season, team_batting)""",
    )
    estimated = collect_rows(modelling.approx_distinct_matchups(spark, data_folder))
    assert len(estimated) == len(exact)
    counts = {row[:2]: row[2:] for row in estimated}
    for row in exact:
        assert counts[row[:2]] == pytest.approx(row[2:], rel=0.03)


def test_score_quantiles_are_within_rank_error(spark, data_folder):
    scores = scores_by("season", data_folder)
    scores[None] = [score for season in list(scores.values()) for score in season]
    quantiles = collect_rows(modelling.approx_score_quantiles(spark, data_folder))
    assert len(quantiles) == len(scores) * len(estimates.SCORE_PERCENTILES)
    for season, percentile, count, score in quantiles:
        ranks = np.flatnonzero(np.sort(scores[season]) == score) + 1
        assert count == len(scores[season])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_frequent_players_match_exact_counts_on_sample(spark, sample_folder):
    frequencies = query(
        sample_folder,
        """SELECT role, id, count(*), count(*) / (SELECT count(*) FROM db_delivery)
           FROM db_delivery UNPIVOT (id FOR role IN (batter, bowler)) GROUP BY role, id""",
    )
    actual = set(collect_rows(modelling.approx_busiest_players(spark, sample_folder)))
    assert actual >= {row[:3] for row in frequencies if row[3] >= 0.005}
    assert actual <= {row[:3] for row in frequencies if row[3] >= 0.004}


def test_finds_frequent_player_when_cardinality_exceeds_sketch_capacity(spark):
    player_expr = "IF(id % 200 = 0, 'busy', IF(id % 260 = 1, 'not quite', string(id)))"
    delivery_df = spark.range(400_000).selectExpr(
        f"{player_expr} AS batter", "string(id) AS bowler"
    )
    [(role, player_id, delivery_count)] = collect_rows(
        estimates.find_frequent_players(delivery_df)
    )
    assert (role, player_id) == ("batter", "busy")
    assert delivery_count == pytest.approx(2000, abs=400)


@pytest.mark.parametrize("innings", [5, 501, 40_000])
def test_interval_for_skewed_scores_matches_exact_binomial(spark, innings):
    centuries = 1 + innings // 200
    career_df = spark.range(innings).selectExpr(
        "string(id) AS match_number",
        f"IF(id < {centuries}, 150, 0) AS runs",
        *[f"'a' AS {name}" for name in ("season", "team_batting", "batter")],
        *[f"0 AS `{name}`" for name in ("over", "number")],
    )
    p, k = centuries / innings, np.arange(innings)
    log_pmf_ratios = np.log((innings - k) / (k + 1) * p / (1 - p))
    binomial_pmf = np.exp(
        innings * np.log1p(-p) + np.append(0, log_pmf_ratios.cumsum())
    )
    interval = estimates.compute_mean_score_intervals(career_df).first()
    exact = np.searchsorted(binomial_pmf.cumsum(), [0.05, 0.95]) * 150 / innings
    assert [interval.low, interval.high] == pytest.approx(exact)
