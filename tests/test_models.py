"""Evaluate the models on held-out matches."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebox.keys import BALL_KEY
from scorebox.models import (
    ball_outcome,
    batter_styles,
    innings_total,
    win_added,
    win_chance,
)
from scorebox.models.ball_outcome import PROBABILITY_COLUMNS, OUTCOMES
from scorebox.models.batter_styles import SHARES
from scorebox.plans import modelling
from scorebox.plans.modelling import TRAINING_CUTOFF
from scorebox.sources.tables import read_tables
from tests.building import frame, table
from tests.comparing import assert_same_rows, query, collect_rows

HOLDOUT_FILTER = f"start_date >= '{TRAINING_CUTOFF}'"
BATTER_PROFILES_SQL = """
    SELECT batter, avg((runs = 0)::INT), avg((runs = 1)::INT), avg((runs = 4)::INT),
           avg((runs = 6)::INT)
    FROM balls GROUP BY batter HAVING count(*) >= 60 ORDER BY batter
"""


def split(rows):
    """Split rows into (train, holdout) on their trailing holdout flag, dropping the flag."""
    return [
        [row[:-1] for row in rows if row[-1] is is_holdout]
        for is_holdout in (False, True)
    ]


def test_chase_model_beats_base_rate(spark, sample_folder):
    train_rows, holdout_rows = split(
        query(
            sample_folder,
            f"""SELECT b.season, b.match_number, team_batting, "over", number,
                       (victor = chasing)::INT, {HOLDOUT_FILTER}
                FROM balls b JOIN matches USING (game)
                WHERE team_batting = chasing AND victor IN (batting_first, chasing)
                  AND target_runs + target_overs IS NOT NULL""",
        )
    )
    predictions = collect_rows(modelling.chase_win_model(spark, sample_folder))
    assert_same_rows([row[:-1] for row in predictions], holdout_rows)
    labels, probabilities = np.array([row[-2:] for row in predictions]).T
    base_rate = np.mean([row[-1] for row in train_rows])
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.6 * np.mean(
        (base_rate - labels) ** 2
    )


def test_total_forecast_beats_mean_baseline(spark, sample_folder):
    train_rows, holdout_rows = split(
        query(
            sample_folder,
            f"""SELECT m.season, m.match_number, sum(total_runs) FILTER ("over" < 10)::INT,
                       sum(wickets) FILTER ("over" < 10)::INT, sum(total_runs)::INT, {HOLDOUT_FILTER}
                FROM balls JOIN matches m USING (game)
                WHERE team_batting = batting_first AND chasing IS NOT NULL
                GROUP BY ALL HAVING min("over") < 10 AND max("over") >= 10""",
        )
    )
    forecasts = collect_rows(modelling.innings_total_forecast(spark, sample_folder))
    assert_same_rows([row[:-1] for row in forecasts], holdout_rows)
    runs_at_ten, _, total, forecast = np.array([row[2:] for row in forecasts]).T
    train_mean = np.mean([row[-1] for row in train_rows])
    assert (forecast >= runs_at_ten).all()
    assert np.linalg.norm(forecast - total) <= 0.7 * np.linalg.norm(train_mean - total)


def test_ball_outcome_model_beats_class_priors(spark, sample_folder):
    train_rows, holdout_rows = split(
        query(
            sample_folder,
            f"""SELECT b.season, b.match_number, team_batting, "over", number,
                       CASE WHEN wickets > 0 THEN 'wicket' WHEN runs IN (4, 6) THEN 'boundary'
                            WHEN runs = 0 THEN 'dot' ELSE 'other' END, {HOLDOUT_FILTER}
                FROM balls b JOIN matches USING (game)""",
        )
    )
    predictions = collect_rows(modelling.ball_outcome_model(spark, sample_folder))
    assert_same_rows([row[:6] for row in predictions], holdout_rows)
    probabilities = np.array([row[6:] for row in predictions])
    labels = [OUTCOMES.index(row[5]) for row in predictions]
    priors = np.bincount([OUTCOMES.index(row[5]) for row in train_rows]) / len(
        train_rows
    )
    assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=1), 1)
    log_loss = -np.log(probabilities[np.arange(len(predictions)), labels]).mean()
    assert log_loss <= 0.995 * -np.log(priors[labels]).mean()


def test_predictions_do_not_leak_future_data(spark, sample_folder, tmp_path):
    table_names = ("db_delivery", "db_extras", "db_match")
    delivery, extras, match = read_tables(spark, sample_folder, *table_names)
    is_last_season = F.col("season") == delivery.agg(F.max("season")).first()[0]
    is_future = is_last_season & (F.col("over") >= 10)
    outcome_columns = ("runs", "total_runs", "wickets")
    perturbed_delivery = delivery.withColumns(
        {name: F.when(is_future, 1).otherwise(F.col(name)) for name in outcome_columns}
    )

    def predict(balls, folder):
        args = (match, TRAINING_CUTOFF)
        chases = win_chance.score_later_chases(
            balls, extras, *args, str(folder / "chase")
        )
        outcomes = ball_outcome.score_later_balls(balls, *args, str(folder / "outcome"))
        totals = innings_total.forecast_later_totals(
            balls, *args, str(folder / "total")
        )
        return [
            chases.where(~is_future),
            outcomes.where(~is_future).select(*BALL_KEY, *PROBABILITY_COLUMNS),
            totals.drop("final_total"),
        ]

    baseline = predict(delivery, tmp_path / "actual")
    for before, after in zip(baseline, predict(perturbed_delivery, tmp_path / "other")):
        assert_same_rows(before, after)


def test_models_handle_empty_training_set(spark, awkward_folder, tmp_path):
    table_names = ("db_delivery", "db_extras", "db_match")
    delivery, extras, match = read_tables(spark, awkward_folder, *table_names)
    args = (match, date(1900, 1, 1))
    chases = win_chance.score_later_chases(
        delivery, extras, *args, str(tmp_path / "chase")
    )
    outcomes = ball_outcome.score_later_balls(
        delivery, *args, str(tmp_path / "outcome")
    )
    totals = innings_total.forecast_later_totals(
        delivery, *args, str(tmp_path / "total")
    )
    assert_same_rows(chases.select("win_chance").distinct(), [(0.5,)])
    assert_same_rows(outcomes.select(*PROBABILITY_COLUMNS).distinct(), [(0.25,) * 4])
    assert_same_rows(totals.selectExpr("forecast >= runs_at_ten").distinct(), [(True,)])


@pytest.mark.parametrize("batters", [0, 1, 3])
def test_clustering_handles_fewer_batters_than_clusters(spark, batters):
    balls = [
        {"batter": str(number // 60), "number": number}
        for number in range(60 * batters)
    ]
    clustered = batter_styles.with_styles(
        batter_styles.build_profiles(table(spark, "db_delivery", balls))
    )
    assert collect_rows(clustered.select("style")) == [(0,)] * batters


def test_similar_batters_are_exact_nearest_neighbours(spark, data_folder):
    profiles = {
        batter: np.array(shares)
        for batter, *shares in query(data_folder, BATTER_PROFILES_SQL)
    }
    neighbour_distances = defaultdict(list)
    neighbour_rows = collect_rows(modelling.similar_batters(spark, data_folder))
    for batter, rank, neighbour, distance in sorted(neighbour_rows):
        assert neighbour != batter and rank == len(neighbour_distances[batter]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(profiles[batter] - profiles[neighbour])
        )
        neighbour_distances[batter].append(distance)
    for batter, profile in profiles.items():
        all_distances = np.sort(
            np.linalg.norm(list(profiles.values()) - profile, axis=1)
        )
        assert neighbour_distances[batter] == pytest.approx(all_distances[1:6])


def test_style_clusters_are_compact_and_ordered_by_scoring_rate(spark, sample_folder):
    clustered = collect_rows(modelling.batter_style_clusters(spark, sample_folder))
    assert_same_rows(
        [row[:-1] for row in clustered], query(sample_folder, BATTER_PROFILES_SQL)
    )
    points = np.array([row[1:-1] for row in clustered])
    styles = np.array([row[-1] for row in clustered])
    centroids = np.array([points[styles == style].mean(axis=0) for style in range(5)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == styles) >= 0.97
    assert ((points - centroids[styles]) ** 2).sum() <= 0.33 * (
        (points - points.mean(0)) ** 2
    ).sum()
    assert (np.diff(centroids @ list(SHARES.values())) > 0).all()


def test_win_probability_deltas_track_events_and_sum_to_result(spark, sample_folder):
    tables = read_tables(
        spark, sample_folder, "db_delivery", "db_extras", "db_wickets", "db_match"
    )
    deltas = win_added.compute_win_probability_deltas(*tables).select(
        *BALL_KEY, "swing"
    )
    deltas = {row[:5]: row[5] for row in collect_rows(deltas)}
    assert [(len(deltas),)] == query(sample_folder, "SELECT count(*) FROM balls")
    ball_events = query(
        sample_folder,
        """SELECT b.season, b.match_number, team_batting, "over", number,
                  if(wickets > 0, 'wicket', runs::TEXT), team_batting = victor
           FROM balls b JOIN matches USING (game)
           WHERE victor IN (batting_first, chasing)""",
    )
    deltas_by_event = defaultdict(list)
    winner_delta_by_match = defaultdict(float)
    for *key, event, batting_side_won in ball_events:
        delta = deltas[tuple(key)]
        deltas_by_event[event].append(delta)
        winner_delta_by_match[tuple(key[:2])] += delta if batting_side_won else -delta
    wicket, dot, four, six = [
        np.mean(deltas_by_event[event]) for event in ("wicket", "0", "4", "6")
    ]
    assert wicket < dot < 0 < four < six
    assert np.mean(list(winner_delta_by_match.values())) == pytest.approx(0.5, abs=0.1)


def test_credits_tied_matches_and_reports_unmatched_balls_as_unscored(
    spark, sample_folder
):
    match_fields = {"season": "1999", "batting_first": "Reds", "chasing": "Blues"}
    six = {"season": "1999", "runs": 6, "total_runs": 6}
    new_rows_by_table = {
        "db_delivery": [
            {**six, "batter": "opener"},
            {**six, "batter": "chaser", "team_batting": "Blues"},
            {**six, "batter": "stranger", "match_number": "unlisted"},
        ],
        "db_extras": [],
        "db_wickets": [],
        "db_match": [{**match_fields, "winner": "tie", "target_overs": 0.2}],
    }
    base_tables = read_tables(spark, sample_folder, *new_rows_by_table)
    tables = [
        df.union(table(spark, *table_args))
        for df, table_args in zip(base_tables, new_rows_by_table.items())
    ]
    deltas = win_added.compute_win_probability_deltas(*tables).where("season = '1999'")
    credits = win_added.aggregate_season_credits(
        deltas, table(spark, "db_fielders", [])
    )
    assert_same_rows(
        credits.selectExpr("player_id", "int(sign(wins_added))", "unscored_balls"),
        [("opener", 1, 0), ("chaser", 1, 0), ("stranger", 0, 1), ("p", -1, 1)],
    )


def test_win_probability_delta_is_attributed_to_players_involved(spark):
    plays = [
        ([], 0.1),
        ([("a", "caught")], -0.4),
        ([("b", "run out")], -0.2),
        ([], None),
    ]
    deltas = frame(
        spark,
        [
            ("2020", None, "Reds", 0, number, "a", "p", *play)
            for number, play in enumerate(plays)
        ],
        """season STRING, match_number STRING, team_batting STRING, `over` INT, number INT,
           batter STRING, bowler STRING,
           dismissals ARRAY<STRUCT<player_out STRING, type STRING>>, swing DOUBLE""",
    )
    ball_fielder_pairs = [(0, "orphan"), (1, "q"), (1, "q"), (2, "q"), (2, "r")]
    fielders = [
        {"match_number": None, "number": number, "id": id_}
        for number, id_ in ball_fielder_pairs
    ]
    credits = win_added.aggregate_season_credits(
        deltas, table(spark, "db_fielders", fielders)
    )
    assert_same_rows(
        credits.where("player_id NOT IN ('p', 'q')").drop("season"),
        [
            ("r", 1, 0.0, 0.0, 0.1, 0, 0.1, 3),
            ("b", 1, -0.2, 0.0, 0.0, 0, -0.2, 4),
            ("a", 1, -0.3, 0.0, 0.0, 1, -0.3, 5),
        ],
    )
    leaders = credits.where("place <= 2").select("player_id", "bowling", "fielding")
    assert_same_rows(leaders, [("p", 0.2, 0.0), ("q", 0.0, 0.2)])
