"""Check ratings and expected runs against direct solutions of their defining equations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorebox.analytics import networks, ratings
from scorebox.plans import modelling
from tests.building import table
from tests.comparing import assert_same_rows, query


def index_keys(keys):
    return {key: index for index, key in enumerate(sorted(set(keys)))}


def fit_bradley_terry(results):
    """Fit Bradley-Terry strengths to (winner, loser) pairs using Newton's method in log space."""
    team_index = index_keys(itertools.chain(*results))
    wins = np.zeros((len(team_index), len(team_index)))
    for winner, loser in results:
        wins[team_index[winner], team_index[loser]] += 1
    played = wins + wins.T
    log_strengths = np.zeros(len(team_index))
    for _ in range(50):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        prior = 1 / (1 + np.exp(-log_strengths))
        gradient = wins.sum(1) + 5 - 10 * prior - (played * win_prob).sum(1)
        weight = played * win_prob * (1 - win_prob)
        log_strengths += np.linalg.solve(
            np.diag(weight.sum(1) + 10 * prior * (1 - prior)) - weight, gradient
        )
    return list(
        zip(
            team_index,
            map(int, played.sum(1)),
            map(int, wins.sum(1)),
            np.exp(log_strengths),
        )
    )


def make_matches(spark, results):
    rows = [
        {
            "match_number": str(number),
            "batting_first": winner,
            "chasing": loser,
            "winner": winner,
        }
        for number, (winner, loser) in enumerate(results)
    ]
    return table(spark, "db_match", rows)


def test_team_strength(spark, data_folder):
    results = query(
        data_folder,
        """SELECT victor, if(victor = chasing, batting_first, chasing) FROM matches
           WHERE batting_first <> chasing AND victor IN (batting_first, chasing)""",
    )
    assert_same_rows(
        modelling.team_strength(spark, data_folder), fit_bradley_terry(results)
    )


def test_team_strength_on_chain_where_stronger_team_always_wins(spark):
    results = list(itertools.pairwise("abcdef")) * 300 + [("x", "y")]
    assert_same_rows(
        ratings.fit_team_strength(make_matches(spark, results)),
        fit_bradley_terry(results),
    )


def test_team_elo(spark, data_folder):
    matches = query(
        data_folder,
        """SELECT season, batting_first, chasing, victor FROM matches
           WHERE batting_first <> chasing AND victor IN (batting_first, chasing, 'tie')
           ORDER BY 1""",
    )
    elo, expected = defaultdict(lambda: 1500.0), []
    for season, season_matches in itertools.groupby(matches, key=lambda row: row[0]):
        residuals_by_team = defaultdict(list)
        for _, *teams, winner in season_matches:
            for team, opponent in itertools.permutations(teams):
                score = {team: 1, opponent: 0}.get(winner, 0.5)
                residuals_by_team[team].append(
                    score - 1 / (1 + 10 ** ((elo[opponent] - elo[team]) / 400))
                )
        for team, residuals in residuals_by_team.items():
            expected.append(
                (
                    season,
                    team,
                    len(residuals),
                    elo[team],
                    elo[team] + 200 * np.mean(residuals),
                )
            )
            elo[team] = expected[-1][-1]
    assert_same_rows(modelling.team_elo_by_season(spark, data_folder), expected)


def test_player_pagerank(spark, data_folder):
    edges = query(
        data_folder, "SELECT player_out, bowler FROM dismissals WHERE type <> 'run out'"
    )
    player_index = index_keys(itertools.chain(*edges))
    num_players = len(player_index)
    weights = np.zeros((num_players, num_players), dtype=int)
    for batter, bowler in edges:
        weights[player_index[batter], player_index[bowler]] += 1
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transitions.T,
        np.full(num_players, 0.15 / num_players),
    )
    expected = list(
        zip(player_index, weights.sum(0).tolist(), weights.sum(1).tolist(), scores)
    )
    assert_same_rows(modelling.player_pagerank(spark, data_folder), expected)


def test_opponent_adjusted_ratings(spark, data_folder):
    balls = query(data_folder, "SELECT batter, bowler, runs FROM balls")
    mean_runs = np.mean([runs for *_, runs in balls])
    role_index = index_keys(
        role for ball in balls for role in zip(("batter", "bowler"), ball)
    )
    gram = np.zeros((len(role_index), len(role_index)))
    totals = np.zeros(len(role_index))
    for (batter, bowler, runs), frequency in Counter(balls).items():
        pair = [role_index["batter", batter], role_index["bowler", bowler]]
        gram[np.ix_(pair, pair)] += frequency
        totals[pair] += frequency * runs
    counts = gram.diagonal()
    effects = np.linalg.solve(
        gram + 200 * np.eye(len(role_index)), totals - mean_runs * counts
    )
    expected = [
        (*role, int(counts[i]), totals[i] / counts[i], mean_runs + effects[i])
        for role, i in role_index.items()
    ]
    assert_same_rows(modelling.opponent_adjusted_ratings(spark, data_folder), expected)


def test_expected_runs(spark, data_folder):
    balls = query(
        data_folder,
        """SELECT legal_after - legal, wickets_after - wickets, legal_after, wickets_after,
                  total_runs, ball_no = max(ball_no) OVER (PARTITION BY game)
           FROM balls JOIN matches USING (game) WHERE team_batting = batting_first""",
    )
    state_counts = Counter(ball[:2] for ball in balls)
    state_index = index_keys(state_counts)
    coefficients = np.diag([float(state_counts[state]) for state in state_index])
    runs = np.zeros(len(state_index))
    for ball in balls:
        state, next_state, (total_runs, is_last) = ball[:2], ball[2:4], ball[4:]
        runs[state_index[state]] += total_runs
        if not is_last:
            coefficients[state_index[state], state_index[next_state]] -= 1
    values = np.linalg.solve(coefficients, runs)
    expected = [
        (*state, state_counts[state], value)
        for state, value in zip(state_index, values)
    ]
    assert_same_rows(modelling.expected_runs_table(spark, data_folder), expected)


def test_detects_leagues_despite_friendlies_and_touring_team(spark):
    rng = random.Random(1)
    expected_leagues = [
        [f"{name}{n}" for n in range(size)]
        for name, size in zip("abcde", (4, 6, 8, 8, 10))
    ]
    clubs = list(itertools.chain(*expected_leagues))
    results = [
        *[
            pair
            for league in expected_leagues
            for pair in itertools.combinations(league, 2)
            for _ in range(rng.randint(5, 14))
        ],
        *[("Tourists", club) for club in clubs] * 9,
        *[rng.sample(clubs, 2) for _ in range(30)],
    ]

    assignments = {
        row.team: row
        for row in networks.detect_leagues(make_matches(spark, results)).collect()
    }

    assert [team for team, row in assignments.items() if row.touring] == ["Tourists"]
    clubs_by_league = defaultdict(list)
    for club in clubs:
        clubs_by_league[assignments[club].league].append(club)
    assert list(clubs_by_league.values()) == expected_leagues
    assert assignments["Tourists"].played == 9 * len(clubs)
    assert assignments["Tourists"].league_share == pytest.approx(
        (assignments["Tourists"].league_size - 1) / len(clubs)
    )
