"""Test the report jobs on a few synthetic matches against manually calculated expected rows.

In the first match the Reds score 17 for 4. The innings includes a four, a delivery that is both
a wide and a no-ball, and a catch that starts a hat-trick spanning several overs, with another
bowler's maiden in between. Two batters are dismissed on the last ball of the hat-trick. The Blues
chase a target of 7 from two overs and one ball, with one batter dismissed and one retired hurt.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from scorebox.plans.catalogue import discover_jobs
from tests.building import (
    timestamp_at,
    edit_document,
    make_match_file_rows,
    load_golden_document,
    write_data_folder,
)
from tests.comparing import assert_same_rows, collect_rows

MAY = {day: date(2020, 5, day) for day in range(1, 32)}
BLUES = {"team_batting": "Blues"}
SECOND_MATCH = {"match_number": None}
THIRD_MATCH = {"season": "2021", "match_number": "Final"}


def make_ball(over, number, batter, non_striker, bowler, runs=0, extras=0, **overrides):
    players = {"batter": batter, "non_striker": non_striker, "bowler": bowler}
    run_counts = {"runs": runs, "extras": extras, "total_runs": runs + extras}
    return {"over": over, "number": number, **players, **run_counts, **overrides}


def on(over, number, **fields):
    return {"over": over, "number": number, **fields}


def make_roster(team, ids, **match):
    return [
        {"team": team, "player_id": player_id, "name": player_id.upper(), **match}
        for player_id in ids
    ]


def make_register_change(change_id, seconds, identifier, **fields):
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(seconds),
        "identifier": identifier,
        **fields,
    }


def make_message(event_id, number, bowled, sent, total, **overrides):
    timestamps = {"bowled_at": timestamp_at(bowled), "sent_at": timestamp_at(sent)}
    return {
        "event_id": event_id,
        "number": number,
        "runs": {"total": total},
        **timestamps,
        **overrides,
    }


FIRST_BALL = make_ball(0, 0, "b", "a", "p", runs=4)
WICKET = {"wickets": [{"kind": "bowled"}]}
SIDES = {"batting_first": "Reds", "chasing": "Blues"}
SECONDS_PER_DAY = 86_400
TABLES = {
    "db_match": [
        {**SIDES, "start_date": MAY[1], "city": "Alton", "winner": "Blues"}
        | {"target_runs": 7, "target_overs": 2.1},
        {
            **SIDES,
            **SECOND_MATCH,
            "start_date": MAY[7],
            "city": "ALTON ",
            "winner": "tie",
        }
        | {"eliminator": "Blues"},
        {
            **THIRD_MATCH,
            "batting_first": "Blues",
            "chasing": "Reds",
            "start_date": MAY[8],
        }
        | {"winner": "no result"},
    ],
    "db_roster": [
        *make_roster("Reds", "abcd"),
        *make_roster("Blues", "pqr"),
        *make_roster("Reds", "ab", **SECOND_MATCH),
        *make_roster("Blues", "p", **SECOND_MATCH),
        *make_roster("Blues", "ap", **THIRD_MATCH),
        *make_roster("Reds", "z", **THIRD_MATCH),
    ],
    "db_delivery": [
        FIRST_BALL,
        FIRST_BALL,
        make_ball(0, 1, "b", "a", "p", extras=6),
        make_ball(0, 2, "b", "a", "p", wickets=1),
        *[make_ball(1, number, "a", "c", "q", extras=1) for number in range(6)],
        make_ball(2, 0, "c", "a", "p", wickets=1),
        make_ball(6, 0, "d", "a", "p", runs=1, wickets=2),
        make_ball(0, 0, "p", "q", "a", runs=1, wickets=1, **BLUES),
        make_ball(0, 1, "r", "q", "a", wickets=1, **BLUES),
        make_ball(0, 2, "p", "q", "a", runs=6, total_runs=7, **BLUES),
        make_ball(0, 0, "a", "b", "p", runs=49, **SECOND_MATCH),
        make_ball(0, 1, "a", "b", "p", runs=51, **SECOND_MATCH),
        make_ball(15, 0, "a", "p", "old", runs=100, **THIRD_MATCH, **BLUES),
    ],
    "db_extras": [
        on(0, 1, wides=5, noballs=1),
        *[on(1, number, byes=1) for number in range(6)],
        on(9, 9, wides=1),
    ],
    "db_wickets": [
        on(0, 2, player_out="b", type="caught"),
        on(2, 0, player_out="c", type="caught and bowled"),
        on(6, 0, player_out="d", type="stumped"),
        on(6, 0, player_out="a", type="run out"),
        on(0, 0, player_out="p", type="retired hurt", **BLUES),
        on(0, 1, player_out="r", type="lbw", **BLUES),
    ],
    "db_fielders": [
        on(0, 2, id="sub"),
        on(6, 0, id="r"),
        on(6, 0, id="q"),
        on(0, 0, id="q"),
    ],
    "people": [{"identifier": "a", "name": "Ann"}],
    "people_changes": [
        make_register_change(1, -2 * SECONDS_PER_DAY, "a", name="Ann"),
        make_register_change(2, -SECONDS_PER_DAY, "a", name="Overruled"),
        make_register_change(3, -SECONDS_PER_DAY, "a", name="Anna"),
        make_register_change(4, 0, "a", deleted=True),
        make_register_change(5, 9, "a", name="Anna"),
        make_register_change(6, 0, "old", merged_into="older"),
        make_register_change(7, 0, "older", merged_into="z"),
    ],
    "match_files": make_match_file_rows(
        [
            edit_document(
                load_golden_document("m1"),
                info__dates=[timestamp_at(0).date().isoformat()],
                innings=[
                    *load_golden_document("m1")["innings"],
                    {
                        "team": "Reds",
                        "overs": [{"deliveries": [{"runs": {"total": 5}}, WICKET]}],
                    },
                    {"team": "Blues", "overs": []},
                ],
                info__outcome={"result": "tie", "eliminator": "Reds"},
            )
        ]
    ),
    "ball_feed": [
        make_message(1, 0, bowled=0, sent=1, total=9),
        make_message(2, 0, bowled=0, sent=601, total=1, **WICKET),
        *[
            make_message(
                3, 1, bowled=300, sent=900, total=2, extras={"wides": 2}, **WICKET
            )
        ]
        * 2,
        *[make_message(10 + n, n, bowled=601, sent=602, total=1) for n in range(2, 13)],
        make_message(4, 0, bowled=5, sent=5, total=6, innings=2),
    ],
}

REDS_FIRST_MATCH_FILTER = "match_number = '1' AND team_batting = 'Reds'"

# Job name -> (filter condition, columns to compare, expected rows).
CASES = {
    "join_delivery_extras": (
        "over <> 1",
        "over number extras wides is_wide is_noball",
        [(0, 1, 6, 5, True, True)],
    ),
    "join_delivery_wickets": (
        "over = 6 OR player_out = 'p'",
        "player_out batter credited fielders",
        [("d", "d", True, "q,r"), ("a", "d", False, "q,r"), ("p", "p", True, None)],
    ),
    "bowler_extras": (
        "true",
        "bowler byes wides wide_balls no_balls",
        [("p", 0, 5, 1, 1), ("q", 6, 0, 0, 0)],
    ),
    "batting_order": (
        REDS_FIRST_MATCH_FILTER,
        "player_id position entry_over entry_score entry_wickets",
        [("b", 1, 0, 0, 0), ("a", 2, 0, 0, 0), ("c", 3, 1, 10, 1), ("d", 4, 6, 16, 2)],
    ),
    "innings_totals": (
        REDS_FIRST_MATCH_FILTER,
        "total_runs bat_runs extras wickets overs run_rate",
        [(17, 5, 12, 4, "1.4", 10.2)],
    ),
    "over_summaries": (
        f"{REDS_FIRST_MATCH_FILTER} AND over < 3",
        "over legal_balls conceded maiden runs_so_far wickets_so_far",
        [(0, 2, 10, False, 10, 1), (1, 6, 0, True, 16, 1), (2, 1, 0, False, 16, 2)],
    ),
    "chase_progress": (
        "true",
        "number runs_needed balls_left wickets_down required_rate",
        [(0, 6, 12, 1, 3.0), (1, 6, 11, 2, 36 / 11), (2, -1, 10, 2, None)],
    ),
    "match_margins": (
        "true",
        "winner_by_balls by_runs by_wickets balls_left agrees",
        [("Blues", None, 9, 10, True)],
    ),
    "fall_of_wickets": (
        REDS_FIRST_MATCH_FILTER,
        "wicket_no player_out score runs_added",
        [(1, "b", 10, 10), (2, "c", 16, 6), (3, "a", 17, 1), (4, "d", 17, 0)],
    ),
    "partnerships": (
        "match_number = '1' AND team_batting = 'Blues'",
        "stand_no player_a player_b total_runs runs_a broken",
        [
            (1, "p", "q", 1, 1, True),
            (2, "q", "r", 0, 0, True),
            (3, "p", "q", 7, 6, False),
        ],
    ),
    "bowling_spells": (
        f"{REDS_FIRST_MATCH_FILTER} AND bowler = 'p'",
        "spell_no first_over last_over balls runs_conceded dots wickets",
        [(1, 0, 2, 2, 10, 2, 2), (2, 6, 6, 1, 1, 0, 1)],
    ),
    "wicket_streaks": (
        "true",
        "bowler first_over first_number length hat_trick",
        [("p", 0, 2, 3, True), ("a", 0, 0, 2, False)],
    ),
    "batting_milestones": (
        "season = '2020'",
        "milestone number balls_faced season_rank",
        [(50, 1, 2, 1), (100, 1, 2, 1)],
    ),
    "phase_cube": (
        "season IS NULL AND team_batting IS NULL",
        "phase legal_balls total_runs boundaries batters",
        [
            ("powerplay", 14, 124, 2, 5),
            ("middle", 1, 1, 0, 1),
            ("death", 1, 100, 0, 1),
            (None, 16, 225, 2, 6),
        ],
    ),
    "career_batting": (
        "player_id IN ('a', 'b', 'q')",
        "name innings outs runs hundreds ducks balls average",
        [("Ann", 3, 1, 200, 2, 1, 9, 200.0), (None, 2, 1, 4, 0, 0, 1, 4.0)]
        + [(None, 1, 0, 0, 0, 0, 0, None)],
    ),
    "career_bowling": (
        "player_id IN ('p', 'q')",
        "innings balls runs_conceded wickets best_wickets best_runs average",
        [(2, 5, 111, 3, 3, 11, 37.0), (1, 6, 0, 0, 0, 0, None)],
    ),
    "fielding_records": (
        "true",
        "player_id involvements catches stumpings run_outs as_substitute",
        [("sub", 1, 1, 0, 0, 1), ("q", 2, 0, 1, 1, 0), ("r", 1, 0, 1, 1, 0)],
    ),
    "season_leaders": (
        "season = '2020' AND place <= 2",
        "board player_id total place",
        [("runs", "a", 100, 1), ("runs", "p", 7, 2), ("sixes", "p", 1, 1)]
        + [("wickets", "p", 3, 1), ("wickets", "a", 2, 2)],
    ),
    "batter_bowler_matchups": (
        "bowler = 'p' AND batter IN ('a', 'b')",
        "batter match_count balls runs boundaries dismissals",
        [("a", 1, 2, 100, 0, 0), ("b", 1, 1, 4, 1, 1)],
    ),
    "dismissal_profile": (
        "player_out IN ('a', 'c')",
        "player_out caught run_out other nemesis nemesis_count",
        [("a", 0, 1, 0, None, 0), ("c", 0, 0, 1, "p", 1)],
    ),
    # With no wickets down, first-over deliveries in 2020 scored 4, 0, 0, 1, 49 and 51: par is 17.5.
    "runs_above_par": (
        "season = '2020' AND batter IN ('b', 'c', 'p')",
        "batter runs par_runs par_ratio",
        [("b", 4, 52.5, 4 / 52.5), ("c", 0, 0.0, None), ("p", 7, 23.5, 7 / 23.5)],
    ),
    "batter_form": (
        "batter = 'a'",
        "innings_no score runs_before form",
        [(1, 0, 0, None), (2, 100, 0, 0.0), (3, 100, 100, 50.0)],
    ),
    "bowler_workload": (
        "bowler = 'p'",
        "day deliveries last_7_days rest_days",
        [(MAY[1], 5, 5, None), (MAY[7], 2, 7, 5)],
    ),
    "player_team_stints": (
        "player_id = 'a'",
        "stint_no team first_date last_date appearances previous_team",
        [(1, "Reds", MAY[1], MAY[7], 2, None), (2, "Blues", MAY[8], MAY[8], 1, "Reds")],
    ),
    "team_win_streaks": (
        "true",
        "team played longest_streak streak_start streak_end current_streak",
        [("Blues", 3, 2, MAY[1], MAY[7], 0), ("Reds", 3, 0, None, None, 0)],
    ),
    "record_progression": (
        "batter = 'a'",
        "scope team_batting score previous_record",
        [("all", "Reds", 100, 7), ("team", "Reds", 100, 4), ("team", "Blues", 100, 7)],
    ),
    "points_table": (
        "team = 'Blues'",
        "season won undecided points rate_for rate_against place",
        [("2020", 2, 0, 4, 16.0, 58.5, 1), ("2021", 0, 1, 1, 600.0, None, 1)],
    ),
    "team_head_to_head": (
        "true",
        "team_a played a_wins b_wins undecided last_played",
        [("Blues", 3, 2, 0, 1, MAY[8])],
    ),
    "city_profile": (
        "true",
        "city match_count median_total p90_total chases_won",
        [("alton", 2, 58.5, 91.7, 2), (None, 1, 100.0, 100.0, 0)],
    ),
    "squad_turnover": (
        "season = '2021'",
        "team previous_season kept joined departed debutants",
        [("Blues", "2020", 1, 1, 2, 0), ("Reds", "2020", 0, 1, 4, 1)],
    ),
    "teammate_pairs": (
        "player_a = 'a' AND player_b IN ('b', 'p') OR player_a = 'q'",
        "player_b together wins overlap",
        [("b", 2, 0, 2 / 3), ("p", 1, 0, 0.2), ("r", 1, 1, 1.0)],
    ),
    "teammate_components": (
        "player_id IN ('r', 'z')",
        "player_id component component_size",
        [("r", "a", 7), ("z", "z", 1)],
    ),
    "teammate_distance": (
        "player_id IN ('p', 'r', 'z')",
        "player_id source distance",
        [("p", "a", 1), ("r", "a", 2), ("z", "a", None)],
    ),
    "audit_keys": (
        "true",
        "table_name rule match_number bad_rows",
        [
            ("db_delivery", "copy", "1", 1),
            ("db_delivery", "not_on_roster", "Final", 1),
            ("db_extras", "no_ball", "1", 1),
            ("db_fielders", "no_dismissal", "1", 1),
        ],
    ),
    "reconcile_balls": (
        "true",
        "number field stated derived",
        [(2, "total_runs", 7, 6)],
    ),
    "people_history": (
        "identifier = 'a'",
        "version name valid_from valid_to",
        [
            (1, "Ann", None, timestamp_at(-SECONDS_PER_DAY)),
            (2, "Anna", timestamp_at(-SECONDS_PER_DAY), timestamp_at(0)),
            (3, "Anna", timestamp_at(9), None),
        ],
    ),
    "names_on_match_day": (
        "player_id IN ('a', 'b')",
        "player_id version register_name",
        [("a", 2, "Anna"), ("b", None, None)],
    ),
    "apply_merged_ids": (
        "id IN ('old', 'older', 'z')",
        "table_name id uses",
        [("delivery", "z", 1), ("player_match", "z", 1)],
    ),
    "super_over_scores": (
        "true",
        "turn team_batting deliveries total_runs wickets won",
        [(1, "Reds", 2, 5, 1, True), (2, "Blues", 0, 0, 0, False)],
    ),
    "stream_live_score": (
        "true",
        "innings last_number score recent_runs wickets legal_balls run_rate",
        [(0, 12, 14, 13, 2, 12, 7.0)],
    ),
    "stream_feed_windows": (
        "true",
        "window_start messages wicket_messages late_messages max_delay",
        [
            (timestamp_at(-1200), 4, 2, 1, 601.0),
            (timestamp_at(-600), 15, 2, 1, 601.0),
            (timestamp_at(0), 15, 2, 1, 601.0),
            (timestamp_at(600), 11, 0, 0, 1.0),
        ],
    ),
    "stream_wicket_aftermath": (
        "true",
        "number next_balls next_runs next_wickets",
        [(0, 1, 2, 1), (1, 0, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Map each job to a future of its filtered rows. Small jobs run concurrently to use idle cores."""
    data_dir = write_data_folder(tmp_path_factory.mktemp("by-hand"), TABLES)

    def run_job(job):
        condition, columns, _ = CASES[job]
        return collect_rows(
            discover_jobs()[job](spark, data_dir)
            .where(condition)
            .select(*columns.split())
        )

    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(run_job, job) for job in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][-1])
