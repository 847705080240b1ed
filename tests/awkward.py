"""Synthetic test data with as many edge cases as the table schemas allow.

Values have very low cardinality, so ties, name collisions, null keys, duplicates and orphan rows
are common. The data does not follow the laws of cricket.
"""

import itertools
import json
import random
from datetime import date, timedelta

from tests.building import timestamp_at

SEASONS = ["2019", "2019/20", "02020", ""]
MATCH_NUMBERS = [None, "", "1", "10", "2", "None", "Final"]
TEAMS = ["Reds", "reds", "Blues ", 'É "XI", Old', "𝔊reens", "ﬁres", "tie"]
PEOPLE = ["00000001", "1e000002", "12345678", *[f"{n:07x}f" for n in range(9)]]
NAMES = [
    "A",
    "a",
    " A",
    "Zoë",
    "Zoë",
    "NA",
    "7 Up",
    'O\'B, \\ "C"',
    "D",
    "E",
    "F",
    "G",
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "007",
    'a,"b"\\',
    "#1",
    "x\ny",
    "x\r\ny",
    "x\ry",
    '""',
    "\\N",
    "🏏",
]
KINDS = ["caught", "bowled", "run out", "Run Out", "lbw", "stumped", "retired hurt"]
EXTRA_KINDS = ["byes", "legbyes", "noballs", "penalty", "wides"]


def generate_edge_case_tables(seed=1):
    """Generate rows for every table in a data folder."""
    rng = random.Random(seed)
    tables = {
        **_generate_stored_tables(rng),
        "people_changes": [
            _random_register_change(rng, change_id) for change_id in range(70)
        ],
        "ball_feed": [_random_message(rng, event_id) for event_id in range(700)],
    }
    balls = tables["db_delivery"][::40] + tables["db_wickets"][::10]
    tables["delivery_fixes"] = [
        _random_fix(rng, fix_id, rng.choice(balls)) for fix_id in range(120)
    ]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return {
        **tables,
        "people": [
            {"identifier": id_, **_random_register_record(rng)}
            for id_ in [*PEOPLE[2:], *"uvwxyz#"]
        ],
        "match_files": [_random_match_file(rng, file_id) for file_id in range(-3, 90)],
    }


def _generate_stored_tables(rng):
    table_names = ["match", "roster", "delivery", "wickets", "extras", "fielders"]
    tables = {f"db_{name}": [] for name in table_names}
    for season, match_number in itertools.product(SEASONS, MATCH_NUMBERS):
        match_key = {"season": season, "match_number": match_number}
        teams = rng.sample(TEAMS, 3)
        if rng.random() < 0.9:
            tables["db_match"].append(
                {**match_key, **_random_match_summary(rng, teams)}
            )
        for name in rng.sample(NAMES, rng.randrange(len(NAMES))):
            roster_entry = {"player_id": rng.choice(PEOPLE), "team": rng.choice(teams)}
            tables["db_roster"].append({**match_key, "name": name, **roster_entry})
        for team in teams[: rng.choice([0, 1, 2, 2, 2, 2, 3])]:
            _add_innings(rng, tables, {**match_key, "team_batting": team})
    return tables


def _random_match_summary(rng, teams):
    first_team, second_team, other_team = teams
    start_date = date(2019, 12, 29) + timedelta(rng.choice([0, 0, 1, 6, 7, 27, 28]))
    return {
        "city": rng.choice([None, "", " ", "Alton", "ALTON ", " Éze", "éze"]),
        "start_date": rng.choice([start_date] * 9 + [None]),
        "winner": rng.choice(
            [first_team, second_team] * 3 + [other_team, "tie", "no result", None]
        ),
        "batting_first": rng.choice([first_team] * 9 + [None]),
        "chasing": rng.choice([second_team] * 9 + [first_team, None]),
        "eliminator": rng.choice([None] * 6 + [second_team]),
        "target_overs": rng.choice([20.0, 20.0, 12.3, 2.1, None]),
        "target_runs": rng.choice([20, 60, 150, 150, None]),
    }


def _add_innings(rng, tables, innings_key):
    players = rng.sample(PEOPLE, rng.randint(1, 5))
    for over in rng.sample(range(20), rng.randint(1, 10)):
        for number in rng.sample(range(11), 7):
            ball_key = {**innings_key, "over": over, "number": number}
            if rng.random() < 0.93:
                tables["db_delivery"].append(
                    {**ball_key, **_random_ball(rng, players), "match_id": "old"}
                )
            if rng.random() < 0.25:
                extras = {kind: rng.choice([0, 0, 1, 5]) for kind in EXTRA_KINDS}
                tables["db_extras"].append({**ball_key, **extras})
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                wicket = {
                    "player_out": rng.choice(players + PEOPLE),
                    "type": rng.choice(KINDS),
                }
                tables["db_wickets"].append({**ball_key, **wicket})
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                tables["db_fielders"].append(
                    {**ball_key, "id": rng.choice([*PEOPLE, "sub"])}
                )


def _random_ball(rng, players):
    runs = rng.choice([0, 0, 1, 4, 6, 6])
    extras = rng.choice([0, 0, 0, 1])
    return {
        **{role: rng.choice(players) for role in ("batter", "bowler", "non_striker")},
        "runs": runs,
        "extras": extras,
        "total_runs": runs + rng.choice([extras] * 5 + [2]),
        "wickets": rng.choice([0] * 8 + [1, 2]),
    }


def _random_fix(rng, fix_id, ball):
    over_key = {
        name: ball[name] for name in ("season", "match_number", "team_batting", "over")
    }
    values = {
        name: _maybe_null(rng, value)
        for name, value in _random_ball(rng, PEOPLE).items()
    }
    return {
        **over_key,
        **values,
        "number": rng.choice([ball["number"], ball["number"], 0]),
        "fix_id": fix_id,
        "fixed_at": timestamp_at(rng.randrange(3)),
        "deleted": rng.random() < 0.3,
    }


def _random_register_record(rng):
    return {column: rng.choice(TEXTS) for column in ("name", "external_key", "notes")}


def _random_register_change(rng, change_id):
    return {
        **_random_register_record(rng),
        "name": rng.choice([None, "", "A"]),
        "change_id": change_id,
        "changed_at": timestamp_at(rng.randrange(8) * 12 * 3600),
        "identifier": rng.choice(PEOPLE),
        "deleted": rng.random() < 0.3,
        "merged_into": rng.choice([*PEOPLE, "gone", None, None]),
    }


def _random_message(rng, event_id):
    bowled_seconds = rng.randrange(200) * 150 + rng.choice([0, 0, 0.000001])
    wicket = {
        "kind": _maybe_null(rng, rng.choice(KINDS)),
        "player_out": _maybe_null(rng, "x"),
    }
    return {
        **{role: _maybe_null(rng, rng.choice(PEOPLE)) for role in ("batter", "bowler")},
        "non_striker": "only waits",
        "event_id": 2**60 + event_id,
        "bowled_at": timestamp_at(bowled_seconds),
        "sent_at": timestamp_at(
            rng.choice([bowled_seconds + 600, bowled_seconds + 600.5, 40_000, 0])
        ),
        "season": rng.choice(SEASONS[-2:]),
        "match_number": rng.choice(MATCH_NUMBERS[:3]),
        "innings": rng.choice([-1, 0, 0, 0, 1, 1, 2]),
        "team_batting": rng.choice(TEAMS),
        "over": rng.randrange(3),
        "number": rng.randrange(-1, 9),
        "runs": _maybe_null(
            rng, {"batter": _maybe_null(rng, 4), "total": _maybe_null(rng, 5)}
        ),
        "extras": _maybe_null(
            rng, {kind: rng.choice([None, 0, 2]) for kind in EXTRA_KINDS}
        ),
        "wickets": rng.choice([None, None, [], [wicket], [wicket, wicket], [None]]),
    }


def _random_match_file(rng, file_id):
    document = _random_document(rng)
    if rng.random() < 0.5:
        _corrupt_random_value(rng, document)
    body = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    # Deliberately corrupt a small fraction of the bodies.
    body = rng.choice(
        [body] * 40 + [None, "", body[:-9], body + "x", f"[{body}]", body * 2]
    )
    return {
        "file_id": file_id,
        "file_name": rng.choice(
            ["a.json", "B.json", "_é/1%+.json", ".json"] * 5 + ["a.JSON"]
        ),
        "received_at": timestamp_at(rng.randrange(3)),
        "body": body,
    }


def _random_document(rng):
    teams = rng.sample(TEAMS, 2)
    match_number = rng.choice([None, None, 1, "1", "", 10])
    return {
        "info": {
            "season": rng.choice([2019, *SEASONS]),
            "event": {
                "match_number": match_number,
                "stage": rng.choice([None, "Final"]),
            },
            "city": rng.choice(TEXTS),
            "dates": rng.choice(
                [None, [], ["2026-04-04", "2026-04-01"], ["2026-04-02"]]
            ),
            "outcome": {
                "winner": _maybe_null(rng, teams[0]),
                "result": _maybe_null(rng, "tie"),
            },
            "players": {team: rng.choices([*NAMES, "Stranger"], k=6) for team in teams},
            "registry": {"people": {name: rng.choice(PEOPLE) for name in NAMES}},
        },
        "innings": [
            {
                "team": team,
                "target": {"overs": rng.choice([20, 12.3]), "runs": 9},
                "overs": [
                    {
                        "over": over,
                        "deliveries": [_random_delivery(rng) for _ in range(over % 4)],
                    }
                    for over in rng.sample(range(7), 3)
                ],
            }
            for team in (teams * 2)[: rng.choice([0, 1, 2, 2, 2, 4])]
        ],
    }


def _random_delivery(rng):
    wicket = {
        "kind": rng.choice(KINDS),
        "player_out": rng.choice(NAMES),
        "fielders": _maybe_null(
            rng, [{"name": name} for name in rng.choices(NAMES[:2], k=2)]
        ),
    }
    return {
        **{role: rng.choice(NAMES) for role in ("batter", "bowler", "non_striker")},
        "runs": {
            "batter": rng.choice([0, 1, 4, 6]),
            "extras": 1,
            "total": rng.randrange(8),
        },
        "extras": _maybe_null(
            rng, dict.fromkeys(rng.sample(EXTRA_KINDS, rng.randrange(4)), 2)
        ),
        "wickets": rng.choice([None, None, [], [wicket], [wicket, dict(wicket)]]),
    }


def _corrupt_random_value(rng, container):
    """Replace one value, at a random depth, with null or a value of another type."""
    key = rng.choice(
        list(container) if isinstance(container, dict) else range(len(container))
    )
    if (
        container[key]
        and isinstance(container[key], (dict, list))
        and rng.random() < 0.9
    ):
        _corrupt_random_value(rng, container[key])
    else:
        container[key] = rng.choice([None, None, None, 3, 2.5, "Nobody", True, [], {}])


def _maybe_null(rng, value):
    return None if rng.random() < 0.2 else value
