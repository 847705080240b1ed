"""Tests for match file validation rules. All malformed documents are synthetic test data."""

import json
from collections import defaultdict

import pytest

from scorebox.ingest.dataset import match_table, build_roster_table
from scorebox.ingest.revisions import find_changed_balls
from scorebox.ingest.validation import load_matches, find_violations
from tests.building import (
    ABSENT,
    timestamp_at,
    edit_document,
    make_match_file_rows,
    files,
    load_golden_document,
    table,
)
from tests.comparing import assert_same_rows

M1 = load_golden_document("m1")
M2 = load_golden_document("m2")
M1_JSON = json.dumps(M1)
BALL_PATH = "innings__0__overs__0__deliveries__0"
WICKET_PATH = "innings__0__overs__0__deliveries__4__wickets__0"
SUPER_OVER_BALL_PATH = "innings__2__overs__0__deliveries__0"


def m1_with(path, value):
    return edit_document(M1, **{path: value})


VALID = {
    "as given": M1,
    "indented and padded": f"\n {json.dumps(M1, indent=2)}\n\n",
    "null for an optional field": m1_with("info__city", None),
    "an unknown field of any type": m1_with("info__venue", {"a": [1]}),
    "names that look like other JSON": M1_JSON.replace('"A"', '"7"').replace(
        '"B"', '"true"'
    ),
    "an incomplete target in the first innings": m1_with("innings__0__target", {}),
    "a mistyped target in the first innings": m1_with(
        "innings__0__target", {"runs": "ten"}
    ),
    "text for the target of a super over": edit_document(M2, innings__2__target="none"),
    "a field named like the parser's mark": m1_with("body_digest", [1]),
    "an unknown name in a super over": edit_document(
        M2, **{f"{SUPER_OVER_BALL_PATH}__batter": "Z"}
    ),
    "an empty super over": edit_document(M2, innings__2={}),
}
UNREADABLE = {
    "no body": None,
    "an empty body": "",
    "cut off": M1_JSON[:-1],
    "JSON null": "null",
    "a list": f"[{M1_JSON}]",
    "two objects": M1_JSON + M1_JSON,
    "two objects and a comma": f"{M1_JSON},{M1_JSON}",
    "trailing text": M1_JSON + " x",
    "trailing brackets": M1_JSON + "]}",
    "a tail that opens another list": M1_JSON + '],"x":[',
    "a tail that closes everything": M1_JSON + '],"closed":true} junk',
    "a tail that starts the list again": M1_JSON + '],"entries":[{},' + M1_JSON,
    "text for the target": m1_with("innings__1__target", '{"overs": 20, "runs": 9}'),
    "text for the target's overs": m1_with("innings__1__target__overs", "20"),
    "a fraction for the target's runs": m1_with("innings__1__target__runs", 20.0),
    "target runs beyond 32 bits": m1_with("innings__1__target__runs", 2**31),
    "single quotes": M1_JSON.replace('"', "'"),
    "text for runs": m1_with(f"{BALL_PATH}__runs__batter", "4"),
    "a fraction for runs": m1_with(f"{BALL_PATH}__runs__batter", 4.5),
    "a number for a name": m1_with(f"{BALL_PATH}__batter", 7),
    "an object for a kind": m1_with(f"{WICKET_PATH}__kind", {}),
    "a boolean for a team": m1_with("innings__0__team", False),
    "a number for an id": m1_with("info__registry__people__A", 12345678),
    "a fraction for the season": m1_with("info__season", 2020.5),
    "text for a team sheet": m1_with("info__players__Reds", "A"),
    "a date that does not exist": m1_with("info__dates__1", "2020-02-30"),
    "a date in another form": m1_with("info__dates__0", "2020-4-1"),
    "a wrong type in a super over": edit_document(
        M2, **{f"{SUPER_OVER_BALL_PATH}__bowler": 1}
    ),
}
MISSING_FIELD = {
    "an empty object": "{}",
    "a null season": m1_with("info__season", None),
    "no event": m1_with("info__event", ABSENT),
    "no registry, so no name is unknown": m1_with("info__registry__people", ABSENT),
    "no innings": m1_with("innings", ABSENT),
    "no target": m1_with("innings__1__target", ABSENT),
    "no target runs": m1_with("innings__1__target__runs", ABSENT),
    "null target runs": m1_with("innings__1__target__runs", None),
    "a null delivery": m1_with(BALL_PATH, None),
    "no bowler": m1_with(f"{BALL_PATH}__bowler", ABSENT),
    "no fielder name": m1_with(f"{WICKET_PATH}__fielders__0__name", ABSENT),
}
UNKNOWN_NAME = {
    "a batter is not in the registry": m1_with("info__registry__people__A", ABSENT),
    "a fielder's id is null": m1_with("info__registry__people__Sub", None),
    "a name in another case": m1_with(f"{WICKET_PATH}__player_out", "b"),
}
DUPLICATE_BALL_KEY = {
    "one team bats twice": m1_with("innings__1__team", "Reds"),
    "an over comes twice": m1_with("innings__0__overs__1__over", 0),
}
CASES = [
    (label, body, rules)
    for rules, bodies in [
        (set(), VALID),
        ({"unreadable"}, UNREADABLE),
        ({"missing_field"}, MISSING_FIELD),
        ({"unknown_name"}, UNKNOWN_NAME),
        ({"repeated_ball_key"}, DUPLICATE_BALL_KEY),
        (
            {"missing_field", "unknown_name"},
            {
                "two rules": edit_document(
                    M1, info__outcome=ABSENT, info__registry__people={}
                )
            },
        ),
    ]
    for label, body in bodies.items()
]


@pytest.fixture(scope="module")
def found(spark):
    """Map each case label to its violation details by rule, excluding cross-file duplicates."""
    violations_df = find_violations(
        files(spark, *[body for _, body, _ in CASES], first_id=0)
    )
    details = defaultdict(dict)
    for row in violations_df.where("rule <> 'duplicate_match'").collect():
        details[CASES[row.file_id][0]][row.rule] = row.detail
    return details


@pytest.mark.parametrize(
    ("label", "rules"), [(label, rules) for label, _, rules in CASES]
)
def test_file_violates_exactly_the_expected_rules(found, label, rules):
    assert set(found[label]) == rules


def test_violation_details_identify_invalid_field_or_name(found):
    deliveries_path = "innings[0].overs[0].deliveries"
    assert found["a number for a name"] == {
        "unreadable": f"{deliveries_path}[0].batter"
    }
    assert found["no fielder name"] == {
        "missing_field": f"{deliveries_path}[4].wickets[0].fielders[0].name"
    }
    assert found["a fielder's id is null"] == {"unknown_name": "Sub"}


def test_selects_latest_valid_file_with_highest_id_as_tiebreaker(spark):
    valid_documents = [
        m1_with("info__city", city) for city in ("tied", "current", "earlier")
    ]
    rows = make_match_file_rows([*valid_documents, MISSING_FIELD["no target"]])
    for row, seconds in zip(rows, (5, 5, 1, 9)):
        row["received_at"] = timestamp_at(seconds)
    matches_df = load_matches(table(spark, "match_files", rows))
    assert_same_rows(matches_df.select("file_id", "city"), [(2, "current")])


def test_computes_stats_when_match_number_is_missing(spark):
    matches_df = load_matches(files(spark, m1_with("info__event", {})))
    opener_df = match_table(matches_df, "player_match").where("name = 'A'")
    assert_same_rows(
        opener_df.select("match_number", "runs_scored", "position"), [(None, 15, 1)]
    )
    assert match_table(matches_df, "delivery").first().match_id == "2020 None"


def test_duplicate_registry_name_resolves_to_last_id(spark):
    duplicate_key_json = M1_JSON.replace('"A": "a"', '"A": "overridden", "A": "a"')
    roster_df = build_roster_table(load_matches(files(spark, duplicate_key_json)))
    assert_same_rows(roster_df.where("name = 'A'").select("player_id"), [("a",)])


def test_revision_is_compared_with_previous_version(spark):
    removed_ball_path = "innings__1__overs__0__deliveries__4"
    revised_document = edit_document(
        M1, **{f"{BALL_PATH}__runs__batter": 3, removed_ball_path: ABSENT}
    )
    versions_df = files(
        spark,
        m1_with("innings", []),
        M1,
        revised_document,
        M2,
        json.dumps(M2, indent=1),
    )
    assert_same_rows(
        find_changed_balls(versions_df).drop("season", "match_number"),
        [
            ("Reds", 0, 0, "changed", 2, 3, "a", "a", 4, 3),
            ("Blues", 0, 4, "removed", 2, 3, "q", None, 0, None),
        ],
    )
