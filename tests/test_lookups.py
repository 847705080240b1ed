"""Key lookups are exact regardless of Bloom filter false positives."""

import pytest

from scorebox.operators import lookups
from scorebox.scoring.balls import prefilter_deliveries, extras_with_balls
from tests.building import frame, table
from tests.comparing import assert_same_rows


@pytest.fixture(params=["fine", "clogged"])
def any_sieve(request, monkeypatch):
    """Run with the default Bloom filter and with a saturated one that passes every row."""
    if request.param == "clogged":
        monkeypatch.setattr(lookups, "_SLOT", f"{lookups._HASH_COLUMN} & 0")
        monkeypatch.setattr(lookups, "_MASK", "1L")


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_semi_and_anti_joins_split_rows_by_key(
    spark, any_sieve, monkeypatch, most_broadcast
):
    monkeypatch.setattr(lookups, "_MOST_BROADCAST_VALUES", most_broadcast)
    rows = [
        (name, number, 1) for name in ("a", "", None) for number in (None, -1, 0, 5, 5)
    ]
    keys = [("a", 5), ("a", 5), (None, None), ("", -1), ("z", 0)]
    source_df = frame(spark, rows, "`a.name` STRING, number INT, runs INT")
    keys_df = frame(spark, keys, "`a.name` STRING, number BIGINT")
    assert_same_rows(
        lookups.semi_join(source_df, keys_df), [row for row in rows if row[:2] in keys]
    )
    unmatched_rows = [row for row in rows if row[:2] not in keys]
    assert_same_rows(lookups.anti_join(source_df, keys_df), unmatched_rows)


def test_extras_join_keeps_only_matched_balls_including_empty_extras(spark, any_sieve):
    delivery = table(
        spark, "db_delivery", [{"number": number} for number in (0, 1, 1, 2)]
    )
    extras = table(
        spark, "db_extras", [{"number": 1, "wides": 2}, {"number": 2}, {"number": 3}]
    )
    joined = extras_with_balls(delivery, extras).select("number", "wides")
    assert_same_rows(joined, [(1, 2), (2, 0)])


def test_prefilter_has_few_false_positives_with_millions_of_keys(spark):
    def make_balls(start, end):
        innings_exprs = [
            "'2020' AS season",
            "'1' AS match_number",
            "'Reds' AS team_batting",
        ]
        return spark.range(start, end).selectExpr(
            *innings_exprs, "int(id) AS over", "0 AS number"
        )

    candidate_overs = (
        prefilter_deliveries(make_balls(0, 12_000_000), make_balls(-10_000, 1000))
        .toArrow()["over"]
        .to_numpy()
    )
    assert (candidate_overs >= 0).sum() == 1000
    assert (candidate_overs < 0).sum() < 300
