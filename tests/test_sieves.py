"""Bloom filters add little driver overhead and stay selective as the key count grows."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from scorebox.plans.catalogue import discover_jobs
from tests.building import write_data_folder

DETAIL_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic matches with a wide and a dismissal on every ball."""
    balls = [
        {"match_number": str(match), "over": over, "number": number}
        for match, over, number in product(
            range(DETAIL_ROW_COUNT // 120), range(20), range(6)
        )
    ]
    tables = {
        "db_delivery": balls,
        "db_extras": [{**ball, "wides": 1} for ball in balls],
        "db_wickets": balls,
        "db_fielders": [{**balls[0], "id": "p"}],
    }
    return write_data_folder(tmp_path_factory.mktemp("many details"), tables)


@pytest.mark.parametrize(
    "job",
    [
        "filter_illegal_balls",
        "join_delivery_extras",
        "join_delivery_wickets",
        "player_pagerank",
        "dismissal_profile",
        "filter_bowler_wickets",
    ],
)
def test_job_broadcasts_compact_bloom_filter_instead_of_key_rows(
    spark, folder, monkeypatch, job
):
    broadcast_tables = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_tables.append(df.toArrow()) or original_broadcast(df),
    )
    assert discover_jobs()[job](spark, folder).count() > 0
    assert 0 < sum(map(len, broadcast_tables)) < DETAIL_ROW_COUNT / 100
    assert (
        sum(arrow_table.nbytes for arrow_table in broadcast_tables)
        < 2 * DETAIL_ROW_COUNT
    )
