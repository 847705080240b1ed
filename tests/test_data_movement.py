"""Jobs avoid unnecessary shuffles of the delivery table and keep task sizes bounded."""

import json
import os
import re
from itertools import product
from types import SimpleNamespace

import pytest

from scorebox.analytics.ratings import player_pagerank
from scorebox.operators.graphs import distances_through_groups
from scorebox.operators.numbering import with_row_index
from scorebox.plans.catalogue import discover_jobs
from scorebox.sources.scratch import materialize, saved_and_measured
from scorebox.sources.tables import read_table
from scorebox.streaming.match_files import LOADED_FILES
from tests.building import (
    make_match_file_rows,
    files,
    load_golden_document,
    table,
    write_data_folder,
)
from tests.comparing import collect_rows, settings

MATCHES = 96
TEAMS = ("Reds", "Blues")
OVERS = 20
NUMBERS = 6
BALL_COUNT = MATCHES * len(TEAMS) * OVERS * NUMBERS
TASK_END = b'{"Event":"SparkListenerTaskEnd"'


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic matches, each with one wide, one catch and one correction."""
    keys = [{"season": f"202{n % 4}", "match_number": str(n)} for n in range(MATCHES)]
    teams = {"batting_first": "Reds", "chasing": "Blues"}
    winners = ("Reds", "Blues", "tie")
    deliveries = [
        {**key, "team_batting": team, "over": over, "number": number}
        for key, team, over, number in product(
            keys, TEAMS, range(OVERS), range(NUMBERS)
        )
    ]
    tables = {
        "db_match": [
            {**key, **teams, "winner": winners[n % 3]} for n, key in enumerate(keys)
        ],
        "db_roster": [
            {**key, "name": player, "player_id": player}
            for key in keys
            for player in "abp"
        ],
        "db_delivery": deliveries + deliveries[:5],
        "db_extras": [{**key, "wides": 1} for key in keys],
        "db_wickets": keys,
        "db_fielders": [{**key, "id": "p"} for key in keys],
        "delivery_fixes": [
            {**key, "fix_id": n, "runs": 4} for n, key in enumerate(keys)
        ],
        "match_files": make_match_file_rows([load_golden_document()]),
    }
    return write_data_folder(tmp_path_factory.mktemp("many balls"), tables)


@pytest.fixture
def work(spark, event_log_folder):
    """Return a function that runs a DataFrame with auto-broadcast off and reports task row counts."""
    [log_file] = event_log_folder.glob("local-*")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def collect_task_metrics(build_df, partitions=4):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(partitions),
        }
        wait_for_events()
        with log_file.open("rb") as log, settings(spark, conf):
            log.seek(0, os.SEEK_END)
            build_df().write.format("noop").mode("overwrite").save()
            wait_for_events()
            tasks = [json.loads(line) for line in log if line.startswith(TASK_END)]
        tasks = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
        return SimpleNamespace(
            shuffled=sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
            most_received=max(
                task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
            ),
            most_scanned=max(task["Input Metrics"]["Records Read"] for task in tasks),
        )

    return collect_task_metrics


def find_non_prefilter_broadcasts(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        join
        for join in re.findall(r"Broadcast\w+Join.*", plan)
        if "_sieve_slot" not in join
    ]


@pytest.mark.parametrize(
    "job",
    [
        "bowler_extras",
        "filter_illegal_balls",
        "join_delivery_extras",
        "join_delivery_wickets",
        "dismissal_profile",
        "filter_bowler_wickets",
    ],
)
def test_delivery_detail_joins_avoid_full_shuffle_or_broadcast(
    spark, folder, work, job
):
    assert find_non_prefilter_broadcasts(discover_jobs()[job](spark, folder)) == []
    assert work(lambda: discover_jobs()[job](spark, folder)).shuffled < BALL_COUNT / 10


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("export_match_documents", 1),
        ("win_probability_added", 1),
        ("upsert_match_files", 1),
        ("player_pagerank", 0),
        ("audit_keys", 0),
        ("refresh_fixed_scorecards", 2),
        ("merge_delivery_fixes", 2),
        ("refresh_batting_totals", 2),
    ],
)
def test_deliveries_are_fully_shuffled_only_for_writes_or_sorts(
    spark, folder, work, job, shuffles
):
    assert (
        work(lambda: discover_jobs()[job](spark, folder)).shuffled
        < (shuffles + 0.75) * BALL_COUNT
    )


def make_dismissals(spark, batters):
    """Build synthetic tables where three bowlers dismiss each other and batters who take no wickets."""
    edges = [("p", "q"), ("q", "p"), ("q", "r"), ("r", "p")]
    edges += [(f"batter {n}", "pqr"[n % 3]) for n in range(batters)]
    deliveries = [
        {"over": n, "player_out": batter, "bowler": bowler}
        for n, (batter, bowler) in enumerate(edges)
    ]
    return [
        materialize(table(spark, name, deliveries))
        for name in ("db_delivery", "db_wickets")
    ]


def test_pagerank_does_not_shuffle_wicketless_players_every_iteration(spark, work):
    tables = make_dismissals(spark, batters=2000)
    assert work(lambda: player_pagerank(*tables)).shuffled < 10 * 2000


def test_pagerank_does_not_auto_broadcast_edges_or_scores(spark, monkeypatch):
    broadcasts_per_step = []

    def record_broadcasts(df, folder, **metrics):
        broadcasts_per_step.append(find_non_prefilter_broadcasts(df))
        return saved_and_measured(df, folder, **metrics)

    monkeypatch.setattr(
        "scorebox.operators.fixed_point.saved_and_measured", record_broadcasts
    )
    ranks_df = player_pagerank(*make_dismissals(spark, batters=3))
    assert broadcasts_per_step and not any(broadcasts_per_step)
    assert find_non_prefilter_broadcasts(ranks_df) == []


def test_rows_are_numbered_in_order_with_one_shuffle(spark, work):
    df = spark.range(5000).selectExpr("4999 - id AS place")
    assert work(lambda: with_row_index(df, ["place"])).shuffled < 5100
    assert sorted(collect_rows(with_row_index(df, ["place"], 7))) == [
        (n + 7, n) for n in range(5000)
    ]


def test_bfs_does_not_shuffle_all_members_at_every_level(spark, work):
    members_df = materialize(
        spark.range(20_000).selectExpr("id AS node", "id DIV 10 AS group")
    )
    sources_df = spark.range(1).toDF("node")
    assert (
        work(lambda: distances_through_groups(members_df, sources_df)).shuffled < 1000
    )


def test_fall_of_wickets_aggregates_across_multiple_tasks(spark, folder, work):
    metrics = work(
        lambda: discover_jobs()["fall_of_wickets"](spark, folder), partitions=1
    )
    assert metrics.most_received < BALL_COUNT / 2
