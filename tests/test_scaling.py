"""Check that query plans and task distribution scale to large, skewed inputs."""

import json
import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scorebox.analytics import innings, players, timelines
from scorebox.ingest.dataset import match_table
from scorebox.ingest.documents import parse_documents
from scorebox.ingest.validation import FILE_VERSION, StagedFiles
from scorebox.keys import MATCH_KEY
from scorebox.operators.relational import null_safe_join, get_latest_records
from scorebox.plans.catalogue import discover_jobs
from scorebox.sources import scratch
from scorebox.sources.tables import read_table, read_tables
from scorebox.warehouse import register
from tests.building import table
from tests.comparing import collect_rows, settings

TASK_END = b'{"Event":"SparkListenerTaskEnd"'


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate a large input."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, large_input_conf):
        yield


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def busiest_task(spark, event_log_folder):
    """Build and run a DataFrame, and return the maximum shuffle records read by any task."""
    [log_file] = event_log_folder.glob("local-*")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def measure_max_shuffle_records(build_df):
        wait_for_events()
        with log_file.open("rb") as log:
            log.seek(0, os.SEEK_END)
            build_df().write.format("noop").mode("overwrite").save()
            wait_for_events()
            tasks = [
                json.loads(line)["Task Metrics"]
                for line in log
                if line.startswith(TASK_END)
            ]
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    return measure_max_shuffle_records


@pytest.mark.parametrize(
    "job",
    [
        "match_table",
        "match_roster",
        "delivery_table",
        "wicket_table",
        "file_revision_diff",
    ],
)
def test_documents_are_read_once_and_shuffled_once(spark, sample_folder, capsys, job):
    plan = capture_plan(discover_jobs()[job](spark, sample_folder), capsys)
    assert operators(plan).count("Scan") == operators(plan).count("Exchange") == 1
    # The second from_json is a validation step that runs only on potentially invalid files.
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("innings_totals", 2),
        ("partnerships", 2),
        ("batting_order", 2),
        ("wicket_streaks", 2),
    ],
)
def test_ball_reports_limit_shuffles_and_avoid_python_udfs_and_joins(
    spark, sample_folder, capsys, job, shuffles
):
    plan_operators = operators(
        capture_plan(discover_jobs()[job](spark, sample_folder), capsys)
    )
    assert plan_operators.count("Exchange") == shuffles
    assert not [
        name
        for name in plan_operators
        if re.search("Python|Pandas|Join|Cartesian", name)
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder, capsys):
    plan = capture_plan(
        discover_jobs()["bowler_workload"](spark, sample_folder), capsys
    )
    assert set(
        re.findall(r"ReadSchema: struct<season:string,match_number:string,(.*)>", plan)
    ) == {
        "team_batting:string,over:int,number:int,bowler:string",
        "start_date:date",
    }
    assert "PushedFilters: [IsNotNull(start_date)]" in plan


def test_match_table_and_rejections_prune_delivery_fields(spark, sample_folder, capsys):
    staged = StagedFiles.of(
        parse_documents(read_table(spark, sample_folder, "match_files"))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert "deliveries:" in capture_plan(
            match_table(staged.current(), "delivery"), capsys
        )
        for df in (match_table(staged.current(), "match"), staged.rejected()):
            assert "innings:" not in capture_plan(df, capsys)


def test_runs_scored_reads_only_roster_and_deliveries(spark, sample_folder):
    input_files = discover_jobs()["runs_scored"](spark, sample_folder).inputFiles()
    assert sorted(map(os.path.basename, input_files)) == [
        "db_delivery.parquet",
        "db_roster.parquet",
    ]


def test_prepartitioned_edges_are_not_reshuffled(spark, busiest_task):
    edges = scratch.materialize(
        spark.range(160_000).selectExpr("id % 100 AS node", "id % 7 AS target")
    )
    nodes = spark.range(100).toDF("node")
    with scratch.partitioned(edges, "node") as edges_by_node:
        assert (
            busiest_task(
                lambda: edges_by_node.join(nodes, "node").groupBy("target").count()
            )
            < 200
        )


def test_duplicate_deliveries_do_not_cause_shuffle_skew(
    spark, sample_folder, busiest_task
):
    delivery, extras = read_tables(spark, sample_folder, "db_delivery", "db_extras")
    ball_literals = [F.lit(value) for value in delivery.first()]
    skewed_df = delivery.union(spark.range(200_000).select(*ball_literals))
    assert (
        busiest_task(lambda: innings.compute_innings_totals(skewed_df, extras)) < 1000
    )


def test_match_versions_do_not_cause_shuffle_skew(spark, busiest_task):
    versions = spark.range(200_000).selectExpr(
        "string(id DIV 150000) AS season",
        "'1' AS match_number",
        "id AS file_id",
        "-id received_at",
    )
    assert (
        busiest_task(lambda: get_latest_records(versions, MATCH_KEY, FILE_VERSION))
        < 100
    )


@pytest.mark.parametrize("report", ["form", "stints", "streaks", "matchups"])
def test_hot_player_or_team_key_is_split_across_tasks(
    spark, sample_folder, busiest_task, report
):
    num_rows = 60_000
    skewed_df = spark.range(num_rows).selectExpr(
        "'2020' AS season",
        "string(id) AS match_number",
        "DATE'2020-01-01' AS start_date",
        "string(id DIV 9) AS chasing",
        *[
            f"'hot' AS {name}"
            for name in ("team", "team_batting", "batting_first", "winner")
        ],
        *[
            f"'hot' AS {name}"
            for name in ("player_id", "batter", "bowler", "eliminator")
        ],
        *[f"1 AS `{name}`" for name in ("over", "number", "runs")],
    )
    detail_tables = [
        read_table(spark, sample_folder, name) for name in ("db_extras", "db_wickets")
    ]
    build_report = {
        "form": lambda: timelines.batter_form(skewed_df, skewed_df),
        "stints": lambda: timelines.compute_team_stints(skewed_df, skewed_df),
        "streaks": lambda: timelines.find_win_streaks(skewed_df),
        "matchups": lambda: players.compute_matchups(skewed_df, *detail_tables),
    }[report]
    assert busiest_task(build_report) < num_rows / 2


def test_join_with_own_aggregate_uses_aqe_skew_handling(spark, capsys):
    skewed_df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_thresholds):
        assert len(joined.collect()) == 60_000
    assert "skew=true" in capture_plan(joined, capsys)


def test_placeholder_names_are_counted_without_join_explosion(spark):
    num_players = 30_000
    roster = spark.range(num_players).selectExpr(
        "'2020' AS season",
        "string(id) AS match_number",
        "string(id) AS player_id",
        "explode(array('Unknown', 'Unnamed')) AS name",
    )
    coverage = register.compute_register_coverage(table(spark, "people", []), roster)
    assert collect_rows(coverage.groupBy("namesakes").count()) == [
        (num_players - 1, num_players)
    ]


def test_namesake_count_scales_linearly_with_placeholders_and_shared_names(
    spark, busiest_task
):
    num_players = 30_000
    roster = spark.range(num_players).selectExpr(
        "'2020' AS season",
        "'1' AS match_number",
        "string(id) AS player_id",
        "explode(array('Unknown', IF(id % 4 = 0, 'Unknown', 'Unnamed'), string(id DIV 2))) AS name",
    )
    coverage = register.compute_register_coverage(table(spark, "people", []), roster)
    assert busiest_task(lambda: coverage) < 2 * num_players
    assert collect_rows(coverage.groupBy("namesakes").count()) == [
        (num_players - 1, num_players)
    ]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, sample_folder):
    indexed_df = discover_jobs()["row_index"](spark, sample_folder)
    before = sorted(collect_rows(indexed_df))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collect_rows(indexed_df)) == before


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    context.setCheckpointDir = pytest.fail
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
