"""Streaming feed jobs produce the same tables regardless of batching, restarts and replays."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorebox.plans.expected import expected_sql
from scorebox.sources.schemas import TABLE_SCHEMAS
from scorebox.sources.tables import read_table
from scorebox.streaming import feed
from scorebox.streaming.live_table import LiveTable
from scorebox.streaming.running import (
    split_by_arrival_time,
    read_parquet_stream,
    replay,
)
from tests.building import timestamp_at, frame, table
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows, settings
from tests.storing import unreadable

FEED_JOBS = {
    "stream_feed_to_delivery": lambda people: feed.deliveries(),
    "stream_live_score": lambda people: feed.build_scoreboard_job(),
    "stream_live_scorecards": feed.scorecards,
    "stream_feed_windows": lambda people: feed.build_traffic_job(),
    "stream_play_sessions": lambda people: feed.build_play_sessions_job(),
    "stream_wicket_aftermath": lambda people: feed.build_post_wicket_job(),
    "stream_feed_gaps": lambda people: feed.build_gap_detection_job(),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def send(spark, tmp_path):
    """Append messages to the source, run a job on all available input, and return its table."""
    source_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def process_messages(job, *messages):
        if messages:
            table(spark, "ball_feed", messages).write.mode("append").parquet(source_dir)
        stream = read_parquet_stream(spark, source_dir, TABLE_SCHEMAS["ball_feed"])
        job.start(stream, job_dir, availableNow=True).awaitTermination()
        return job.read(spark, job_dir)

    return process_messages


@pytest.mark.parametrize("name", FEED_JOBS)
def test_out_of_order_and_duplicate_messages_produce_same_table(
    spark, awkward_folder, tmp_path, name
):
    job = FEED_JOBS[name](read_table(spark, awkward_folder, "people"))
    older, newer = split_by_arrival_time(
        read_table(spark, awkward_folder, "ball_feed"), "sent_at", 2
    )
    duplicates = newer.where("number < 4")
    replay([newer, older.union(duplicates)], partial(job.start, folder=str(tmp_path)))
    expected = connect_duckdb(awkward_folder).sql(expected_sql(name)).to_arrow_table()
    assert_same_rows(job.read(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "name", ["stream_live_score", "stream_live_scorecards", "stream_wicket_aftermath"]
)
def test_live_ball_reports_do_not_use_python_workers(
    spark, awkward_folder, capsys, name
):
    job = FEED_JOBS[name](read_table(spark, awkward_folder, "people"))
    job.rows(job.changes(read_table(spark, awkward_folder, "ball_feed"))).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_correction_retracts_earlier_message(spark, send):
    job = feed.scorecards(table(spark, "people", [{"identifier": "c", "name": "C"}]))
    columns = ("player_id", "name", "runs_scored", "runs_conceded")
    initial = send(job, {"event_id": 1, "runs": {"batter": 6}})
    assert_same_rows(initial.select(*columns), [("a", None, 6, 0), ("p", None, 0, 6)])
    corrected = send(job, {"event_id": 2, "batter": "c", "runs": {"batter": 4}})
    assert_same_rows(corrected.select(*columns), [("c", "C", 4, 0), ("p", None, 0, 4)])


def test_late_events_split_then_close_sequence_gap(send):
    def send_and_get_gaps(*numbers):
        gaps = send(
            feed.build_gap_detection_job(),
            *[{"event_id": number, "number": number} for number in numbers],
        )
        return sorted(collect_rows(gaps.select("first_missing", "last_missing")))

    assert send_and_get_gaps(3) == [(0, 2)]
    assert send_and_get_gaps(1) == [(0, 0), (2, 2)]
    assert send_and_get_gaps(0, 2) == []


def test_late_event_at_ten_minute_gap_boundary_merges_sessions(send):
    job = feed.build_play_sessions_job()
    assert (
        send(
            job, {"event_id": 1}, {"event_id": 2, "bowled_at": timestamp_at(1200)}
        ).count()
        == 2
    )
    merged = send(
        job,
        {"event_id": 3, "bowled_at": timestamp_at(600), "sent_at": timestamp_at(10**7)},
    )
    assert collect_rows(merged.select("started_at", "ended_at", "messages")) == [
        (timestamp_at(0), timestamp_at(1200), 3)
    ]


def test_batch_replay_is_idempotent_after_crash_between_write_and_commit(
    send, monkeypatch
):
    job = feed.build_play_sessions_job()
    original_upsert = LiveTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("made-up crash")

    send(job, {"event_id": 1})
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(LiveTable, "upsert", upsert_then_fail)
        send(job, {"event_id": 2})
    assert collect_rows(send(job).select("messages")) == [(2,)]


def test_live_table_skips_files_older_than_last_compaction(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path), ["key"], merge_every=3)
    make_df = partial(frame, spark, columns="key STRING, value INT")
    live_table.upsert(0, make_df([("kept", 1), ("gone", 2), (None, 3), (None, 4)]))
    live_table.upsert(1, make_df([(None, 5)]))
    for _ in range(2):
        live_table.upsert(
            2, make_df([("new", 6)]), keys=frame(spark, [("gone",)], "key STRING")
        )
    for _ in range(2):
        live_table.upsert(3, make_df([("new", 7)]))
    (tmp_path / "000000000004-unfinished").mkdir()

    assert_same_rows(live_table.read(), [("kept", 1), (None, 5), ("new", 7)])
    assert {
        int(path.split("/")[-2][:12]) for path in live_table.read().inputFiles()
    } == {2, 3}


def test_live_table_compaction_limits_rewrites_and_preserves_deletes(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path), ["id"], merge_every=3)

    def insert_key_and_delete_old_odd_key(batch_id):
        inserted_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        live_table.upsert(
            batch_id,
            inserted_df,
            keys=inserted_df.selectExpr("id - 6 AS id").where("id % 2 = 1"),
        )

    for batch_id in range(15):
        insert_key_and_delete_old_odd_key(batch_id)
    assert spark.read.parquet(f"{tmp_path}/*").where("id = 0").count() == 3
    superseded_dirs = [Path(folder) for folder in live_table.superseded()]
    assert set(range(15)) - {int(folder.name[:12]) for folder in superseded_dirs} == {
        8,
        11,
        12,
        13,
        14,
    }
    with unreadable(
        path for folder in superseded_dirs for path in folder.glob("*.parquet")
    ):
        insert_key_and_delete_old_odd_key(14)
        assert_same_rows(
            live_table.read(), [(n,) for n in range(15) if n % 2 == 0 or n > 8]
        )


def test_live_table_resumes_from_directory_names_without_first_batch_id(
    spark, tmp_path
):
    for batch_id in (63, 64, 65):
        batch_df = spark.sql(
            f"SELECT {batch_id}L AS id, true AS is_row, {batch_id}L AS batch"
        )
        batch_df.write.parquet(str(tmp_path / f"{batch_id:012d}-abc"))
    live_table = LiveTable(spark, str(tmp_path), ["id"])
    live_table.upsert(79, spark.range(1))
    assert_same_rows(live_table.read(), [(0,), (64,), (65,)])
