"""Streaming jobs that run over recorded input.

The full input is replayed in batches, in arrival order. The stream stops after each batch and
resumes from its checkpoint. The result is the stored output after the final batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.keys import MATCH_KEY
from scorebox.operators.relational import null_safe_join
from scorebox.plans import _inputs
from scorebox.sources.scratch import new_scratch_path
from scorebox.sources.tables import read_table
from scorebox.streaming import feed, match_files
from scorebox.streaming.running import split_by_arrival_time, replay
from scorebox.warehouse import inventory


def _replay_feed(spark: SparkSession, data_dir: str, job: feed.FeedJob) -> DataFrame:
    work_dir = new_scratch_path(spark, "live")
    feed_df = read_table(spark, data_dir, "ball_feed")
    replay(
        split_by_arrival_time(feed_df, "sent_at"), partial(job.start, folder=work_dir)
    )
    return job.read(spark, work_dir)


def stream_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest match files as they arrive and return each match's current file and row counts."""
    database = _inputs.create_database(spark)
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "match_files"), "received_at"
    )
    replay(batches, partial(match_files.start_loading, database=database))
    current_files_df = database.table(match_files.LOADED_FILES).select(
        *MATCH_KEY, "file_id"
    )
    summary_df = inventory.summarize_match_tables(
        database.tables(*MATCH_TABLES), MATCH_KEY
    ).drop("match_count")
    return null_safe_join(current_files_df, summary_df, MATCH_KEY)


def stream_feed_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery table from the live feed, applying corrections and ignoring duplicates."""
    return _replay_feed(spark, data_dir, feed.deliveries())


def stream_live_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live scoreboard per innings, applying scorers' corrections to earlier balls."""
    return _replay_feed(spark, data_dir, feed.build_scoreboard_job())


def stream_live_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live batting and bowling figures per match and player, with names from the register."""
    return _replay_feed(
        spark, data_dir, feed.scorecards(read_table(spark, data_dir, "people"))
    )


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, late messages and maximum delay in 30-minute windows sliding by 10 minutes."""
    return _replay_feed(spark, data_dir, feed.build_traffic_job())


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into periods of play separated by innings breaks and rain delays."""
    return _replay_feed(spark, data_dir, feed.build_play_sessions_job())


def stream_wicket_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live wicket to the next five minutes of play to flag batting collapses."""
    return _replay_feed(spark, data_dir, feed.build_post_wicket_job())


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect balls missing from the feed so that scorers can be asked to resend them."""
    return _replay_feed(spark, data_dir, feed.build_gap_detection_job())
