"""Streaming jobs that incrementally maintain tables from the live ball feed.

Scorers send corrections days after a match, so these jobs set no watermark and never drop late
data. Each is a :class:`FeedJob`: a stateful stream that emits the changed keys, and a batch step
that transforms them into the rows to upsert.
"""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebox.analytics.players import with_name
from scorebox.functions import cricket
from scorebox.functions.cricket import BALLS_PER_OVER
from scorebox.functions.numbers import coalesce_zero, rate, sum_if
from scorebox.keys import FEED_BALL_KEY, FEED_INNINGS_KEY, MATCH_KEY
from scorebox.operators.relational import null_safe_join
from scorebox.scoring.scorecards import aggregate_player_figures
from scorebox.sources.scratch import materialize, temporary_folder
from scorebox.streaming import messages
from scorebox.streaming.live_table import LiveTable
from scorebox.streaming.running import start_stream
from scorebox.streaming.state import (
    reduce_groups_with_state,
    explode_groups,
    deduplicate_stream,
)

RECENT_BALLS = 12
LATE_AFTER_SECONDS = 600
POST_WICKET_SECONDS = 300
SESSION_GAP_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_MATCH_BUCKETS = 4096


@dataclass(frozen=True)
class FeedJob:
    """A streaming job that maintains one table.

    Attributes:
        keys: The upsert key columns.
        changes: Transforms the feed into an update-mode stream with one row per changed key.
        rows: Transforms a micro-batch of changes into zero or more replacement rows per key. By
            default the changes are upserted as they are.
        on_read: A transform applied to the stored rows at read time, for lookups against a large
            table that would be too expensive to repeat for every micro-batch.
    """

    keys: Sequence[str]
    changes: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame] | None = None
    on_read: Callable[[DataFrame], DataFrame] | None = None

    def start(self, feed: DataFrame, folder: str, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, storing its table and checkpoint under ``folder``."""
        spark = feed.sparkSession
        update_writer = self.changes(feed).writeStream.outputMode("update")
        writer = update_writer.foreachBatch(partial(self._publish, spark, folder))
        return start_stream(
            spark, writer, posixpath.join(folder, "progress"), **trigger
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the job's table under ``folder``, as of the last completed micro-batch."""
        stored = self._table(spark, folder).read()
        return self.on_read(stored) if self.on_read else stored

    def _table(self, spark: SparkSession, folder: str) -> LiveTable:
        return LiveTable(spark, posixpath.join(folder, "table"), self.keys)

    def _publish(
        self, spark: SparkSession, folder: str, batch_df: DataFrame, batch_id: int
    ) -> None:
        table = self._table(spark, folder)
        if self.rows is None:
            table.upsert(batch_id, batch_df)
            return
        with temporary_folder(spark, "batch") as scratch_dir:
            batch_df = materialize(batch_df, scratch_dir)
            groups = self._whole_groups(spark, folder, batch_df, batch_id)
            table.upsert(
                batch_id, self.rows(groups), batch_df.select(*self.keys).distinct()
            )

    def _whole_groups(
        self, spark: SparkSession, folder: str, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the input to ``rows``. By default each change already has all data for its key."""
        return batch_df


class _BallReportJob(FeedJob):
    """A job whose changes are individual balls, but whose ``rows`` needs every ball for a key.

    The latest version of each ball is stored in a second table, sorted by a hash bucket of the
    match key. Each micro-batch reads only the affected buckets and recomputes only the affected keys.
    """

    def _whole_groups(
        self, spark: SparkSession, folder: str, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        balls_table = LiveTable(
            spark, posixpath.join(folder, "balls"), ("bucket", *FEED_BALL_KEY)
        )
        bucketed = batch_df.withColumn(
            "bucket", F.pmod(F.xxhash64(*MATCH_KEY), _MATCH_BUCKETS)
        )
        balls_table.upsert(batch_id, bucketed)
        (affected_buckets,) = bucketed.agg(F.collect_set("bucket")).first()
        candidates = balls_table.read().where(F.col("bucket").isin(affected_buckets))
        return null_safe_join(
            candidates, batch_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )


def deliveries() -> FeedJob:
    """Build a job for the delivery table of the first two innings, from each ball's latest message."""
    return FeedJob(FEED_BALL_KEY, messages.current_deliveries)


def _build_ball_report_job(
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    super_overs: bool = False,
) -> FeedJob:
    """Build a job that recomputes a report per changed group, so corrections need no retractions."""

    def get_changes(feed: DataFrame) -> DataFrame:
        filtered_feed = feed if super_overs else messages.exclude_super_overs(feed)
        return messages.get_latest_messages(filtered_feed)

    return _BallReportJob(
        keys,
        get_changes,
        lambda latest: build_report(messages.messages_to_balls(latest)),
    )


def build_scoreboard_job() -> FeedJob:
    """Build a job for each innings' last ball, score, recent runs, wickets and run rate."""

    def build_report(balls: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*FEED_INNINGS_KEY).orderBy(
            F.desc("sequence")
        )
        return (
            balls.withColumn(
                "is_recent", F.row_number().over(recency_window) <= RECENT_BALLS
            )
            .groupBy(*FEED_INNINGS_KEY)
            .agg(
                F.max_by("team_batting", "sequence").alias("team_batting"),
                F.max("over").alias("last_over"),
                F.max_by("number", "sequence").alias("last_number"),
                F.sum("total_runs").alias("score"),
                sum_if(F.col("is_recent"), F.col("total_runs")).alias("recent_runs"),
                F.sum("wickets").alias("wickets"),
                F.count_if(cricket.is_legal()).alias("legal_balls"),
            )
            .withColumn("run_rate", rate("score", "legal_balls", per=BALLS_PER_OVER))
        )

    return _build_ball_report_job(FEED_INNINGS_KEY, build_report)


def scorecards(people: DataFrame) -> FeedJob:
    """Build a job for the figures and register name of every player who has faced or bowled."""
    figures = (
        "runs_scored",
        "balls_faced",
        "balls_delivered",
        "runs_conceded",
        "wickets",
    )

    def build_report(balls: DataFrame) -> DataFrame:
        active_players = aggregate_player_figures(balls, MATCH_KEY).where(
            "faced_or_bowled"
        )
        return active_players.select(*MATCH_KEY, "player_id", *figures)

    return replace(
        _build_ball_report_job(MATCH_KEY, build_report),
        on_read=lambda df: with_name(df, people),
    )


def build_post_wicket_job() -> FeedJob:
    """Build a job for an innings' balls, runs and wickets in the five minutes after each wicket."""

    def build_report(balls: DataFrame) -> DataFrame:
        post_wicket_window = (
            Window.partitionBy(*FEED_INNINGS_KEY)
            .orderBy(F.unix_micros("bowled_at"))
            .rangeBetween(1, POST_WICKET_SECONDS * _MICROS_PER_SECOND)
        )
        post_wicket_metrics = {
            "next_balls": F.count("*").over(post_wicket_window),
            "next_runs": coalesce_zero(F.sum("total_runs").over(post_wicket_window)),
            "next_wickets": coalesce_zero(F.sum("wickets").over(post_wicket_window)),
        }
        wickets = balls.withColumns(post_wicket_metrics).where("wickets > 0")
        return wickets.select(*FEED_BALL_KEY, "bowled_at", *post_wicket_metrics)

    return _build_ball_report_job(FEED_INNINGS_KEY, build_report, super_overs=True)


def build_gap_detection_job() -> FeedJob:
    """Build a job that finds ranges of missing ball numbers below the highest seen in each over."""
    over_key = (*FEED_INNINGS_KEY, "over")

    def collect_ball_numbers(feed: DataFrame) -> DataFrame:
        numbers = F.sort_array(F.collect_set("number")).alias("numbers")
        return feed.where("number >= 0").groupBy(*over_key).agg(numbers)

    def find_gaps(overs: DataFrame) -> DataFrame:
        expected_number = coalesce_zero(F.get("numbers", F.col("place") - 1) + 1)
        return (
            overs.select("*", F.posexplode("numbers").alias("place", "number"))
            .withColumns(
                {"first_missing": expected_number, "last_missing": F.col("number") - 1}
            )
            .where("first_missing <= last_missing")
            .select(*over_key, "first_missing", "last_missing")
        )

    return FeedJob(over_key, collect_ball_numbers, find_gaps)


def build_traffic_job(
    window_duration: str = "30 minutes", slide_duration: str = "10 minutes"
) -> FeedJob:
    """Build a job for total, wicket and late message counts and max delay per sliding event-time window."""

    def aggregate_windows(feed: DataFrame) -> DataFrame:
        bowled_at = F.unix_micros("bowled_at")
        events = feed.select(
            "event_id",
            bowled_at.alias("bowled_at"),
            ((F.unix_micros("sent_at") - bowled_at) / _MICROS_PER_SECOND).alias(
                "delay"
            ),
            (coalesce_zero(F.array_size("wickets")) > 0).alias("wicket"),
        )
        window = F.window(
            F.timestamp_micros("bowled_at"), window_duration, slide_duration
        )
        return (
            deduplicate_stream(events, "event_id")
            .groupBy(window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if("wicket").alias("wicket_messages"),
                F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_messages"),
                F.max("delay").alias("max_delay"),
            )
        )

    return FeedJob(["window_start"], aggregate_windows)


def build_play_sessions_job() -> FeedJob:
    """Build a job that sessionizes each match's play. A late message can merge two sessions."""

    def get_changes(feed: DataFrame) -> DataFrame:
        event_sessions = feed.select(
            "event_id",
            *MATCH_KEY,
            F.unix_micros("bowled_at").alias("started_at"),
            F.unix_micros("bowled_at").alias("ended_at"),
            F.lit(1).cast("long").alias("messages"),
            F.col("innings").alias("first_innings"),
            F.col("innings").alias("last_innings"),
        )
        deduplicated = deduplicate_stream(event_sessions, "event_id").drop("event_id")
        return reduce_groups_with_state(deduplicated, MATCH_KEY, _merge_sessions)

    def explode_sessions(matches: DataFrame) -> DataFrame:
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in ("started_at", "ended_at")
        }
        return explode_groups(matches, MATCH_KEY).withColumns(timestamp_cols)

    return FeedJob(MATCH_KEY, get_changes, explode_sessions)


def _merge_sessions(sessions: pd.DataFrame) -> pd.DataFrame:
    """Merge the sessions of a match that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    sessions = sessions.assign(
        match=sessions.groupby(list(MATCH_KEY), dropna=False).ngroup()
    )
    sessions = sessions.sort_values(["match", "started_at"])
    gap_cutoff = (
        sessions.groupby("match")["ended_at"].cummax()
        + SESSION_GAP_SECONDS * _MICROS_PER_SECOND
    )
    is_new_session = (sessions["match"].diff() != 0) | (
        sessions["started_at"] > gap_cutoff.shift(fill_value=0)
    )
    return sessions.groupby(is_new_session.cumsum()).agg(
        {
            **dict.fromkeys(MATCH_KEY, "first"),
            "started_at": "min",
            "ended_at": "max",
            "messages": "sum",
            "first_innings": "min",
            "last_innings": "max",
        }
    )
