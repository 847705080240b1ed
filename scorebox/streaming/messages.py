"""Resolve the latest feed message for each ball.

A correction is a new message for the same ball. The latest message is chosen by send time, with
ties broken by the highest event ID, regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.functions.numbers import coalesce_zero
from scorebox.ingest.documents import REGULATION_INNINGS
from scorebox.keys import BALL_ORDER, FEED_BALL_KEY, FEED_INNINGS_KEY
from scorebox.scoring.balls import BALL_PLAYERS

MESSAGE_VERSION_COLUMNS = ("sent_at", "event_id")
_PAYLOAD_COLUMNS = (
    "bowled_at",
    "team_batting",
    *BALL_PLAYERS,
    "runs",
    "extras",
    "wickets",
)


def exclude_super_overs(feed: DataFrame) -> DataFrame:
    """Filter the feed to messages from the first two innings."""
    return feed.where(F.col("innings").between(0, REGULATION_INNINGS - 1))


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return a stream of the latest message for each ball that appears in a micro-batch.

    State holds one message per ball. Partial aggregation collapses duplicates and corrections
    before the shuffle.
    """
    latest_message = F.max(F.struct(*MESSAGE_VERSION_COLUMNS, *_PAYLOAD_COLUMNS)).alias(
        "current"
    )
    return (
        feed.groupBy(*FEED_BALL_KEY)
        .agg(latest_message)
        .select(*FEED_BALL_KEY, "current.*")
    )


def current_deliveries(feed: DataFrame) -> DataFrame:
    """Return :func:`get_latest_messages` for the first two innings as delivery table rows."""
    return get_latest_messages(exclude_super_overs(feed)).select(
        *FEED_INNINGS_KEY,
        "team_batting",
        *BALL_ORDER,
        "event_id",
        *BALL_PLAYERS,
        F.col("runs.extras").alias("extras"),
        F.col("runs.batter").alias("runs"),
        F.col("runs.total").alias("total_runs"),
        coalesce_zero(F.array_size("wickets")).alias("wickets"),
        cricket.match_id().alias("match_id"),
    )


def messages_to_balls(messages_df: DataFrame) -> DataFrame:
    """Convert the latest messages to ball rows, defaulting missing counts to 0."""
    wickets = F.coalesce("wickets", F.array())
    return messages_df.select(
        *FEED_BALL_KEY,
        cricket.ball_sequence().alias("sequence"),
        "bowled_at",
        "team_batting",
        *BALL_PLAYERS,
        coalesce_zero("runs.batter").alias("runs"),
        coalesce_zero("runs.total").alias("total_runs"),
        coalesce_zero("extras.wides").alias("wides"),
        coalesce_zero("extras.noballs").alias("noballs"),
        F.array_size(wickets).alias("wickets"),
        F.arrays_zip(
            wickets["player_out"].alias("player_out"), wickets["kind"].alias("type")
        ).alias("dismissals"),
    )
