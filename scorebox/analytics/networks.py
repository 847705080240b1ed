"""Graph analytics on players linked by shared lineups and teams linked by fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.analytics.teams import get_team_fixtures
from scorebox.functions import cricket
from scorebox.functions.numbers import sum_if
from scorebox.keys import MATCH_KEY
from scorebox.operators import graphs
from scorebox.operators.relational import null_safe_join
from scorebox.sources.scratch import checkpoint_rows, materialize

MATCH_TEAM_KEY = (*MATCH_KEY, "team")

# A team that plays less than this share of its matches within its own league is a touring side.
TOURING_SHARE = 0.5


def teammate_pairs(roster: DataFrame, match: DataFrame) -> DataFrame:
    """Compute shared appearances, shared wins and Jaccard overlap for each pair of teammates.

    Pairs are only generated within a lineup (about eleven players), and identical lineups are
    aggregated first, so the cost is linear in the size of the roster.
    """
    lineups = roster.groupBy(*MATCH_TEAM_KEY).agg(
        F.sort_array(F.collect_set("player_id")).alias("line_up")
    )
    winners = match.select(
        *MATCH_KEY, cricket.match_winner().alias("victor")
    ).distinct()
    lineup_stats = checkpoint_rows(
        null_safe_join(lineups, winners, MATCH_KEY, "left")
        .groupBy("line_up")
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.col("team") == F.col("victor")).alias("wins"),
        )
    )
    lineup_players = lineup_stats.select(
        "*", F.posexplode("line_up").alias("slot", "player_a")
    )
    appearance_counts = materialize(
        lineup_players.groupBy("player_a").agg(F.sum("together").alias("caps"))
    )
    remaining_players = F.slice("line_up", F.col("slot") + 2, F.array_size("line_up"))
    union_size = F.col("caps_a") + F.col("caps_b") - F.col("together")
    return (
        lineup_players.withColumn("player_b", F.explode(remaining_players))
        .groupBy("player_a", "player_b")
        .agg(F.sum("together").alias("together"), F.sum("wins").alias("wins"))
        .join(appearance_counts.toDF("player_a", "caps_a"), "player_a")
        .join(appearance_counts.toDF("player_b", "caps_b"), "player_b")
        .withColumn("overlap", F.col("together") / union_size)
        .select("player_a", "player_b", "together", "wins", "overlap")
    )


def _build_memberships(roster: DataFrame) -> DataFrame:
    return (
        roster.select("player_id", F.struct(*MATCH_TEAM_KEY))
        .toDF("node", "group")
        .distinct()
    )


def teammate_components(roster: DataFrame) -> DataFrame:
    """Find each player's connected component in the teammate graph, labelled by its smallest ID."""
    memberships = _build_memberships(roster)
    # Linking every player to one hub per lineup yields the same components as linking all pairs.
    hubs = memberships.groupBy("group").agg(F.min("node").alias("a"))
    edges = (
        memberships.join(hubs, "group").select("a", F.col("node").alias("b")).distinct()
    )
    labels = graphs.connected_components(materialize(edges))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return null_safe_join(labels, sizes, ["component"]).select(
        F.col("node").alias("player_id"), "component", "component_size"
    )


def teammate_distance(roster: DataFrame) -> DataFrame:
    """Compute degrees of separation from the player with the most matches; null if unreachable."""
    memberships = materialize(_build_memberships(roster))
    appearances = memberships.select(
        "node", "group.season", "group.match_number"
    ).distinct()
    players = materialize(appearances.groupBy("node").count())
    source = players.orderBy(F.desc("count"), "node").limit(1).select("node")
    distances = graphs.distances_through_groups(memberships, source)
    return players.join(distances, "node", "left").select(
        F.col("node").alias("player_id"), source.scalar().alias("source"), "distance"
    )


def detect_leagues(match: DataFrame) -> DataFrame:
    """Group teams into leagues using community detection on the fixture graph.

    Returns one row per team that has played another, with its ``league`` (labelled by the smallest
    team name), the league size, matches played, the fraction played within its own league
    (``league_share``), and a ``touring`` flag derived from that fraction.
    """
    fixture_counts = materialize(
        get_team_fixtures(match).groupBy("team", "opponent").count()
    )
    labels = graphs.communities(fixture_counts.toDF("node", "neighbour", "weight"))
    league_aggs = (F.min("node").alias("league"), F.count("*").alias("league_size"))
    leagues = materialize(labels.groupBy("label").agg(*league_aggs))
    is_same_league = F.col("label") == F.col("opponent_label")
    return (
        fixture_counts.join(labels.toDF("team", "label"), "team")
        .join(labels.toDF("opponent", "opponent_label"), "opponent")
        .groupBy("team", "label")
        .agg(
            F.sum("count").alias("played"),
            (sum_if(is_same_league, F.col("count")) / F.sum("count")).alias(
                "league_share"
            ),
        )
        .join(leagues, "label")
        .select("team", "league", "league_size", "played", "league_share")
        .withColumn("touring", F.col("league_share") < TOURING_SHARE)
    )
