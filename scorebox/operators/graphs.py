"""Iterative graph algorithms built on joins and aggregations, with no limit on depth.

Every iteration is checkpointed to the shared scratch folder, so query plans stay short and a lost
executor costs at most one iteration. Only files that a result depends on are retained. Neighbour
lists are never collected: a high-degree node is only ever a skewed join key, which adaptive query
execution splits, or a grouping key that is partially aggregated before the shuffle.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.operators.lookups import split_by_bloom_filter
from scorebox.operators.relational import null_safe_join, union_all
from scorebox.sources.scratch import materialize, saved_and_measured, temporary_folder

_VOTE_SCALE = 10**9
# Abort label propagation after this many consecutive iterations without progress.
_FRUITLESS_SWEEPS = 100


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers, at most one per node, to their roots.

    Returns (node, end, hops), with null ``end`` and ``hops`` if the chain reaches a cycle. Uses
    pointer jumping, so a chain of n edges takes about log2(n) iterations.
    """
    with temporary_folder(pointers.sparkSession, "chains") as folder:
        return materialize(_find_roots(pointers, folder))


def _find_roots(pointers: DataFrame, folder: str) -> DataFrame:
    initial_state = pointers.selectExpr(
        "node", "target", "1L AS hops", "false AS settled"
    )
    state, unresolved_count = _checkpoint_chains(initial_state, folder)
    while unresolved_count:
        next_pointers = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "settled").alias("onward"),
        )
        updated_pointers = (
            state.where("NOT settled")
            .join(next_pointers, "target", "left")
            .select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + coalesce_zero("onward.hops")).alias("hops"),
                F.coalesce("onward.settled", F.lit(True)).alias("settled"),
            )
        )
        state, remaining_count = _checkpoint_chains(
            state.where("settled").union(updated_pointers), folder
        )
        # The shortest remaining acyclic chain always resolves, so no progress means only cycles remain.
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    is_resolved = F.col("settled")
    return state.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def _checkpoint_chains(state: DataFrame, folder: str) -> tuple[DataFrame, int]:
    state, metrics = saved_and_measured(
        state, folder, unsettled=F.count_if(~F.col("settled"))
    )
    return state, metrics["unsettled"]


def _checkpoint_and_count(
    df: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    df, metrics = saved_and_measured(df, folder, count=F.count("*"))
    return df, metrics["count"]


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected (a, b) edges with the smallest node in its component.

    Returns (node, component). Each iteration contracts every node into its smallest neighbour and
    keeps only the edges between the remaining nodes, which at least halves the active nodes every
    two iterations. ``links`` is read twice. Represent an isolated node with a self-loop.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    with temporary_folder(links.sparkSession, "components") as folder:
        active_edges, edge_count = _checkpoint_and_count(
            _deduplicate_edges(links), folder
        )
        while edge_count:
            min_neighbours = active_edges.groupBy(F.col("b").alias("node")).agg(
                F.min("a").alias("target")
            )
            merges = _find_roots(min_neighbours, folder)
            labels = relabel_nodes(labels, "component", merges)
            contracted_edges = relabel_nodes(
                relabel_nodes(active_edges, "a", merges), "b", merges
            )
            active_edges, edge_count = _checkpoint_and_count(
                _deduplicate_edges(contracted_edges), folder
            )
        return materialize(labels.select("node", "component"))


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.where("a <> b").distinct()


def relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``end`` using ``merges``, keeping unmatched values."""
    roots = merges.select(F.col("node").alias(column), "end")
    return (
        df.join(roots, column, "left")
        .withColumn(column, F.coalesce("end", column))
        .drop("end")
    )


def distances_through_groups(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search in which nodes in the same group are one hop apart.

    Takes (node, group) rows and the source nodes, and returns (node, distance) for reachable nodes.
    It traverses the bipartite node-group graph, so pairs within a group are never materialized.
    ``memberships`` is read twice per level, so pass a materialized table. Only that level's rows
    and a few Bloom filter false positives are shuffled.
    """
    frontier, frontier_size = _checkpoint_and_count(
        sources.select("node", F.lit(0).alias("distance"))
    )
    levels = [frontier]
    while frontier_size:
        groups = _expand_frontier(memberships, frontier.select("node"), "group")
        neighbours = _expand_frontier(memberships, groups, "node")
        # A neighbour of the frontier is unvisited, on the frontier or in the previous level.
        unvisited = neighbours.join(union_all(levels[-2:]), "node", "left_anti")
        frontier, frontier_size = _checkpoint_and_count(
            unvisited.withColumn("distance", F.lit(len(levels)))
        )
        levels.append(frontier)
    return union_all(levels)


def _expand_frontier(
    memberships: DataFrame, start: DataFrame, target_column: str
) -> DataFrame:
    candidates, _ = split_by_bloom_filter(memberships, start)
    return (
        candidates.join(start.hint("merge"), start.columns, "left_semi")
        .select(target_column)
        .distinct()
    )


def communities(links: DataFrame) -> DataFrame:
    """Detect communities by label propagation (Raghavan, Albert and Kumara, 2007).

    Takes materialized (node, neighbour, weight) rows, listing each edge in both directions, and
    returns (node, label). Nodes adopt their neighbours' highest-voted label until convergence.
    Each node has one vote, split across its edges, so a high-degree node cannot merge communities.
    Only converged labels are returned; raises ``ArithmeticError`` if they oscillate.
    """
    with temporary_folder(links.sparkSession, "communities") as folder:
        return materialize(_propagate_labels(links, folder))


def _propagate_labels(links: DataFrame, folder: str) -> DataFrame:
    weighted_degrees = links.groupBy("neighbour").agg(F.sum("weight").alias("strength"))
    # Integer sums are order-independent, which keeps ties independent of partitioning.
    scaled_vote = (
        (F.col("weight") / F.col("strength") * _VOTE_SCALE).cast("long").alias("vote")
    )
    votes = null_safe_join(links, weighted_degrees, ["neighbour"]).select(
        "node", "neighbour", scaled_vote
    )
    votes = materialize(votes, folder)
    labels = votes.select("node", F.col("node").alias("label")).distinct()
    min_unstable_count, best_iteration = math.inf, 0
    for iteration in itertools.count():
        # Update a pseudorandom subset: with synchronous updates, neighbours could swap labels forever.
        should_update = F.xxhash64(F.lit(iteration), "node") > -(2**62)
        is_unstable = F.col("favourite") != F.col("label")
        updated_labels = _favourite_labels(votes, labels).select(
            "node",
            F.when(should_update, F.col("favourite"))
            .otherwise(F.col("label"))
            .alias("label"),
            is_unstable.alias("wanted_change"),
        )
        updated_labels, metrics = saved_and_measured(
            updated_labels, folder, restless=F.count_if("wanted_change")
        )
        labels = updated_labels.select("node", "label")
        if not metrics["restless"]:
            return labels
        if metrics["restless"] < min_unstable_count:
            min_unstable_count = metrics["restless"]
            best_iteration = iteration
        elif iteration - best_iteration >= _FRUITLESS_SWEEPS:
            raise ArithmeticError(
                f"{metrics['restless']} labels keep changing and do not settle."
            )


def _favourite_labels(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's current and highest-voted labels. Ties prefer current, then smallest."""
    sort_key = F.struct(
        -F.col("backing"), F.col("candidate") != F.col("label"), "candidate"
    )
    return (
        votes.join(labels, "node")
        .join(labels.toDF("neighbour", "candidate"), "neighbour")
        .groupBy("node", "label", "candidate")
        .agg(F.sum("vote").alias("backing"))
        .groupBy("node", "label")
        .agg(F.min(sort_key)["candidate"].alias("favourite"))
    )
