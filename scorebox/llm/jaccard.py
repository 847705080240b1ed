"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented
by its set of distinct shingles, compared by 64-bit hash. A document shorter than the shingle width
has a single shingle of all its words. Null or blank text has an empty set and matches nothing, not
even its duplicates. Empty input returns no rows. Each text, however long, is shingled by one task,
which needs tens of times its size in memory.

Documents with identical sets are collapsed into one *node*. Each node is indexed by its prefix
shingles (see :mod:`shingles`), and a pair is verified only if its prefix overlap reaches the lower
of the two nodes' required match counts. Posting lists too long to self-join are handled by
:mod:`crowds`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.crowds import find_dense_group_links
from scorebox.llm.documents import DOC_KEY, pack_rows_with_key
from scorebox.llm.shingles import SimilarityConfig, build_shingle_sets
from scorebox.llm.staging import Stage, broadcast_if_small, staged, temporary_stages
from scorebox.operators.graphs import (
    connected_components,
    follow_pointers,
    relabel_nodes,
)
from scorebox.operators.relational import null_safe_join, get_latest_records


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.
    Rows with a null id are matched as usual; a group with only null ids has a null component_id.
    """
    return _assign_groups(docs, config).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and a mapping from documents to representatives.

    The first DataFrame has (left_id, right_id, overlap, jaccard) for each similar pair of distinct
    shingle sets. The second has (doc_id, representative_id) per row, where the representative is
    the smallest id with the same set. This avoids enumerating pairs of exact duplicates.
    """
    with temporary_stages(docs.sparkSession) as stage:
        members, sets, postings = _build_inverted_index(docs, config, stage)
        postings = postings.withColumn("component", F.col("node"))
        edges = _find_component_links(
            postings, sets, config, stage, spanning=False
        ).distinct()
        nodes = stage(members.groupBy("node", "size").agg(F.min("doc_id").alias("id")))
        overlaps = _with_overlap(edges, sets)
        for side in "ab":
            overlaps = overlaps.join(
                nodes.toDF(side, f"{side}_size", f"{side}_id"), side
            )
        ids = F.array_sort(F.array("a_id", "b_id"))
        pairs = overlaps.select(
            ids[0].alias("left_id"),
            ids[1].alias("right_id"),
            "overlap",
            F.expr("overlap / (a_size + b_size - overlap) AS jaccard"),
        )
        membership = members.join(nodes, "node").selectExpr(
            "doc_id", "id AS representative_id"
        )
        return staged(pairs), staged(membership)


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each similarity group, ordered by doc_id (nulls last), then text hash.

    Rows with the same id and text are also deduplicated. Rows without words belong to no group and
    are all kept.
    """
    is_first = (_dedup_sort_key() == F.col("first")).alias("stays")
    key_counts = (
        _assign_groups(docs, config)
        .where("size > 0")
        .groupBy(*DOC_KEY, is_first)
        .count()
    )
    duplicate_keys = staged(key_counts.where("NOT stays OR count > 1"))
    rows = pack_rows_with_key(docs)
    unaffected = null_safe_join(
        rows, broadcast_if_small(duplicate_keys), DOC_KEY, "left_anti"
    )
    tied_rows = null_safe_join(
        rows, broadcast_if_small(duplicate_keys.where("stays")), DOC_KEY, "left_semi"
    )
    deduplicated = get_latest_records(
        tied_rows.withColumn("draw", F.xxhash64(F.to_json("row"))), DOC_KEY, ["draw"]
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC_KEY)


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, its shingle set ``size`` and its group's minimum sort key, ``first``.

    One verification per node connects most of a near-duplicate cluster. The full join then skips
    pairs that are already connected, which does not affect the resulting groups.
    """
    with temporary_stages(docs.sparkSession) as stage:
        members, sets, postings = _build_inverted_index(docs, config, stage)
        clusters = follow_pointers(_link_to_leaders(postings, sets, config))

        def assign_clusters(df: DataFrame) -> DataFrame:
            return relabel_nodes(
                df.withColumn("component", F.col("node")), "component", clusters
            )

        edges = _find_component_links(
            stage(assign_clusters(postings)), sets, config, stage, spanning=True
        )
        components = connected_components(stage(edges)).toDF("node", "end")
        members = stage(
            relabel_nodes(assign_clusters(members), "component", components)
        )
        min_keys = members.groupBy("component").agg(
            F.min(_dedup_sort_key()).alias("first")
        )
        return staged(
            null_safe_join(members, min_keys, ["component"]).select(
                *DOC_KEY, "size", "first"
            )
        )


def _build_inverted_index(
    docs: DataFrame, config: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-node mapping, each node's shingles and the postings of multi-node lists."""
    rows = build_shingle_sets(docs, config, stage)
    indexable = (
        rows.where("size(prefix) > 0").drop(*DOC_KEY).withColumnRenamed("row", "node")
    )
    nodes = stage(get_latest_records(indexable, ["digest"], ["node"]))
    members = rows.join(nodes.select("digest", "node"), "digest", "left").select(
        *DOC_KEY, "size", F.coalesce("node", "row").alias("node")
    )
    sets = nodes.select("node", F.concat("prefix", "rest").alias("shingles"))

    node_stats = nodes.withColumn("shared", F.size("prefix") + F.size("rest"))
    postings = node_stats.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "node",
        "struct(size - shared AS unshared, node, size, matches, shared - place AS left) AS entry",
    )
    # The leader has the fewest unshared shingles, as the original of a near-duplicate cluster
    # would. Posting lists with mostly the same nodes tend to have the same leader and minimum
    # hash, so they fall into the same dense group (the "crowd" column).
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min("entry").alias("leader"),
        F.xxhash64(F.min("entry")["node"], F.min(F.xxhash64("node"))).alias("crowd"),
    )
    return (
        members,
        sets,
        stage(null_safe_join(postings, shingle_stats.where("length > 1"), ["shingle"])),
    )


def _link_to_leaders(
    postings: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each node to the leader it co-occurs with most often, if the two are similar.

    The resulting (node, target) edges are acyclic.
    """
    matches = postings.where("node <> leader.node").selectExpr(
        "entry AS x", "leader AS y"
    )
    top_candidates = get_latest_records(
        _find_candidate_pairs(matches, config), ["a"], ["count", "b"]
    )
    return _verify_pairs(top_candidates, sets, config).selectExpr(
        "a AS node", "b AS target"
    )


def _find_component_links(
    postings: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    stage: Stage,
    spanning: bool,
) -> DataFrame:
    """Return (a, b) edges between distinct components that contain similar nodes."""
    is_dense = F.col("length") > config.crowd
    sparse = postings.where(~is_dense).select("shingle", "entry", "component")
    matches = sparse.toDF("shingle", "x", "low").join(
        sparse.toDF("shingle", "y", "high"), "shingle"
    )
    candidates = _find_candidate_pairs(
        matches.where("low < high"), config, "low", "high"
    )
    edges = _verify_pairs(candidates, sets, config).selectExpr("low AS a", "high AS b")
    members = postings.where(is_dense).select(
        "crowd", "node", "component", "entry.size"
    )
    return edges.union(
        find_dense_group_links(stage(members.distinct()), sets, config, spanning)
    )


def _find_candidate_pairs(
    matches: DataFrame, config: SimilarityConfig, *extra_cols: str
) -> DataFrame:
    """Return node pairs whose postings ``x`` and ``y`` match on enough prefix shingles.

    Applies a positional filter: in a similar pair, each of the first ``needed`` common shingles
    leaves enough shingles in both sets to reach the required overlap. Matches that fail this bound
    are not counted.
    """
    min_matches = F.least("x.matches", "y.matches")
    total_size = F.col("x.size") + F.col("y.size")
    can_reach_threshold = config.reached(
        F.least("x.left", "y.left") + min_matches - 1, total_size
    )
    pairs = matches.where(can_reach_threshold).groupBy(
        F.col("x.node").alias("a"),
        F.col("y.node").alias("b"),
        min_matches.alias("needed"),
        total_size.alias("both_sizes"),
        *extra_cols,
    )
    return pairs.count().where("count >= needed")


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    joined = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    return joined.select(*pairs.columns, overlap.alias("overlap"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    is_similar = config.reached(F.col("overlap"), F.col("both_sizes"))
    return _with_overlap(pairs, sets).where(is_similar)
