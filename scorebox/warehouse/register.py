"""Maintain the people register and reconcile it with match rosters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.keys import INDEX, MATCH_KEY
from scorebox.operators.graphs import follow_pointers, relabel_nodes
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.relational import null_safe_join, get_latest_records, union_all
from scorebox.scoring.balls import BALL_PLAYERS, build_ball_rows
from scorebox.sources.scratch import materialize
from scorebox.warehouse.database import Database
from scorebox.warehouse.indexing import with_index_of
from scorebox.warehouse.tables import Tables

# Player ID columns, by table.
ID_COLUMNS = {
    "player_match": ("player_id",),
    "delivery": BALL_PLAYERS,
    "wickets": ("player_out",),
    "fielder_wickets": ("id",),
}
_SECONDS_PER_DAY = 86_400


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each identifier."""
    return get_latest_records(changes_df, ["identifier"], ("changed_at", "change_id"))


def upsert_register_changes(database: Database, changes_df: DataFrame) -> None:
    """Upsert or delete each person's record according to their latest change. Idempotent."""
    changed_ids_df = changes_df.select("identifier").distinct()

    def apply_changes(people_df: DataFrame) -> DataFrame:
        upserts_df = (
            get_latest_changes(changes_df)
            .where(~F.col("deleted"))
            .select(*people_df.drop(INDEX).columns)
        )
        unchanged_df = people_df.join(changed_ids_df, "identifier", "left_anti")
        return unchanged_df.unionByName(with_index_of(database, "player", upserts_df))

    database.rewrite("player", changed_ids_df, apply_changes)


def build_name_history(people_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history: one ``version`` row per person and validity period.

    Initial register records have a null ``valid_from``, and open periods have a null ``valid_to``.
    """
    event_columns = ("identifier", "changed_at", "name", "deleted")
    events_df = union_all(
        [
            get_latest_records(
                changes_df, ("identifier", "changed_at"), ["change_id"]
            ).select(*event_columns),
            people_df.select("identifier", "name", F.lit(False).alias("deleted")),
        ]
    )
    # Wrap the name in a struct to distinguish a deleted record (null struct) from a null name.
    name_state = F.when(~F.col("deleted"), F.struct("name"))
    opens_period = name_state.isNotNull()
    closes_period = F.isnotnull("listing_before")
    transitions_df = (
        OrderedGroups.of(events_df, ["identifier"], ["changed_at"])
        .with_previous(listing_before=name_state)
        .where(~name_state.eqNullSafe(F.col("listing_before")))
        .with_running_totals(opened=opens_period.cast("int"))
        .rows
    )
    opened_count = F.col("opened").cast("int")
    versions = F.array(
        F.when(opens_period, opened_count),
        F.when(closes_period, opened_count - opens_period.cast("int")),
    )
    is_start = F.col("edge") == 0
    return (
        transitions_df.select("*", F.posexplode(versions).alias("edge", "version"))
        .where(F.isnotnull("version"))
        .groupBy("identifier", "version")
        .agg(
            F.max(F.when(is_start, F.col("name"))).alias("name"),
            F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
        )
    )


def join_name_as_of_match(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each player's ``version`` and ``register_name`` as of 00:00 UTC on ``start_date``.

    This is an as-of join with :func:`build_name_history`. Dates and period starts are sorted
    together and a running count gives the version, avoiding a many-to-many join on ``player_id``.
    """
    start_of_day = F.timestamp_seconds(
        F.unix_date("start_date").cast("long") * _SECONDS_PER_DAY
    )
    periods_df = history_df.withColumnsRenamed(
        {"identifier": "player_id", "name": "register_name"}
    )
    dates_df = (
        df.select("player_id", "start_date").where(F.isnotnull("start_date")).distinct()
    )
    timeline_df = union_all(
        [
            periods_df.select("player_id", F.col("valid_from").alias("moment")),
            dates_df.withColumn("moment", start_of_day),
        ]
    )
    names_by_date_df = (
        OrderedGroups.of(timeline_df, ["player_id"], ("moment", "start_date"))
        .with_running_totals(version=F.isnull("start_date").cast("int"))
        .rows.where(F.isnotnull("start_date"))
        .join(periods_df, ["player_id", "version"])
        .where("valid_to IS NULL OR moment < valid_to")
        .select(
            "player_id", "start_date", F.col("version").cast("int"), "register_name"
        )
    )
    return null_safe_join(df, names_by_date_df, ("player_id", "start_date"), "left")


def _resolve_surviving_ids(changes_df: DataFrame) -> DataFrame:
    merges_df = get_latest_changes(changes_df).where(F.isnotnull("merged_into"))
    return follow_pointers(
        merges_df.select("identifier", "merged_into").toDF("node", "target")
    )


def apply_id_merges(database: Database, changes_df: DataFrame) -> None:
    """Remap merged IDs in the match tables to their surviving IDs, consolidating career records.

    IDs whose merge chain reaches a cycle are left unchanged. Idempotent. Rescore afterwards if two
    merged IDs may have appeared in the same match.
    """
    id_mapping_df = (
        _resolve_surviving_ids(changes_df)
        .where(F.isnotnull("end"))
        .select("node", "end")
    )

    def rewrite_table(tables: Tables, table_name: str) -> None:
        def remap_ids(df: DataFrame) -> DataFrame:
            for column in ID_COLUMNS[table_name]:
                df = relabel_nodes(df, column, id_mapping_df)
            return df

        id_references_df = tables.table(table_name).withColumn(
            "node", F.explode(F.array(*ID_COLUMNS[table_name]))
        )
        match_players_df = id_references_df.select(*MATCH_KEY, "node").distinct()
        affected_matches_df = (
            match_players_df.join(id_mapping_df, "node", "left_semi")
            .select(*MATCH_KEY)
            .distinct()
        )
        tables.rewrite(table_name, materialize(affected_matches_df), remap_ids)

    with database.transaction() as txn:
        txn.for_each(ID_COLUMNS, lambda table_name: rewrite_table(txn, table_name))


def summarize_merged_ids(changes_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return each merged ID's surviving ID and the number of deliveries still using the old ID.

    A merge chain that reaches a cycle has no surviving ID and is flagged as ``looped``.
    """
    resolved_ids_df = _resolve_surviving_ids(changes_df)
    player_id = F.explode(F.array_distinct(F.array(*BALL_PLAYERS))).alias("node")
    delivery_counts_df = (
        build_ball_rows(delivery_df, BALL_PLAYERS)
        .select(player_id)
        .groupBy("node")
        .count()
    )
    return resolved_ids_df.join(delivery_counts_df, "node", "left").select(
        F.col("node").alias("identifier"),
        F.col("end").alias("surviving_id"),
        F.col("hops").cast("int"),
        F.isnull("end").alias("looped"),
        coalesce_zero("count").alias("deliveries"),
    )


def compute_register_coverage(people_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return the status and match, name and namesake counts for each register or roster ID."""
    names_df = materialize(roster_df.select("player_id", "name").distinct())
    roster_stats_df = (
        _count_per_player(
            roster_df.select("player_id", *MATCH_KEY).distinct(), "match_count"
        )
        .join(_count_per_player(names_df, "name_count"), "player_id")
        .join(_count_namesakes(names_df), "player_id", "left")
    )
    registered_df = people_df.select(
        F.col("identifier").alias("player_id"),
        F.col("name").alias("register_name"),
        F.lit(True).alias("listed"),
    )
    status = (
        F.when(F.isnull("listed"), "unregistered")
        .when(F.isnull("match_count"), "unused")
        .otherwise("matched")
    )
    counts = [
        coalesce_zero(column).alias(column)
        for column in ("match_count", "name_count", "namesakes")
    ]
    return registered_df.join(roster_stats_df, "player_id", "full").select(
        "player_id", status.alias("status"), "register_name", *counts
    )


def _count_per_player(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("player_id").agg(F.count("*").alias(count_column))


def _count_namesakes(names_df: DataFrame) -> DataFrame:
    """For each ID with a shared name, count the distinct other IDs that have any of its names.

    A self-join on name is quadratic for skewed values such as the placeholder 'Unknown'. Instead,
    each ID's shared names are ranked by descending frequency, and each name contributes only the
    IDs that have none of the earlier names. That count depends only on the prefix set of names, so
    it is computed once per set, regardless of how many IDs share the prefix.
    """
    name_counts_df = (
        names_df.groupBy("name").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    prefix_window = Window.partitionBy("player_id").orderBy(F.desc("holders"), "name")
    # Identify each prefix set by a 128-bit hash to avoid collecting its names into an array.
    prefix_hash = F.array(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "name")).over(prefix_window)
            for seed in (1, 2)
        ]
    )
    prefix_columns = {"place": F.row_number().over(prefix_window), "set": prefix_hash}
    shared_names_df = materialize(
        null_safe_join(names_df, name_counts_df, ["name"]).withColumns(prefix_columns)
    )

    rank_and_id = F.struct("place", "player_id")
    prefixes_df = (
        shared_names_df.where("place > 1")
        .groupBy("set", "name")
        .agg(F.min(rank_and_id).alias("example"))
    )
    candidates_df = null_safe_join(
        prefixes_df,
        shared_names_df.select("name", rank_and_id.alias("other")),
        ["name"],
    )
    # Order each pair so that the shorter name prefix is looked up in the other ID's names.
    pairs_df = candidates_df.where("example <> other").selectExpr(
        "set",
        "least(example, other) AS short",
        "greatest(example, other).player_id AS long",
    )
    is_earlier_name = F.expr("short.player_id = player_id AND place < short.place")
    overlap_counts_df = (
        pairs_df.join(
            shared_names_df.select("player_id", "place", "name"), is_earlier_name
        )
        .join(
            shared_names_df.selectExpr("player_id AS long", "name"),
            ["long", "name"],
            "left_semi",
        )
        .groupBy("set")
        .agg(F.count_distinct("short", "long").alias("counted"))
    )
    namesake_count = F.sum(F.col("holders") - 1 - coalesce_zero("counted")).alias(
        "namesakes"
    )
    return (
        null_safe_join(shared_names_df, overlap_counts_df, ["set"], "left")
        .groupBy("player_id")
        .agg(namesake_count)
    )
