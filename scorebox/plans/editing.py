"""Jobs that query and modify a stored database, each starting from the snapshot in ``data_dir``."""

from collections.abc import Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.functions.cricket import NO_RESULT
from scorebox.functions.numbers import coalesce_zero
from scorebox.ingest.dataset import match_table, build_roster_table
from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.ingest.validation import load_matches
from scorebox.keys import BALL_KEY, INDEX, MATCH_KEY
from scorebox.operators.key_sets import deduplicate_rows
from scorebox.operators.numbering import with_row_index
from scorebox.operators.relational import null_safe_join, union_all
from scorebox.plans import _inputs
from scorebox.scoring.balls import BALL_PLAYERS
from scorebox.scoring.scorecards import build_scorecards_from_tables
from scorebox.sources.scratch import materialize
from scorebox.sources.tables import (
    SNAPSHOT_NAMES,
    read_snapshot,
    read_table,
    read_tables,
)
from scorebox.warehouse import inventory, maintenance, publishing, register
from scorebox.warehouse.database import Database, run_statements
from scorebox.warehouse.indexing import ROW_KEYS
from scorebox.warehouse.tables import Tables
from scorebox.warehouse.transactions import Transaction

_BOWLER_FIELDER_PAIRS_SQL = """
    WITH taken AS (
        SELECT DISTINCT d.season, d.match_number, d.team_batting, d.over, d.number, d.bowler
        FROM delivery d
        LEFT SEMI JOIN (SELECT DISTINCT * FROM wickets WHERE type = :kind) w
          ON w.season = d.season AND w.match_number <=> d.match_number
         AND w.team_batting = d.team_batting AND w.over = d.over AND w.number = d.number
    ), combinations AS (
        SELECT t.season, t.match_number, t.bowler, f.id
        FROM taken t
        JOIN (SELECT DISTINCT * FROM fielder_wickets) f
          ON f.season = t.season AND f.match_number <=> t.match_number
         AND f.team_batting = t.team_batting AND f.over = t.over AND f.number = t.number
    ), pairs AS (
        SELECT c.bowler, c.id AS fielder, count(*) AS balls, min(m.start_date) AS first_date
        FROM combinations c
        LEFT JOIN (SELECT DISTINCT season, match_number, start_date FROM match) m
          ON m.season = c.season AND m.match_number <=> c.match_number
        GROUP BY c.bowler, c.id
        HAVING count(*) >= :minimum
    )
    SELECT p.bowler, p.fielder, b.name AS bowler_name, f.name AS fielder_name, p.balls, p.first_date
    FROM pairs p
    LEFT JOIN player b ON b.identifier = p.bowler
    LEFT JOIN player f ON f.identifier = p.fielder
"""

_BATTER_SEASONS_SQL = """
    SELECT season, batter, sum(runs) AS runs, count_if(runs = 6) AS sixes,
           count(DISTINCT struct(match_number)) AS match_count
    FROM (SELECT DISTINCT season, match_number, team_batting, over, number, batter, runs
          FROM delivery)
    GROUP BY season, batter
"""

_NAMED_BATTER_SEASONS_SQL = """
    SELECT s.season, s.batter, p.name, s.runs, s.sixes, s.match_count
    FROM batter_seasons s LEFT JOIN player p ON p.identifier = s.batter
"""

_SCRIPT_STATEMENTS = (
    "CREATE TABLE boundaries AS SELECT * FROM delivery WHERE runs = 4",
    "CREATE VIEW sixes AS SELECT * FROM boundaries WHERE runs = 6",
    "INSERT INTO boundaries SELECT * FROM delivery WHERE runs = 6",
    """INSERT INTO match (season, match_number)
       SELECT season, match_number FROM delivery GROUP BY ALL
       EXCEPT SELECT season, match_number FROM match""",
    "DROP TABLE extras",
)
_FAILING_INSERT_SQL = """
    INSERT INTO delivery
    SELECT * FROM delivery
    UNION ALL
    SELECT raise_error('Stopped on purpose.'), NULL, '', 0, 0, '', '', '', 0, 0, 0, 0, ''
"""

_CLEANUP_STATEMENTS = (
    "UPDATE match SET eliminator = NULL, winner = eliminator WHERE eliminator IS NOT NULL",
    "DELETE FROM match WHERE winner = :outcome",
    """DELETE FROM delivery d WHERE NOT EXISTS (
           SELECT * FROM match m
           WHERE m.season = d.season AND m.match_number <=> d.match_number)""",
    "DELETE FROM wickets WHERE type = 'retired hurt'",
    """UPDATE delivery d SET wickets = (
           SELECT count(DISTINCT w.player_out) FROM wickets w
           WHERE w.season = d.season AND w.match_number <=> d.match_number
             AND w.team_batting = d.team_batting AND w.over = d.over AND w.number = d.number)""",
)

_MERGE_FIXES_SQL = """
    MERGE INTO delivery d
    USING (SELECT *, concat(season, ' ', coalesce(match_number, 'None')) AS match_id
           FROM (SELECT *, row_number() OVER (
                     PARTITION BY season, match_number, team_batting, over, number
                     ORDER BY fixed_at DESC, fix_id DESC) AS age
                 FROM delivery_fixes)
           WHERE age = 1) f
    ON d.season = f.season AND d.match_number <=> f.match_number
       AND d.team_batting = f.team_batting AND d.over = f.over AND d.number = f.number
    WHEN MATCHED AND f.deleted THEN DELETE
    WHEN MATCHED THEN UPDATE SET
        batter = f.batter, bowler = f.bowler, non_striker = f.non_striker,
        extras = f.extras, runs = f.runs, total_runs = f.total_runs, wickets = f.wickets
    WHEN NOT MATCHED AND NOT f.deleted THEN INSERT *
"""

_MIGRATION_STATEMENTS = (
    "ALTER TABLE delivery ADD COLUMN status STRING DEFAULT 'unchecked'",
    "ALTER TABLE delivery ADD COLUMN fix_id BIGINT",
    "ALTER TABLE delivery RENAME COLUMN runs TO bat_runs",
    "ALTER TABLE delivery DROP COLUMN match_id",
    "ALTER TABLE delivery RENAME TO ball",
)
_FIX_COLUMNS_SQL = ", ".join(
    [*BALL_KEY, *BALL_PLAYERS, "extras", "total_runs", "wickets", "fix_id"]
)
_LOAD_FIXES_STATEMENTS = (
    f"""INSERT INTO ball ({_FIX_COLUMNS_SQL}, bat_runs)
        SELECT {_FIX_COLUMNS_SQL}, runs FROM delivery_fixes WHERE NOT deleted""",
    f"""INSERT INTO ball ({_FIX_COLUMNS_SQL}, bat_runs, status)
        SELECT {_FIX_COLUMNS_SQL}, runs, NULL FROM delivery_fixes WHERE deleted""",
)

# Pairs of (statement to run on each table, method that ends the transaction).
_TRANSACTIONS = (
    (
        """DELETE FROM IDENTIFIER(:name) t WHERE EXISTS (
               SELECT * FROM match m WHERE m.city IS NULL
               AND m.season = t.season AND m.match_number <=> t.match_number)""",
        Transaction.commit,
    ),
    ("DELETE FROM IDENTIFIER(:name) WHERE contains(season, '/')", Transaction.rollback),
    (
        "INSERT INTO IDENTIFIER(:name) SELECT * FROM IDENTIFIER(:name)",
        Transaction.close,
    ),
    (
        """UPDATE IDENTIFIER(:name) SET season = replace(season, '/', '-')
           WHERE contains(season, '/')""",
        Transaction.commit,
    ),
)


def _restore_snapshot(spark: SparkSession, data_dir: str, *tables: str) -> Database:
    snapshot = read_snapshot(spark, data_dir, *tables)
    return _inputs.create_database(
        spark, snapshot, max(df.count() for df in snapshot.values())
    )


def _compare_row_counts(
    snapshot: Mapping[str, DataFrame], database: Database
) -> DataFrame:
    before_df = inventory.count_rows_by_season(snapshot, "rows_before")
    after_df = inventory.count_rows_by_season(database.tables(*snapshot), "rows_after")
    counts_df = before_df.join(after_df, ["table_name", "season"], "left").fillna(
        {"rows_after": 0}
    )
    return counts_df.replace(SNAPSHOT_NAMES, subset=["table_name"])


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised SQL query for bowler-fielder pairs with at least two catches."""
    tables = ("match", "player", "delivery", "wickets", "fielder_wickets")
    database = _restore_snapshot(spark, data_dir, *tables)
    return database.sql(_BOWLER_FIELDER_PAIRS_SQL, {"kind": "caught", "minimum": 2})


def table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new matches to the delivery table, then aggregate it by season and team."""
    database = _restore_snapshot(spark, data_dir, "delivery")
    publishing.append_new_matches(
        database, "delivery", read_table(spark, data_dir, "match_files")
    )
    return (
        database.table("delivery")
        .groupBy("season", "team_batting")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_runs").alias("total_runs"),
            F.count_distinct(F.struct(*MATCH_KEY)).alias("match_count"),
        )
    )


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair inconsistent ball totals and return the updated delivery table."""
    database = _restore_snapshot(spark, data_dir, "delivery")
    maintenance.repair_totals(database)
    return database.table("delivery")


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the matches without a result from all six tables; count rows before and after."""
    snapshot = read_snapshot(spark, data_dir, *MATCH_TABLES)
    database = _inputs.create_database(spark, snapshot)
    maintenance.delete_matches(database, F.col("winner") == NO_RESULT)
    return _compare_row_counts(snapshot, database)


def derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store batters' season totals in a user table, and read them through a view that adds names.

    Also creates and drops a second table and view listing the batters who hit a six.
    """
    database = _restore_snapshot(spark, data_dir, "delivery", "player")
    database.create_table("batter_seasons", _BATTER_SEASONS_SQL)
    database.create_view("named_batter_seasons", _NAMED_BATTER_SEASONS_SQL)
    database.create_table("shortlist", "SELECT * FROM batter_seasons WHERE sixes > 0")
    database.create_view("six_hitters", "SELECT DISTINCT batter FROM shortlist")
    database.drop("six_hitters")
    database.drop("shortlist")
    return database.table("named_batter_seasons")


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script of CREATE, INSERT and DROP statements, then reopen the database and count rows.

    The last statement deliberately fails at runtime, to show that it leaves the data unchanged.
    """
    database = _restore_snapshot(spark, data_dir, "match", "delivery", "extras")
    run_statements(spark, database.location, _SCRIPT_STATEMENTS)
    try:
        run_statements(spark, database.location, [_FAILING_INSERT_SQL])
    except SparkRuntimeException:
        return inventory.list_objects_by_season(
            _inputs.reopen_database(spark, database.location)
        )
    raise AssertionError("The insert that was meant to fail went through.")


def run_sql_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up results and dismissals with SQL UPDATE and DELETE; summarise each remaining match.

    Resolves ties by super over, deletes no-result matches and their deliveries, and recomputes
    each ball's wicket count excluding batters who retired hurt.
    """
    writer_session = spark.newSession()
    location = _restore_snapshot(
        writer_session, data_dir, "match", "delivery", "wickets"
    ).location
    run_statements(
        writer_session, location, _CLEANUP_STATEMENTS, {"outcome": NO_RESULT}
    )
    tables = _inputs.reopen_database(spark, location).tables()
    grouped_matches = tables["match"].groupBy(*MATCH_KEY, "winner", "eliminator")
    summary_df = grouped_matches.agg(F.count("*").alias("match_rows"))
    aggs_by_table = {
        "delivery": [
            F.count("*").alias("deliveries"),
            F.sum("wickets").alias("wickets"),
        ],
        "wickets": [F.count("*").alias("dismissals")],
    }
    for name, aggs in aggs_by_table.items():
        summary_df = null_safe_join(
            summary_df, tables[name].groupBy(*MATCH_KEY).agg(*aggs), MATCH_KEY, "left"
        )
    counts = [
        coalesce_zero(name).alias(name)
        for name in ("deliveries", "dismissals", "wickets")
    ]
    return summary_df.select(*MATCH_KEY, "winner", "eliminator", "match_rows", *counts)


def run_sql_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest fix for each ball with one SQL MERGE, and return the delivery table.

    Duplicates from repeated loads remain in the table, and a fix applies to every duplicate.
    """
    writer_session = spark.newSession()
    location = _restore_snapshot(writer_session, data_dir, "delivery").location
    read_table(writer_session, data_dir, "delivery_fixes").createTempView(
        "delivery_fixes"
    )
    run_statements(writer_session, location, [_MERGE_FIXES_SQL])
    return _inputs.reopen_database(spark, location).table("delivery")


def migrate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alter and rename the delivery table in SQL, insert the fixes, and return all its rows.

    Each of the three steps opens the database by location in a separate session.
    """
    alter_session = spark.newSession()
    insert_session = spark.newSession()
    location = _restore_snapshot(alter_session, data_dir, "delivery").location
    run_statements(alter_session, location, _MIGRATION_STATEMENTS)
    read_table(insert_session, data_dir, "delivery_fixes").createTempView(
        "delivery_fixes"
    )
    run_statements(insert_session, location, _LOAD_FIXES_STATEMENTS)
    return _inputs.reopen_database(spark, location).table("ball")


def edit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit, roll back and abandon transactions on three tables, and count the visible rows.

    Returns row counts per transaction, table and season, as seen inside the transaction, from a
    concurrent session, and from a new session after the transaction ends.
    """
    # Edit the match table last, because the statements for the other tables read from it.
    tables = ("delivery", "wickets", "match")
    location = _restore_snapshot(spark, data_dir, *tables).location
    count_dfs = []

    def record_row_counts(transaction_no: int, count_col: str, source: Tables) -> None:
        counts_df = inventory.count_rows_by_season(source.tables(*tables), count_col)
        count_dfs.append(
            materialize(counts_df).withColumn("transaction_no", F.lit(transaction_no))
        )

    for transaction_no, (statement, end_transaction) in enumerate(
        _TRANSACTIONS, start=1
    ):
        with Database.open(spark, location).transaction() as transaction:
            for name in tables:
                transaction.sql(statement, {"name": name})
            record_row_counts(transaction_no, "rows_inside", transaction)
            record_row_counts(
                transaction_no,
                "rows_outside",
                _inputs.reopen_database(spark.newSession(), location),
            )
            end_transaction(transaction)
        record_row_counts(
            transaction_no,
            "rows_after",
            _inputs.reopen_database(spark.newSession(), location),
        )
    sums = [
        coalesce_zero(F.sum(col)).alias(col)
        for col in ("rows_inside", "rows_outside", "rows_after")
    ]
    return (
        union_all(count_dfs)
        .groupBy("transaction_no", "table_name", "season")
        .agg(*sums)
    )


def edit_indexed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fixes, upsert match files and rescore in indexed tables; return each ball's index."""
    snapshot = read_snapshot(spark, data_dir, *SNAPSHOT_NAMES)
    inputs = [
        snapshot[name] for name in ("player_match", "delivery", "extras", "wickets")
    ]
    snapshot["player_match"] = build_scorecards_from_tables(*inputs)
    database = _inputs.create_database(
        spark, expected_rows=snapshot["delivery"].count()
    )

    def write_indexed_table(name: str) -> None:
        database.replace(
            name, with_row_index(deduplicate_rows(snapshot[name]), ROW_KEYS[name])
        )

    database.for_each(snapshot, write_indexed_table)
    maintenance.merge_fixes(database, read_table(spark, data_dir, "delivery_fixes"))
    publishing.upsert_files(database, read_table(spark, data_dir, "match_files"))
    maintenance.rescore(database)
    return database.table("delivery").select(INDEX, *BALL_KEY, "batter", "total_runs")


def merge_delivery_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scorers' corrections into the deduplicated delivery table and return it."""
    delivery_df, fixes_df = read_tables(
        spark, data_dir, "db_delivery", "delivery_fixes"
    )
    database = _inputs.create_database(
        spark, {"delivery": deduplicate_rows(delivery_df)}
    )
    maintenance.merge_fixes(database, fixes_df)
    return database.table("delivery")


def merge_people_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge register updates and deletions into the player table and return it."""
    database = _restore_snapshot(spark, data_dir, "player")
    register.upsert_register_changes(
        database, read_table(spark, data_dir, "people_changes")
    )
    return database.table("player")


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each person's name history with validity periods (SCD Type 2)."""
    history_df = register.build_name_history(
        *read_tables(spark, data_dir, "people", "people_changes")
    )
    return _inputs.create_database(spark, {"player_history": history_df}).table(
        "player_history"
    )


def names_on_match_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match files' rosters with each player's register name as of the match date."""
    matches_df = load_matches(read_table(spark, data_dir, "match_files"))
    dates_df = match_table(matches_df, "match").select(*MATCH_KEY, "start_date")
    roster_df = null_safe_join(build_roster_table(matches_df), dates_df, MATCH_KEY)
    return register.join_name_as_of_match(roster_df, people_history(spark, data_dir))


def apply_merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace merged ids with their surviving ids, then count references per table and id."""
    database = _restore_snapshot(spark, data_dir, *register.ID_COLUMNS)
    register.apply_id_merges(database, read_table(spark, data_dir, "people_changes"))
    references_df = union_all(
        database.table(name)
        .select(F.lit(name), F.explode(F.array(*id_cols)))
        .toDF("table_name", "id")
        for name, id_cols in register.ID_COLUMNS.items()
    )
    return references_df.groupBy("table_name", "id").agg(F.count("*").alias("uses"))


def compact_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the six tables by season; count rows before and after."""
    snapshot = read_snapshot(spark, data_dir, *MATCH_TABLES)
    database = _inputs.create_database(spark, snapshot)
    maintenance.compact(database)
    return _compare_row_counts(snapshot, database)


def rebuild_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 13 statistics from the roster and ball tables, and store them as player_match."""
    inputs = read_tables(
        spark, data_dir, "db_roster", "db_delivery", "db_extras", "db_wickets"
    )
    database = _inputs.create_database(
        spark, {"player_match": build_scorecards_from_tables(*inputs)}
    )
    return database.table("player_match")


def refresh_fixed_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, rescore only the affected matches, and return the changed statistics."""
    database = _restore_snapshot(
        spark, data_dir, "player_match", "delivery", "extras", "wickets"
    )
    maintenance.rescore(database)
    fixes_df = read_table(spark, data_dir, "delivery_fixes")
    maintenance.merge_fixes(database, fixes_df)
    return maintenance.rescore_matches(database, fixes_df)
