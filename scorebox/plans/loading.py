"""Jobs that ingest match files and the register into tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.functions.cricket import EXTRA_KINDS
from scorebox.functions.numbers import coalesce_zero
from scorebox.ingest import dataset, documents, flatten, revisions, validation
from scorebox.ingest.dataset import CSV_NAMES, REGISTER_FILE, Dataset
from scorebox.ingest.documents import FILE_COLUMNS
from scorebox.ingest.exporting import export_documents
from scorebox.keys import BALL_KEY, MATCH_KEY
from scorebox.plans import _inputs
from scorebox.scoring.balls import BALL_PLAYERS
from scorebox.sources.csv_files import read_csv, read_csv_parts, write_csv
from scorebox.sources.match_folder import read_match_folder, write_match_folder
from scorebox.sources.scratch import checkpoint_rows, new_scratch_path
from scorebox.sources.tables import read_snapshot, read_table
from scorebox.warehouse import inventory


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables, quarantining invalid files, and return row counts per match."""
    match_dataset = Dataset.build(
        _inputs.get_archive(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return inventory.summarize_match_tables(match_dataset.tables(), MATCH_KEY).drop(
        "match_count"
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven tables as CSV and profile every column of the output files."""
    export_dir = new_scratch_path(spark, "export")
    Dataset.build(
        _inputs.get_archive(spark, data_dir), new_scratch_path(spark, "quarantine")
    ).to_csv(export_dir)
    return inventory.profile_columns(
        {
            name: read_csv_parts(spark, posixpath.join(export_dir, name))
            for name in CSV_NAMES.values()
        },
        filled_count=F.count,
        total_length=lambda column: coalesce_zero(F.sum(F.length(column))),
    ).withColumnRenamed("table_name", "csv_name")


def export_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as one JSON document per match and read every ball back.

    Counts of rows that belong to no document are written to a table next to the export directory.
    """
    work_dir = new_scratch_path(spark, "export")
    export_dir = posixpath.join(work_dir, "documents")
    dropped_counts_df = export_documents(
        read_snapshot(spark, data_dir, *flatten.MATCH_TABLES), export_dir
    )
    dropped_counts_df.write.parquet(posixpath.join(work_dir, "dropped"))
    balls_df = flatten.balls(
        documents.parse_documents(read_match_folder(spark, export_dir)), ["ball"]
    )
    extra_runs = sum(F.col(kind).cast("long") for kind in EXTRA_KINDS)
    fielder_count = F.array_size(F.flatten(F.array_compact("ball.wickets.fielders")))
    return balls_df.select(
        *BALL_KEY,
        *BALL_PLAYERS,
        "runs",
        "total_runs",
        F.when(F.col("has_extras"), extra_runs).alias("extra_runs"),
        F.col("wickets").alias("dismissals"),
        coalesce_zero(fielder_count).alias("fielders"),
    )


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all rule violations for each match file instead of failing fast."""
    violations_df = validation.find_violations(
        read_table(spark, data_dir, "match_files")
    )
    return _inputs.create_database(spark, {"violations": violations_df}).table(
        "violations"
    )


def scan_match_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the match files to a directory, scan it and summarize each readable document.

    Unreadable files are reported in a table next to that directory.
    """
    work_dir = new_scratch_path(spark, "scan")
    files_dir = posixpath.join(work_dir, "files")
    write_match_folder(read_table(spark, data_dir, "match_files"), files_dir)
    parsed_df = documents.parse_documents(read_match_folder(spark, files_dir))
    summary_df = checkpoint_rows(
        parsed_df.select(
            *FILE_COLUMNS, "readable", "faults", documents.document_summary()
        )
    )
    unreadable_df = summary_df.where("NOT readable").select(
        *FILE_COLUMNS, F.inline("faults")
    )
    unreadable_df.write.parquet(posixpath.join(work_dir, "unreadable"))
    return summary_df.where("readable").select("file_id", "outline.*")


def scan_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register as CSV and read it back as the player table, preserving ids and text."""
    path = posixpath.join(new_scratch_path(spark, "register"), REGISTER_FILE)
    write_csv(read_table(spark, data_dir, "people"), path)
    return read_csv(spark, path)


def match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with its key, location, date, outcome, batting order and target."""
    return dataset.match_table(_inputs.read_matches(spark, data_dir), "match")


def match_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's roster per match, with player names and registry ids."""
    return dataset.build_roster_table(_inputs.read_matches(spark, data_dir))


def delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ball of the first two innings, with names resolved to ids."""
    return dataset.match_table(_inputs.read_matches(spark, data_dir), "delivery")


def wicket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dismissal with the dismissed player and dismissal type."""
    return dataset.match_table(_inputs.read_matches(spark, data_dir), "wickets")


def extras_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five types of extra runs for each ball that records extras."""
    return dataset.match_table(_inputs.read_matches(spark, data_dir), "extras")


def fielder_wicket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fielder involved in a dismissal."""
    return dataset.match_table(_inputs.read_matches(spark, data_dir), "fielder_wickets")


def super_over_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tie-breaking super overs, which are excluded from the seven tables."""
    return flatten.extract_super_overs(_inputs.read_matches(spark, data_dir))


def player_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 13-figure scorecard per player and match from the raw match files."""
    matches_df = validation.load_matches(read_table(spark, data_dir, "match_files"))
    return dataset.match_table(matches_df, "player_match")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ball a contiguous 0-based index, ordered by file name and position in the file."""
    matches_df = validation.load_matches(read_table(spark, data_dir, "match_files"))
    return dataset.match_table(matches_df, "delivery", index=True).select(
        "index", *BALL_KEY
    )


def file_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the balls added, removed or changed by each match file revision."""
    return revisions.find_changed_balls(read_table(spark, data_dir, "match_files"))
