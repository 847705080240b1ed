"""Record the load status of every file in a folder, so that no match is silently dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.ingest.dataset import REGISTER_FILE, Archive, Dataset
from scorebox.ingest.documents import FILE_COLUMNS, parse_documents
from scorebox.ingest.validation import DUPLICATE_MATCH, StagedFiles
from scorebox.keys import MATCH_KEY
from scorebox.operators.relational import null_safe_join, union_all
from scorebox.sources.scratch import materialize


def load_with_manifest(
    spark: SparkSession, folder: str, quarantine_path: str
) -> tuple[Dataset, DataFrame]:
    """Build the seven tables from a folder, plus a manifest of every file except the register.

    The manifest has ``stored_name``, ``size_bytes`` and ``status``: 'ignored' unless named *.json,
    'rejected' if invalid, 'superseded' if a later file has the same match, and otherwise 'loaded'.
    Valid files also have their match key, and loaded files their number of ``deliveries``.
    """
    archive = Archive.from_folder(spark, folder)
    files_df = materialize(archive.files.where(F.col("stored_name") != REGISTER_FILE))
    staged = StagedFiles.of(parse_documents(files_df))
    staged.set_aside(quarantine_path)
    dataset = Dataset.of(staged.current(), archive.people)

    counts_df = dataset.delivery.groupBy(*MATCH_KEY).agg(
        F.count("*").alias("deliveries")
    )
    loaded_df = null_safe_join(
        staged.current().select(*FILE_COLUMNS, *MATCH_KEY), counts_df, MATCH_KEY, "left"
    )
    is_superseded = F.array_contains("faults.rule", DUPLICATE_MATCH)
    files_by_status = {
        "loaded": loaded_df,
        "superseded": staged.rejected()
        .where(is_superseded)
        .select(*FILE_COLUMNS, *MATCH_KEY),
        "rejected": staged.rejected().where(~is_superseded).select(*FILE_COLUMNS),
    }
    status_df = union_all(
        df.withColumn("status", F.lit(status)) for status, df in files_by_status.items()
    )
    return dataset, files_df.join(status_df, list(FILE_COLUMNS), "left").select(
        "stored_name",
        "size_bytes",
        F.coalesce("status", F.lit("ignored")).alias("status"),
        *MATCH_KEY,
        coalesce_zero("deliveries").alias("deliveries"),
    )
