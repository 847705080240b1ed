"""Incrementally load incoming match files into a database's six match tables."""

import posixpath
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebox.ingest.validation import FILE_VERSION, load_matches
from scorebox.keys import MATCH_KEY
from scorebox.operators.lookups import anti_join
from scorebox.operators.relational import null_safe_join
from scorebox.sources.scratch import materialize
from scorebox.streaming.running import start_stream
from scorebox.warehouse.database import Database
from scorebox.warehouse.publishing import quarantine_folder, replace_matches

# The table that records which file each match was loaded from.
LOADED_FILES = "loaded_files"


def start_loading(
    files: DataFrame, database: Database, **trigger: Any
) -> StreamingQuery:
    """Start or resume loading a stream of (file_id, file_name, received_at, body) rows."""
    writer = files.writeStream.foreachBatch(
        lambda batch_df, _: load_batch(database, batch_df)
    )
    checkpoint_path = posixpath.join(database.location, "stream-progress")
    return start_stream(files.sparkSession, writer, checkpoint_path, **trigger)


def load_batch(database: Database, files: DataFrame) -> None:
    """Load the batch's valid files, skipping matches already loaded at the same or a newer version.

    The six match tables and the loaded-files table are updated in one transaction, so retries are
    idempotent: a failure before the commit changes nothing, and a replay after it finds nothing
    newer to load.
    """
    matches_df = load_matches(files, quarantine_folder(database))
    if LOADED_FILES in database:
        version = F.struct(*FILE_VERSION)
        loaded_df = database.table(LOADED_FILES).select(
            *MATCH_KEY, version.alias("loaded")
        )
        # Select only the key and version columns to avoid shuffling the documents.
        versions_df = null_safe_join(
            matches_df.select(*MATCH_KEY, *FILE_VERSION),
            loaded_df.hint("merge"),
            MATCH_KEY,
        )
        stale_keys_df = materialize(
            versions_df.where(version <= F.col("loaded")).select(*MATCH_KEY)
        )
        matches_df = anti_join(matches_df, stale_keys_df)
    with database.transaction() as transaction:
        replace_matches(transaction, matches_df)
        transaction.upsert(
            LOADED_FILES,
            matches_df.select(*MATCH_KEY),
            matches_df.select(*MATCH_KEY, *FILE_VERSION),
        )
