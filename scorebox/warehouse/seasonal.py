"""Publish a large archive season by season, so that an interrupted run can be resumed."""

import hashlib
import posixpath
from contextlib import nullcontext
from datetime import UTC, datetime
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.ingest.dataset import Archive, match_table
from scorebox.ingest.documents import FILE_COLUMNS, parse_documents
from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.ingest.validation import StagedFiles
from scorebox.sources import filesystem, scratch
from scorebox.warehouse.database import Database
from scorebox.warehouse.definitions import (
    ColumnDefinition,
    TableDefinition,
    make_unique_name,
)
from scorebox.warehouse.publishing import quarantine_folder

PUBLISHED_SEASONS = "published_seasons"
_PUBLICATION_LOG_SCHEMA = {
    "season": "STRING",
    "run": "INT",
    "read": "BIGINT",
    "written": "STRING",
}


class SeasonalPublication:
    """A resumable run that publishes an archive by season, in lexicographic order.

    Each season is checkpointed in the ``published_seasons`` table as soon as its rows are stored,
    with fingerprints of its input match files and output directories. Later runs skip a season if
    both fingerprints still match. All other seasons are rewritten, including those partially
    written or since modified by another load or edit.

    Parsed documents are staged once under the database location, partitioned by season, so a
    restart only checksums the files and does not reparse them. The application that staged the
    documents deletes them once it has published them all.
    """

    def __init__(self, archive: Archive, database: Database) -> None:
        self._database = database
        self._people = archive.people
        checksums_df, self._staging = _compute_checksums(archive.files, database)
        self._staged = StagedFiles.by_season(
            parse_documents(archive.files), self._staging
        )
        self._matches = self._staged.current()
        by_season = self._matches.join(checksums_df, list(FILE_COLUMNS)).groupBy(
            "season"
        )
        self._read = dict(by_season.agg(F.bit_xor("checksum")).collect())

    def pending(self) -> list[str]:
        """Return the seasons that still need publishing, in lexicographic order."""
        database = self._database
        if not {*MATCH_TABLES, PUBLISHED_SEASONS} <= set(database.names()):
            return sorted(self._read)
        log_entries = database.table(PUBLISHED_SEASONS).collect()
        checkpoints = {
            entry.season: (entry.read, entry.written) for entry in log_entries
        }
        definitions = list(map(database.definition, MATCH_TABLES))
        return [
            season
            for season in sorted(self._read)
            if checkpoints.get(season) != self._state(season, definitions)
        ]

    def publish(self, batch_size: int = 4) -> None:
        """Publish pending seasons, delete those missing from the archive and write the register.

        Files are written for ``batch_size`` seasons at a time to improve cluster utilization.
        An interruption loses at most one batch of work.
        """
        run_id = self._begin_run()
        pending_seasons = self.pending()
        self._staged.set_aside(quarantine_folder(self._database))
        self._create_absent_tables()
        for start in range(0, len(pending_seasons), batch_size):
            self._publish_seasons(pending_seasons[start : start + batch_size], run_id)
        with self._database.transaction() as txn:
            for name in (*MATCH_TABLES, PUBLISHED_SEASONS):
                obsolete_seasons = (
                    txn.definition(name).seasons().keys() - self._read.keys()
                )
                txn.replace_seasons(name, obsolete_seasons, None)
            txn.replace("player", self._people)
        scratch.remove_owned_path(self._database.spark, self._staging)

    def _begin_run(self) -> int:
        """Allocate the run ID up front, so that runs that complete no seasons are still counted."""
        spark = self._database.spark
        runs_dir = self._database.catalog.path("publication-runs")
        run_id = len(filesystem.list_names(spark, runs_dir)) + 1
        filesystem.create_text(
            spark, f"{runs_dir}/{run_id}", datetime.now(UTC).isoformat()
        )
        return run_id

    def _create_absent_tables(self) -> None:
        with self._database.transaction() as txn:
            for name in set(MATCH_TABLES).difference(txn.names()):
                schema = match_table(self._matches, name).schema
                txn.create(name, list(map(ColumnDefinition.of, schema)))
            if PUBLISHED_SEASONS not in txn:
                txn.create(
                    PUBLISHED_SEASONS,
                    list(starmap(ColumnDefinition, _PUBLICATION_LOG_SCHEMA.items())),
                )

    def _publish_seasons(self, seasons: list[str], run_id: int) -> None:
        database, drafts = self._database, {}
        matches_df = self._matches.where(F.col("season").isin(seasons))

        def write_draft(name: str) -> None:
            drafts[name] = database.draft(name, match_table(matches_df, name))

        database.for_each(MATCH_TABLES, write_draft)
        definitions = [drafts[name].definition for name in MATCH_TABLES]
        log_entries = [
            dict(
                zip(
                    _PUBLICATION_LOG_SCHEMA,
                    (season, run_id, *self._state(season, definitions)),
                )
            )
            for season in seasons
        ]
        log_df = database.spark.createDataFrame(pa.Table.from_pylist(log_entries))
        typed_log_df = log_df.select(
            *[
                F.col(name).cast(data_type)
                for name, data_type in _PUBLICATION_LOG_SCHEMA.items()
            ]
        )
        drafts[PUBLISHED_SEASONS] = database.draft(PUBLISHED_SEASONS, typed_log_df)
        # Foreign keys may be violated while a season has been replaced in only some of the tables.
        needs_transaction = any(table.constraints for table in definitions)
        for season in seasons:
            with (
                database.transaction() if needs_transaction else nullcontext(database)
            ) as tables:
                for name in (*MATCH_TABLES, PUBLISHED_SEASONS):
                    tables.replace_seasons(name, [season], drafts[name])

    def _state(
        self, season: str, definitions: list[TableDefinition]
    ) -> tuple[int, str]:
        """Return a season's input and output fingerprints.

        Every write creates a new directory, so table metadata is enough to detect output changes.
        """
        parts = [
            sorted(table.only(table.seasons().get(season, ())).parts.items())
            for table in definitions
        ]
        return self._read[season], hashlib.sha256(repr(parts).encode()).hexdigest()


def _compute_checksums(
    files_df: DataFrame, database: Database
) -> tuple[DataFrame, str]:
    """Return per-file checksums and a staging path, reusing one that already holds these files."""
    checksums_df, metrics = scratch.saved_and_measured(
        files_df.select(
            *FILE_COLUMNS, F.xxhash64(*FILE_COLUMNS, "body").alias("checksum")
        ).distinct(),
        checksum=F.lower(F.hex(F.bit_xor("checksum"))),
    )
    prefix = metrics["checksum"] or "none"
    staging_root = database.catalog.path("staged-documents")
    for name in filesystem.list_names(database.spark, staging_root):
        staging_dir = posixpath.join(staging_root, name)
        if name.startswith(f"{prefix}_") and StagedFiles.is_at(
            database.spark, staging_dir
        ):
            return checksums_df, staging_dir
    return checksums_df, posixpath.join(staging_root, make_unique_name(prefix))
