"""Read and write a table snapshot, stored as bucketed Parquet partitioned by season.

Data files are immutable and edits are copy-on-write. An edit finds the files containing the
affected rows, rewrites them to a new directory, and returns a definition that references that
directory instead. The changes are not visible until the database commits that definition.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.functions.sql_text import expression, literal, quoted
from scorebox.keys import INDEX
from scorebox.operators.lookups import split_by_bloom_filter, semi_join
from scorebox.sources import filesystem, scratch
from scorebox.sources.season_folders import SEASON, season_partition_expr
from scorebox.warehouse.catalog import Catalog, sql_in_list
from scorebox.warehouse.definitions import (
    PART,
    TableDefinition,
    parse_partition_value,
    make_unique_name,
)

# Location columns: each row's data file and its row index within that file.
FILE, _ROW = LOCATION = ("_stored_in_file", "_stored_in_row")
_FILE_CODE = "_stored_in_file_code"
_BUCKET = "_stored_in_bucket"
_RELATIVE_FILE_PATH_EXPR = f"concat({PART}, '/', _metadata.file_name)"
# Spark appends the bucket ID to the name of each bucket file.
_FILE_BUCKET_EXPR = (
    "substring_index(substring_index(_metadata.file_name, '.', 1), '_', -1)"
)
# Rows from files below this size are always shuffled, so edits do not accumulate small files.
_MIN_COPY_BYTES = 128 << 10
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_COPIED_SPLIT = "8m"
_split_size_lock = threading.RLock()


@dataclass(frozen=True)
class StoredTable:
    """An immutable table snapshot for one definition, unaffected by later edits."""

    catalog: Catalog
    definition: TableDefinition

    def rows(self) -> DataFrame:
        """Return all rows."""
        return self.catalog.spark.sql(self.catalog.query(self.definition))

    def rows_in_splits(self) -> DataFrame:
        """Return all rows, using size-based input splits rather than one task per bucket."""
        return self._in_splits((), ())

    def located(self, *conditions: str) -> DataFrame:
        """Return rows from the files matching the conditions, with :data:`LOCATION` columns."""
        location_exprs = [
            f"{_RELATIVE_FILE_PATH_EXPR} AS {FILE}",
            f"_metadata.row_index AS {_ROW}",
        ]
        return self._in_splits(conditions, location_exprs)

    def located_near(self, keys_df: DataFrame) -> DataFrame:
        """Return :meth:`located` rows, pruned to the partitions and buckets for the given keys.

        Collects at most one row per season and bucket to the driver.
        """
        definition = self.definition
        partition_col, bucket_col = map(
            definition.name_of, (definition.division, definition.bucket_key)
        )
        pruning_exprs = {}
        if (partition_col, "string") in keys_df.dtypes:
            pruning_exprs[SEASON] = F.col(quoted(partition_col))
        if (bucket_col, "string") in keys_df.dtypes:
            pruning_exprs[_BUCKET] = F.pmod(
                F.hash(quoted(bucket_col)), F.lit(definition.buckets)
            )
        if not pruning_exprs or not definition.parts:
            return self.located()
        pruning_rows = (
            keys_df.select(*[expr.alias(name) for name, expr in pruning_exprs.items()])
            .distinct()
            .collect()
        )
        pruned_table = (
            self.in_seasons({row[SEASON] for row in pruning_rows})
            if SEASON in pruning_exprs
            else self
        )
        bucket_ids = {
            f"{row[_BUCKET]:05d}" for row in pruning_rows if _BUCKET in pruning_exprs
        }
        if 0 < len(bucket_ids) < definition.buckets:
            return pruned_table.located(sql_in_list(_FILE_BUCKET_EXPR, bucket_ids))
        return pruned_table.located()

    def located_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return :meth:`located` rows matching ``keys_df``, using a null-safe semi join on its columns."""
        return semi_join(self.located_near(keys_df), keys_df)

    def in_seasons(self, seasons: Iterable[str | None]) -> StoredTable:
        """Return the snapshot restricted to the given season partitions."""
        parts_by_season = self.definition.seasons()
        return self._only(
            part for season in seasons for part in parts_by_season.get(season, ())
        )

    def located_in(self, files: Collection[str], *conditions: str) -> DataFrame:
        """Return :meth:`located` rows from the given files without opening any others."""
        parts = {
            part: sorted(
                {*self.definition.parts[part], *self._files_of(part).difference(files)}
            )
            for part in set(map(posixpath.dirname, files))
        }
        return self._with(parts).located(*conditions)

    def rows_in(self, files: Collection[str]) -> DataFrame:
        """Return rows from the given files."""
        return self.located_in(files).drop(*LOCATION)

    def rows_outside(self, other: StoredTable) -> DataFrame:
        """Return rows from the files absent from another snapshot, scanning only those files."""
        parts = self.definition.parts
        other_parts = other.definition.parts
        files = [
            file
            for part in parts
            for file in set(other_parts.get(part, ())) - set(parts[part])
        ]
        return (
            self._only(parts.keys() - other_parts.keys())
            .rows_in_splits()
            .union(self.rows_in(files))
        )

    def small_files(self, threshold_bytes: int) -> list[str]:
        """List files below the size threshold that share a season and bucket with another small file."""
        files_by_partition_bucket = {}
        for file in count_rows_per_file(
            self.located(f"_metadata.file_size < {threshold_bytes:d}")
        ):
            part, file_name = posixpath.split(file)
            bucket_id = (
                self.definition.bucket_key
                and file_name.partition(".")[0].rpartition("_")[2]
            )
            files_by_partition_bucket.setdefault(
                (parse_partition_value(part), bucket_id), []
            ).append(file)
        return [
            file
            for files in files_by_partition_bucket.values()
            if len(files) > 1
            for file in files
        ]

    def files_marked(self, locators_df: DataFrame) -> list[str]:
        """List the files referenced by row locators from :func:`select_row_locators`."""
        files_df = (
            self.located()
            .select(FILE)
            .distinct()
            .withColumn(_FILE_CODE, F.xxhash64(FILE))
        )
        file_hashes_df = F.broadcast(locators_df.select(_FILE_CODE).distinct())
        return [
            row[FILE]
            for row in files_df.join(file_hashes_df, _FILE_CODE, "left_semi").collect()
        ]

    def assigned(self, assignments: Mapping[str, Column | str]) -> dict[str, Column]:
        """Cast assigned values to their column types and key them by declared column name."""
        schema, typed_assignments = self.rows().schema, {}
        for name, value in assignments.items():
            column = self.definition.column(name)
            if column not in self.definition.settable_columns():
                raise ValueError("The table numbers its rows itself.")
            typed_assignments[column.name] = expression(value).cast(
                schema[column.name].dataType
            )
        return typed_assignments

    def rewritten(
        self,
        files: Collection[str],
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StoredTable:
        """Rewrite the given files via :meth:`written`, transforming the rows that match the keys.

        ``keys_df`` holds key column values or the output of :func:`select_row_locators`.
        ``transform`` receives all matching rows plus some non-matching rows, and must return the
        latter unchanged. The remaining rows are copied without a shuffle.
        """
        keys_df = (
            keys_df.where(F.isnotnull(_ROW)) if _ROW in keys_df.columns else keys_df
        )
        small_files_df = self.located_in(
            files, f"_metadata.file_size < {_MIN_COPY_BYTES}"
        )
        large_files_df = self.located_in(
            files, f"_metadata.file_size >= {_MIN_COPY_BYTES}"
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            large_files_df.withColumn(_FILE_CODE, F.xxhash64(FILE)),
            keys_df,
            keys_df.count(),
        )
        with scratch.temporary_folder(self.catalog.spark, "edit") as temp_dir:
            staged_df = scratch.materialize(
                small_files_df.union(candidates_df.drop(_FILE_CODE)).drop(*LOCATION),
                temp_dir,
            )
            transformed_df = transform(staged_df)
            with _use_small_splits(self.catalog.spark):
                return self.written(transformed_df, unmatched_df)

    def written(self, df: DataFrame, copied_df: DataFrame | None = None) -> StoredTable:
        """Write rows to a new directory and return a snapshot containing only those rows.

        Rows in ``copied_df`` come directly from this table's files, so each task writes the rows
        it reads without a shuffle.
        """
        definition = self.definition
        spark = self.catalog.spark
        dir_name = make_unique_name(definition.identity)
        output_df = self._arranged(self._as_stored(df))
        if copied_df is not None:
            output_df = self._as_stored(copied_df).union(output_df)
        with scratch.own_folder(spark, self.catalog.path(dir_name)) as output_dir:
            with self.catalog.writable(definition, output_dir) as target_table:
                output_df.write.insertInto(target_table)
            parts = [
                name for name in filesystem.list_names(spark, output_dir) if "=" in name
            ]
        if not parts:
            scratch.remove_owned_path(spark, output_dir)
        return self._with(parts={f"{dir_name}/{part}": [] for part in parts})

    def replacing_files(
        self, files: Collection[str], new_table: StoredTable | None
    ) -> TableDefinition:
        """Return the definition with the given files replaced by the output of :meth:`written`."""
        parts = dict(self.definition.parts)
        removed_files_by_part = {}
        for file in files:
            removed_files_by_part.setdefault(posixpath.dirname(file), []).append(file)
        for part, removed_files in removed_files_by_part.items():
            parts[part] = sorted([*parts[part], *removed_files])
            if self._files_of(part) <= set(parts[part]):
                del parts[part]
        return self._combined(parts, new_table, self.rows_in(files) if files else None)

    def replacing_parts(
        self, old_table: StoredTable, new_table: StoredTable | None
    ) -> TableDefinition:
        """Return the definition with whole partition directories replaced by :meth:`written` output."""
        retained_definition = self.definition.only(
            self.definition.parts.keys() - old_table.definition.parts.keys()
        )
        return self._combined(
            retained_definition.parts,
            new_table,
            old_table.rows() if old_table.definition.parts else None,
        )

    def _combined(
        self,
        retained_parts: dict[str, list[str]],
        new_table: StoredTable | None,
        removed_df: DataFrame | None,
    ) -> TableDefinition:
        """Combine the retained and new partition directories and update the next row index.

        Indexes of retained rows are scanned only if the edit removes the maximum index.
        """
        combined_table = self._with(
            parts=retained_parts | (new_table.definition.parts if new_table else {})
        )
        if (old_next_index := self.definition.next_index) is None:
            return combined_table.definition
        new_next_index = _next_index(new_table.rows()) if new_table else 0
        if new_next_index < old_next_index:
            max_index_removed = (
                removed_df is not None and _next_index(removed_df) == old_next_index
            )
            new_next_index = (
                _next_index(combined_table.rows())
                if max_index_removed
                else old_next_index
            )
        return replace(combined_table.definition, next_index=new_next_index)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        definition, column_exprs = self.definition, {}
        for column in definition.columns:
            expr = quoted(column.name)
            if column.required:
                expr = f"coalesce({expr}, raise_error({literal(f'{expr} cannot be null.')}))"
            column_exprs[column.stored_as] = expr
        partition_expr = column_exprs.pop(definition.division, None)
        column_exprs[definition.division] = (
            season_partition_expr(partition_expr) if partition_expr else "'all'"
        )
        return df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()]
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so a small bucket produces one file and a large one is split across tasks."""
        definition = self.definition
        if definition.bucket_key is None:
            is_partitioned = bool(definition.name_of(definition.division))
            return df.hint("rebalance", *[definition.division] * is_partitioned)
        bucket_id = F.pmod(F.hash(definition.bucket_key), F.lit(definition.buckets))
        bucketed_df = df.withColumn(_BUCKET, bucket_id)
        return bucketed_df.hint("rebalance", definition.division, _BUCKET).drop(_BUCKET)

    def _in_splits(
        self, conditions: Sequence[str], extra_exprs: Sequence[str]
    ) -> DataFrame:
        unbucketed_definition = replace(self.definition, bucket_key=None)
        return self.catalog.spark.sql(
            self.catalog.query(unbucketed_definition, conditions, extra_exprs)
        )

    def _files_of(self, part: str) -> set[str]:
        file_names = filesystem.list_names(self.catalog.spark, self.catalog.path(part))
        return {f"{part}/{name}" for name in file_names}

    def _only(self, parts: Iterable[str]) -> StoredTable:
        return replace(self, definition=self.definition.only(parts))

    def _with(self, parts: dict[str, list[str]]) -> StoredTable:
        return replace(self, definition=replace(self.definition, parts=parts))


def count_rows_per_file(located_df: DataFrame) -> dict[str, int]:
    """Return the row count per data file for a DataFrame with :data:`LOCATION` columns."""
    return dict(located_df.groupBy(FILE).count().collect())


def select_row_locators(located_df: DataFrame, is_changed: Column) -> DataFrame:
    """Select each row's file path hash and row index. The index is null unless ``is_changed``."""
    # Without explode, Spark would defer the hash past a subquery's join and shuffle the file name.
    hashed_df = located_df.withColumn(_FILE_CODE, F.explode(F.array(F.xxhash64(FILE))))
    return hashed_df.select(_FILE_CODE, F.when(is_changed, F.col(_ROW)).alias(_ROW))


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size to limit memory use per task.

    Each task sorts its output, and ball-by-ball data is 40 times larger in memory than in Parquet.
    """
    with _split_size_lock:
        original_split_size = spark.conf.get(_SPLIT_SETTING)
        spark.conf.set(_SPLIT_SETTING, _COPIED_SPLIT)
        try:
            yield
        finally:
            spark.conf.set(_SPLIT_SETTING, original_split_size)


def _next_index(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max(INDEX) + 1, F.lit(0))).first()[0]
