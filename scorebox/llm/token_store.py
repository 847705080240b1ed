"""Store token ids in raw binary shards, with constant-time lookup by document.

A store is a directory on any file system accessible to both Spark and Arrow:

``shards/*.ids``
    Concatenated token ids, as 16-bit little-endian integers, or 32-bit if the ids require it.
``index/*.hash`` and ``index/*.slots``
    Keys are partitioned by CRC-32. Each partition's minimal perfect hash function maps a key to a
    slot holding its shard, offset and length, plus a fingerprint used to reject unknown keys.
``keys``
    A Parquet table of all keys. A key consists of a nullable doc_id and ``copy``, a zero-based row
    number within that doc_id in storage order.
``manifest.json``
    The list of committed files, written last. Each task attempt writes its own files, and only
    attempts that Spark accepted are listed, so failed or retried tasks cannot corrupt a store.
"""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.llm import arrays
from scorebox.llm.documents import unicode_text
from scorebox.llm.encoding import Encoder, load_tokenizer
from scorebox.llm.perfect_hash import PerfectHash, hash_rows
from scorebox.llm.staging import temporary_stages
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.sources.filesystem import (
    create_text,
    exists,
    resolve_arrow_path,
    qualify_path,
)

_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"
_FINGERPRINT_SEED = 1 << 32
_ENCODE_BATCH_BYTES = 4 << 20
_ID_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing store. ``shards`` holds (file name, global token offset) pairs."""

    folder: str
    dtype: str
    shards: list[tuple[str, int]]
    parts: list[str | None]
    _functions: dict[int, PerfectHash] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at an absolute path or URI. Does not require a Spark session."""
        return cls(folder, **json.loads(_read_file(folder, "manifest.json")))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        A lookup costs one read for the index slot and one for the ids.
        """
        partition_id = zlib.crc32(f"{doc_id or 0}:{copy}".encode()) % len(self.parts)
        key = pa.record_batch(
            {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        )
        location = self._locate(partition_id, key)
        return self._ids(location) if len(location) else None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the (doc_id, copy) key of every stored row."""
        return spark.read.parquet(f"{self.folder}/keys")

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Fetch documents by (doc_id, copy) using the index, skipping keys that are not found.

        Returns the key, ``start`` (the global token offset), ``n_tokens`` and ``ids``. ``ids`` is
        an array, or binary-encoded little-endian unsigned 32-bit integers if ``packed`` is set.
        """
        requested = keys.selectExpr("bigint(doc_id) AS doc_id", "bigint(copy) AS copy")
        requested = requested.where("copy >= 0").withColumn(
            "part", _index_partition_id(len(self.parts))
        )
        locations = (
            requested.repartitionByRange("part", "doc_id", "copy")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate_all, f"doc_id long, copy long, {_LOCATION_SCHEMA}")
        )
        # Set the partition count explicitly: these rows are tiny relative to the data they locate.
        by_shard = locations.repartition(2 * len(self.shards) + 1, "shard")
        ids_type = "binary" if packed else "array<int>"
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(self._fetch_all, packed),
            f"doc_id long, copy long, start long, n_tokens long, ids {ids_type}",
        )

    def _locate_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for run in arrays.iter_run_slices(partition_ids):
                yield self._locate(
                    int(partition_ids[run.start]), batch[run].drop_columns("part")
                )

    def _locate(self, partition_id: int, key_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Look up keys in one index partition and return the matches with their locations."""
        keys = _key_matrix(key_batch)
        name = self.parts[partition_id]
        entries = np.zeros(len(keys), _SLOT)
        if name is not None:
            if partition_id not in self._functions:
                data = _read_file(self.folder, f"{name}.hash")
                self._functions[partition_id] = PerfectHash.from_bytes(data)
            slots = np.maximum(self._functions[partition_id].slots(keys), 0)
            first_slot = slots.min()
            num_slots = np.ptp(slots) + 1
            with _open_file(self.folder, f"{name}.slots") as file:
                entries = _read_items(file, _SLOT, first_slot, num_slots)[
                    slots - first_slot
                ]
        for column in _LOCATION_COLUMNS:
            key_batch = key_batch.append_column(
                column, pa.array(entries[column].astype(np.int64))
            )
        return key_batch.filter(
            entries["fingerprint"] == hash_rows(keys, _FINGERPRINT_SEED)
        )

    def _fetch_all(
        self, packed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        to_column = arrays.packed if packed else arrays.listed
        by_shard = (
            batch[run]
            for batch in batches
            for run in arrays.iter_run_slices(batch["shard"].to_numpy())
        )
        for batch in by_shard:
            _, shard_start = self.shards[batch["shard"][0].as_py()]
            for chunk in arrays.split_by_size(
                batch["n_tokens"].to_numpy(), _ID_BATCH_SIZE
            ):
                locations = batch[chunk]
                offsets = arrays.lengths_to_offsets(locations["n_tokens"].to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": locations["doc_id"],
                        "copy": locations["copy"],
                        "start": shard_start + locations["offset"].to_numpy(),
                        "n_tokens": locations["n_tokens"],
                        "ids": to_column(self._ids(locations).astype("<i4"), offsets),
                    }
                )

    def _ids(self, locations: pa.RecordBatch) -> np.ndarray:
        """Read token ids from one shard, coalescing adjacent locations into a single read."""
        offsets = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        name, _ = self.shards[locations["shard"][0].as_py()]
        with _open_file(self.folder, name) as file:
            chunks = [
                _read_items(
                    file, np.dtype(self.dtype), offsets[run.start], lengths[run].sum()
                )
                for run in arrays.iter_run_slices(
                    offsets - arrays.lengths_to_offsets(lengths)[:-1]
                )
            ]
        return np.concatenate(chunks)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order_by: Sequence[str | Column] = ("doc_id",),
    keys_per_part: int = 1 << 18,
) -> TokenStore:
    """Tokenise each row, append ``end_id``, and write the store to a new directory.

    Rows are sorted by ``order_by`` ascending, nulls first, with ties broken by text hash. Null or
    empty text is stored as just ``end_id``. Each range partition becomes a shard, and empty input
    produces a store with no shards. Each text is encoded by a single task, regardless of length.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder):
        raise FileExistsError(f"A token store needs a new folder, but {folder} exists.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    dtype = "<u2" if max_id < 1 << 16 else "<u4"
    encoder = arrays.cache_per_worker(spark, definition, Encoder)

    sort_key = F.struct(*order_by, F.xxhash64("text")).alias("turn")
    texts = docs.select(
        F.col("doc_id").cast("long"), unicode_text().alias("text"), sort_key
    )
    texts = texts.repartitionByRange("turn").sortWithinPartitions("turn").drop("turn")
    with temporary_stages(spark) as stage:
        write_shard = partial(_write_shard, folder, encoder, end_id, dtype)
        schema = "doc_id long, file string, offset long, n_tokens long"
        records = stage(texts.mapInArrow(write_shard, schema))
        shards, records = _number_shards(records)
        doc_groups = OrderedGroups.of(records, ["doc_id"], ["shard", "offset"])
        records = doc_groups.with_running_totals(copy=F.lit(1)).rows
        records = records.withColumn("copy", F.col("copy") - 1)
        records.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        partition_names = _write_index(
            records, folder, 1 + records.count() // keys_per_part
        )
    manifest = {"dtype": dtype, "shards": shards, "parts": partition_names}
    create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(folder, **manifest)


def _write_shard(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    name = f"shards/{_attempt_name(TaskContext.get().partitionId())}.ids"
    file, tokens_written = None, 0
    with ExitStack() as stack:
        for batch in arrays.small_batches(batches, _ENCODE_BATCH_BYTES):
            file = file or stack.enter_context(_create_file(folder, name))
            ids, lengths = encoder().encode(batch["text"])
            file.write(np.insert(ids.astype(dtype), np.cumsum(lengths), end_id))
            offsets = tokens_written + arrays.lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(name, len(batch)),
                    "offset": offsets[:-1],
                    "n_tokens": lengths + 1,
                }
            )


def _number_shards(records: DataFrame) -> tuple[list[tuple[str, int]], DataFrame]:
    """List the shards (at most one per partition) and map each record's file to a shard id."""
    sizes = sorted(records.groupBy("file").agg(F.sum("n_tokens")).collect())
    names = [name for name, _ in sizes]
    starts = arrays.lengths_to_offsets([size for _, size in sizes])[:-1].tolist()
    shard_ids = pa.table(
        {"file": pa.array(names, pa.string()), "shard": np.arange(len(names))}
    )
    joined = records.join(
        F.broadcast(records.sparkSession.createDataFrame(shard_ids)), "file"
    )
    return list(zip(names, starts, strict=True)), joined.drop("file")


def _index_partition_id(num_partitions: int) -> Column:
    return F.expr("crc32(concat(coalesce(doc_id, 0), ':', copy))") % num_partitions


def _write_index(
    records: DataFrame, folder: str, num_partitions: int
) -> list[str | None]:
    """Write the index partitions in parallel and return their names (None for empty ones)."""

    def write_partition(table: pa.Table) -> pa.Table:
        keys = _key_matrix(table)
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.slots(keys)
        entries = np.zeros(len(keys), _SLOT)
        entries["fingerprint"][slots] = hash_rows(keys, _FINGERPRINT_SEED)
        for column in _LOCATION_COLUMNS:
            entries[column][slots] = table[column].to_numpy()
        name = f"index/{_attempt_name(table['part'][0].as_py())}"
        for extension, data in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", entries.tobytes()),
        ):
            with _create_file(folder, f"{name}.{extension}") as file:
                file.write(data)
        return pa.table({"part": table["part"][:1], "name": [name]})

    grouped = records.withColumn("part", _index_partition_id(num_partitions)).groupBy(
        "part"
    )
    names = dict(
        grouped.applyInArrow(write_partition, "part long, name string").collect()
    )
    return [names.get(partition_id) for partition_id in range(num_partitions)]


def _key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    doc_ids = rows["doc_id"]
    columns = [doc_ids.fill_null(0), doc_ids.is_null().cast(pa.int64()), rows["copy"]]
    return np.stack([column.to_numpy() for column in columns], axis=1)


def _attempt_name(partition_id: int) -> str:
    return f"{partition_id:010d}-{TaskContext.get().taskAttemptId()}"


def _create_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(f"{folder}/{name}")
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path)


def _open_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(f"{folder}/{name}")
    return fs.open_input_file(path)


def _read_file(folder: str, name: str) -> bytes:
    with _open_file(folder, name) as file:
        return file.read()


def _read_items(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    data = file.read_at(int(count) * dtype.itemsize, int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype, int(count))
