"""A stored table for streaming upserts whose cost scales with batch size rather than table size."""

import math
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebox.operators.relational import union_all
from scorebox.sources import filesystem

# Legacy folder names omit the first batch ID. In that format, every 64th batch is a full snapshot.
_LEGACY_SNAPSHOT_INTERVAL = 64


class _BatchSegment(NamedTuple):
    """A folder holding the net changes of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read Parquet table that resolves each key to the rows of its latest batch.

    Each batch appends a segment folder. Readers use only one committed segment per batch, so
    replays and partial writes have no effect. With ``merge_every=16``, every 16th batch compacts
    the previous 15, every 256th the previous 255, and so on. Write amplification and the number of
    segments to read therefore both grow logarithmically with the number of batches.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    merge_every: int = 16

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("A merge takes at least two batches.")

    def upsert(
        self, batch_id: int, updates_df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``updates_df``; delete keys found only in ``keys``."""
        changes_df = updates_df.withColumn("is_row", F.lit(True))
        if keys is not None:
            changes_df = union_all(
                [changes_df, keys.withColumn("is_row", F.lit(False))]
            )
        changes_df = changes_df.withColumn("batch", F.lit(batch_id).cast("long"))
        first_batch_id = batch_id
        if segments_to_compact := self._absorbed_by(batch_id):
            changes_df = self._newest(
                self._stored(segments_to_compact).unionByName(changes_df)
            )
            first_batch_id = segments_to_compact[-1].first
        # Tombstones must be retained while an older segment may still contain the key.
        if first_batch_id == 0:
            changes_df = changes_df.where("is_row")
        segment_path = posixpath.join(
            self.folder, f"{batch_id:012d}-{first_batch_id:012d}-{uuid.uuid4().hex}"
        )
        # Sorting enables data skipping for readers that filter on the first key column.
        changes_df.sortWithinPartitions(*self.keys).write.parquet(segment_path)

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        if segments := self._in_force():
            return (
                self._newest(self._stored(segments))
                .where("is_row")
                .drop("is_row", "batch")
            )
        raise FileNotFoundError(f"No batch has been published to {self.folder} yet.")

    def superseded(self) -> list[str]:
        """Return the segment paths that can be expired, as no new reader or replay needs them."""
        latest_batch_id = max((segment.last for segment in self._in_force()), default=0)
        required_segments = self._in_force(before=latest_batch_id)
        return [
            segment.folder
            for segment in self._runs()
            if segment.last < latest_batch_id and segment not in required_segments
        ]

    def _stored(self, segments: list[_BatchSegment]) -> DataFrame:
        return self.spark.read.parquet(*[segment.folder for segment in segments])

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        return (
            changes_df.withColumn("age", F.rank().over(newest_first))
            .where("age = 1")
            .drop("age")
        )

    def _absorbed_by(self, batch_id: int) -> list[_BatchSegment]:
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        earlier_segments = self._in_force(before=batch_id) if span > 1 else []
        return [
            segment for segment in earlier_segments if segment.last > batch_id - span
        ]

    def _in_force(self, before: float = math.inf) -> list[_BatchSegment]:
        """Return committed segments that cover each batch exactly once, newest first."""
        active_segments = []
        for segment in reversed(self._runs()):
            if segment.last < before and filesystem.exists(
                self.spark, f"{segment.folder}/_SUCCESS"
            ):
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _runs(self) -> list[_BatchSegment]:
        segments = []
        for name in filesystem.list_names(self.spark, self.folder):
            last_id, *other_ids = map(int, name.split("-")[:-1])
            first_id = (
                other_ids[0]
                if other_ids
                else last_id if last_id % _LEGACY_SNAPSHOT_INTERVAL else 0
            )
            segments.append(
                _BatchSegment(first_id, last_id, posixpath.join(self.folder, name))
            )
        return segments
