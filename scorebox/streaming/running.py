"""Start streaming queries and replay recorded data through them."""

import threading
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorebox.sources.scratch import new_scratch_path

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_stream_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files as a stream as they land in a folder."""
    return spark.readStream.schema(schema).parquet(folder)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, **trigger: Any
) -> StreamingQuery:
    """Start a checkpointed streaming query, resuming from an existing checkpoint if there is one.

    State never expires in these queries, so it defaults to on-disk RocksDB storage rather than the
    heap, with one partition per core. Explicit session settings override these defaults.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split rows by arrival time into consecutive batches of roughly equal size."""
    arrival_micros = F.unix_micros(arrival_column)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0] or []
    batch_index = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries),
        start=F.lit(0),
    )
    return [df.where(batch_index == i) for i in range(len(boundaries) + 1)]


def replay(
    batches: Iterable[DataFrame], start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay recorded rows through a streaming job one batch at a time, simulating scheduled runs.

    For each batch, ``start_query(stream, availableNow=True)`` starts the job, which resumes from
    its checkpoint, processes the available data and stops.
    """
    input_path = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        input_path = input_path or new_scratch_path(spark, "inbox")
        batch_df.write.mode("append").parquet(input_path)
        query = start_query(
            read_parquet_stream(spark, input_path, batch_df.schema), availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
