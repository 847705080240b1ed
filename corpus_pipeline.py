"""Pipeline from raw documents to token shards in training order. Part of :mod:`scorebox.llm`.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. All stages but the last return rows of ``docs`` with the same columns.
Null text is treated as empty, IDs may be null or duplicated, and empty input yields empty output.
Each text is read in full by a single task, regardless of its length.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.llm import curriculum, jobs
from scorebox.llm.decontamination import remove_contaminated
from scorebox.llm.jaccard import remove_near_duplicates
from scorebox.llm.shingles import SimilarityConfig
from scorebox.llm.staging import staged, temporary_stages
from scorebox.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised toxicity classifier on ``docs`` and keep rows scoring below 0.7."""
    return remove_toxic(docs, jobs.fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles.

    Keeps the first row of each duplicate cluster and all rows that contain no words.
    """
    return remove_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with the benchmark.

    A row overlaps if it matches 11 of 13 consecutive words of a benchmark item, or contains a
    distinctive short item.
    """
    return remove_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to meet each source's target and return them in curriculum order.

    Each row is used at most twice. Rows that contain no words are excluded.
    """
    return curriculum.build_ordered_mix(
        docs, curriculum.assign_schedules_round_robin(docs, jobs.SCHEDULES)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store every row's ids in a new ``tokens-*`` folder inside ``spark.checkpoint.dir``.

    Rows keep their order, which is the curriculum's: that of their Parquet files, or else the one
    in which they come. Returns doc_id, start, n_tokens, ids_crc32 and copy, as read back.
    """
    if not _has_parquet_row_order(docs):
        docs = staged(docs.select("doc_id", "text"))
    metadata = docs.metadataColumn("_metadata")
    path = metadata["file_path"]
    # Numbers in Spark's file names can exceed their zero padding, so lexical order is not enough.
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return jobs.write_and_verify_token_store(
        docs, part_number, F.length(path), path, metadata["row_index"]
    )


def _has_parquet_row_order(docs: DataFrame) -> bool:
    """Return whether ``docs`` exposes a Parquet row index and has no sort in its query plan."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    plan = docs._jdf.queryExecution().analyzed().treeString()
    return not re.search(r"^\W*Sort ", plan, re.MULTILINE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    *filter_stages, (_, output_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with temporary_stages(spark) as stage:
        for _, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return staged(output_stage(spark, docs, sf_dir))
