"""Jobs that run each operator over a full table with production settings.

Every job takes ``(spark, data_dir)``. The data directory contains the Parquet tables ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). The files in ``sql`` are DuckDB reference queries for some jobs.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.llm import (
    bpe,
    curriculum,
    decontamination,
    jaccard,
    line_chunks,
    substrings,
    top_k,
)
from scorebox.llm.collocations import find_collocations
from scorebox.llm.encoding import get_tokenizer_path
from scorebox.llm.fill_in_middle import fill_in_middle, restore_text
from scorebox.llm.shingles import SimilarityConfig
from scorebox.llm.token_counts import prefix_token_counts
from scorebox.llm.token_store import write_token_store
from scorebox.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from scorebox.sources.scratch import new_scratch_path

# Sampling weights at the start, middle and end of training. The schedules average 5, 2 and 1: the
# first decays, the second peaks midway and the third ramps up at the end.
SCHEDULES = ((6.5, 4.75, 4.0), (1.25, 2.5, 1.75), (0.25, 0.75, 2.25))
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return whether doc_id is in the third held out for evaluation. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents using the ``labels`` rows that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~held_out()))


def write_and_verify_token_store(docs: DataFrame, *order_by: str | Column) -> DataFrame:
    """Write a token store to shared scratch storage and read every row back through its index."""
    spark = docs.sparkSession
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, EOS_TOKEN_ID, order_by
    )
    return store.read(store.keys(spark), packed=True).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "copy",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a curriculum 1.5 times the corpus size (at most two epochs) and list its contents."""
    docs = read_table(spark, data_dir, "documents")
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.write_mix(docs, schedules, new_scratch_path(spark, "mix"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items.

    A match is 11 of 13 consecutive words of an item, or a distinctive short item.
    """
    docs = read_table(spark, data_dir, "documents")
    return decontamination.detect_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five vectors by inner product for each vector whose id is divisible by 50."""
    vectors = top_k.quantise_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_groups(
        docs, SimilarityConfig(width=4, threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids in doc_id order and return each document's offset and checksum."""
    return write_and_verify_token_store(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context length."""
    docs = read_table(spark, data_dir, "documents")
    return prefix_token_counts(docs, get_tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            held_out().alias("held_out"),
            "score",
            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, get_tokenizer_path("byte_bpe_50k.json"), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split and format, with digests of the output and restored text."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    texts = {"output_sha256": F.col("output"), "restored_sha256": restore_text()}
    digests = {name: F.sha2(text, 256) for name, text in texts.items()}
    return examples.withColumns(digests).drop("output")


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words occurring at least 30 times."""
    return find_collocations(read_table(spark, data_dir, "documents"))
