"""Tests for the corpus jobs on the sample tables and for the pipeline on a synthetic corpus."""

import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scorebox.llm import expected, jobs
from scorebox.llm.encoding import get_tokenizer_path
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, generate_text


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, expected.NEAREST_VECTORS_SQL),
        (jobs.near_duplicate_groups, expected.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.fill_in_middle_examples, expected.FILL_IN_MIDDLE_SQL),
        (jobs.best_collocations, expected.BEST_COLLOCATIONS_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups", "fill_in_middle", "collocations"],
)
def test_job_matches_reference_sql(spark, sample_folder, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
        )
    actual = job(spark, sample_folder).toArrow()
    reference = connection.sql(statement).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        reference.schema.names,
        reference.schema.types,
    )
    assert_same_rows(actual, reference)


def test_toxicity_predictions_are_accurate_on_holdout_set(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    labels_df = jobs.read_table(spark, folder, "labels")
    predictions = (
        jobs.toxicity_scores(spark, folder).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0], confusion_matrix


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.repeated_lines, jobs.token_shards]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_folder, job):
    result_df = job(spark, sample_folder)
    rows_before = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collect_rows(result_df)) == sorted(rows_before)


def write_corpus_folder(spark, folder, rows, benchmark_texts=()):
    rows = [
        (doc_id, text, [None, "a", "b"][n % 3]) for n, (doc_id, text) in enumerate(rows)
    ]
    tables = {
        "documents": documents(spark, rows, "doc_id long, text string, source string"),
        "labels": frame(spark, [(0, 0), (None, None)], "doc_id long, toxic int"),
        "benchmark": frame(
            spark, list(enumerate(benchmark_texts)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    benchmark_text = generate_text("question", 30)
    rows = [(n, generate_text(n, 150)) for n in range(90)]
    # The insults are synthetic test data.
    rows += [(n, f"{generate_text(n, 80)} you stupid idiot") for n in range(100, 110)]
    rows += [
        (200 + n, mutate_text(rng, generate_text(n, 150), n % 2)) for n in range(10)
    ]
    rows += [
        (n, f"{generate_text(n, 80)} {mutate_text(rng, benchmark_text, 2)}")
        for n in range(300, 310)
    ]
    long_text = generate_text("long", 30_000)
    rows += [
        (90, long_text),
        (109, f"{long_text} you stupid idiot"),
        (209, f"{long_text} again"),
    ]
    rows += [(309, f"{generate_text('another', 30_000)} {benchmark_text}")]
    edge_cases = make_edge_case_rows(1000)
    folder = write_corpus_folder(spark, tmp_path, rows + edge_cases, [benchmark_text])

    docs = jobs.read_table(spark, folder, "documents")
    stage_outputs = []
    columns = docs.columns
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        run_stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            docs.orderBy("_metadata.file_path", "_metadata.row_index").collect()
        )

    *filter_outputs, mixed_rows, token_index = stage_outputs
    expected_doc_ids = {doc_id for doc_id, _ in rows}
    for output_rows, first_dropped_id in zip(
        filter_outputs, (100, 200, 300), strict=True
    ):
        expected_doc_ids -= set(range(first_dropped_id, first_dropped_id + 10))
        assert {
            row.doc_id for row in output_rows if row.doc_id in range(1000)
        } == expected_doc_ids
    # Edge-case rows are clean, so only deduplication drops them. Rows with no words are exempt.
    texts = [text for _, text in edge_cases]
    has_words = [bool((text or "").encode().split()) for text in texts]
    deduplicated = [
        row
        for n, row in enumerate(edge_cases)
        if texts.index(row[1]) == n or not has_words[n]
    ]
    for output_rows, expected_rows in zip(
        filter_outputs, (edge_cases, deduplicated, deduplicated), strict=True
    ):
        assert_same_rows(
            [row[:2] for row in output_rows if row.doc_id not in range(1000)],
            expected_rows,
        )
    assert set(mixed_rows) <= set(filter_outputs[-1]) and 90 in {
        row.doc_id for row in mixed_rows
    }
    assert max(Counter(mixed_rows).values()) == 2

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    token_ids = [
        [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2]
        for row in mixed_rows
    ]
    assert [
        (row.doc_id, row.ids_crc32)
        for row in sorted(token_index, key=lambda row: row.start)
    ] == [
        (row.doc_id, zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(mixed_rows, token_ids)
    ]


def test_write_tokens_preserves_order_with_large_file_numbers(spark, tmp_path):
    file_numbers = [(20_000, 0), (99_999, 999), (99_999, 1000), (100_000, 0)]
    for i, (partition_id, file_index) in enumerate(file_numbers):
        table = pa.table({"doc_id": [-2 * i, -2 * i - 1], "text": ["one", "two"]})
        pq.write_table(
            table, tmp_path / f"part-{partition_id:05d}-job-c{file_index:03d}.parquet"
        )
    index_df = corpus_pipeline.write_tokens(
        spark, spark.read.parquet(str(tmp_path)), str(tmp_path)
    )
    assert [row.doc_id for row in index_df.orderBy("start").collect()] == list(
        range(0, -8, -1)
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_write_tokens_preserves_dataframe_sort_order(spark, tmp_path, from_files):
    docs = documents(spark, [(n, "text") for n in range(30)])
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    index_df = corpus_pipeline.write_tokens(
        spark, docs.orderBy(-docs.doc_id), str(tmp_path)
    )
    assert [row.doc_id for row in index_df.orderBy("start").collect()] == list(
        range(29, -1, -1)
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, []))
        )
        == []
    )
