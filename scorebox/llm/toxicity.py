"""Score toxicity with a linear classifier trained by weak supervision.

1. Learn additional labelling functions (LFs) from any ground-truth labels; see :mod:`lexicons`.
2. Apply all LFs to all documents, and estimate their reliability with :mod:`label_model`.
3. Fit a logistic regression to the posterior labels, using terms and LF votes as features.

Duplicates add no evidence: identical texts and labelled near-duplicates are counted once.
A score depends only on the document's full text. Null texts and texts with no words get the base
rate, and empty input returns no scores. Each text is processed by a single task, which needs about
100 times the text's size in memory.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.llm.arrays import (
    flatten_list_column,
    listed,
    cache_per_worker,
    release_memory_and_return,
    small_batches,
)
from scorebox.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    unicode_text,
    exclude_by_key,
)
from scorebox.llm.jaccard import find_similarity_groups
from scorebox.llm.label_model import LabelModel, logistic
from scorebox.llm.lexicons import (
    NUM_FOLDS,
    NO_FOLD,
    learn_lexicons,
    find_discriminative_terms,
)
from scorebox.llm.regression import fit_weights
from scorebox.llm.staging import (
    Stage,
    broadcast_if_small,
    default_setting,
    staged,
    temporary_stages,
)
from scorebox.llm.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    FeatureExtractor,
    LabellingFunction,
)
from scorebox.operators.relational import null_safe_join, get_latest_records

THRESHOLD = 0.7

# Bounds the number of distinct vote patterns, whose counts are collected to the driver.
_MAX_LABELLING_FUNCTIONS = 16
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` is keyed by term, or by LF name in square brackets."""

    voters: tuple[LabellingFunction, ...]
    label_model: LabelModel
    intercept: float
    weights: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and a ``score`` from 0 to 1; higher means more likely toxic."""
        lfs = [lf for lf in self.voters if _feature_name(lf) in self.weights]
        terms = sorted(self.weights.keys() - set(map(_feature_name, lfs)))
        weights = np.array(
            [self.weights[name] for name in (*map(_feature_name, lfs), *terms)]
        )
        get_model = _broadcast_value(
            docs.sparkSession, (FeatureExtractor(lfs, terms), self.intercept, weights)
        )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            extractor, intercept, weights = get_model()
            for batch in small_batches(batches):
                rows, features = extractor.features(batch["text"])
                sums = np.bincount(rows, weights[features], len(batch))
                yield batch.select(DOC_KEY).append_column(
                    "score", pa.array(logistic(intercept + sums))
                )

        return _prepare_texts(docs).mapInArrow(
            predict, "doc_id long, text_hash long, score double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    training_rows: int = 30_000,
) -> ToxicityModel:
    """Train a toxicity model on documents and (doc_id, toxic) labels. ``labels`` may be empty.

    A label applies to all duplicates of its text; null and conflicting labels are ignored. The
    lexicons and label model are trained without sampling. The regression is fitted in a single task
    on a stratified sample of up to about ``training_rows`` rows, half of them likely toxic and each
    weighted by its inverse sampling rate. Model size is unbounded: it includes every term that is
    used by a labelling function or has a weight.
    """
    if len(lfs) > _MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"At most {_MAX_LABELLING_FUNCTIONS} voters can be given; merge some lexicons."
        )
    spark = docs.sparkSession
    texts = _prepare_texts(docs)
    with temporary_stages(spark) as stage:
        labelled = _prepare_labelled_texts(texts, labels, stage)
        with default_setting(spark, *_ARROW_BATCH_BYTES):
            extractors = [
                FeatureExtractor((*lfs, *fold_lfs))
                for fold_lfs in learn_lexicons(labelled, stage)
            ]
            lfs = extractors[NO_FOLD].voters
            votes = stage(_compute_votes(texts, labelled, extractors, stage))
            label_model, patterns = _fit_label_model(votes, lfs, training_rows)

            uniform_hash = F.pmod(F.xxhash64("text_hash"), F.lit(1 << 52)) / (1 << 52)
            sampled_votes = null_safe_join(votes, patterns, ["votes", "label"]).where(
                uniform_hash < F.col("rate")
            )
            sample = texts.join(broadcast_if_small(stage(sampled_votes)), "text_hash")
            sample = stage(get_latest_records(sample, ["text_hash"], ["doc_id"]))
            weights = _fit_regression(sample, lfs, stage)
    base_rate = label_model.toxic_share
    intercept = weights.pop(None, math.log(base_rate / (1 - base_rate)))
    return ToxicityModel(lfs, label_model, intercept, weights)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    toxic_keys = (
        model.score(docs).where(F.col("score") >= threshold).select(*DOC_KEY).distinct()
    )
    with default_setting(docs.sparkSession, *_ARROW_BATCH_BYTES):
        return exclude_by_key(docs, broadcast_if_small(staged(toxic_keys)))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_text(docs).withColumn("text", unicode_text())


def _feature_name(voter: LabellingFunction) -> str:
    return f"[{voter.name}]"


def _broadcast_value(spark: SparkSession, value: object) -> Callable:
    """Broadcast a value once per executor, using cloudpickle to include its class definitions."""
    return cache_per_worker(spark, cloudpickle.dumps(value), pickle.loads)


def _prepare_labelled_texts(
    texts: DataFrame, labels: DataFrame, stage: Stage
) -> DataFrame:
    """Return distinct labelled texts with ``label``, ``fold`` and ``family`` columns.

    ``family`` is the near-duplicate cluster id, or null for a text with no near-duplicates.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("int")).alias("label")
    )
    with temporary_stages(texts.sparkSession) as temp_stage:
        valid_labels = broadcast_if_small(
            temp_stage(mean_labels.where("label IN (0, 1)"))
        )
        by_text = texts.join(valid_labels, "doc_id").groupBy("text_hash", "text")
        deduped = temp_stage(
            by_text.agg(F.avg("label").alias("label")).where("label IN (0, 1)")
        )
        components = find_similarity_groups(
            deduped.selectExpr("text_hash AS doc_id", "text")
        )
        members = components.selectExpr("doc_id AS text_hash", "component_id AS family")
        duplicate_clusters = members.groupBy("family").count().where("count > 1")
        members = temp_stage(
            null_safe_join(members, duplicate_clusters, ["family"], "left_semi")
        )
        fold = F.pmod(F.coalesce("family", "text_hash"), F.lit(NUM_FOLDS)).cast("int")
        labelled = deduped.join(broadcast_if_small(members), "text_hash", "left")
        return stage(labelled.withColumn("fold", fold))


def _compute_votes(
    texts: DataFrame,
    labelled: DataFrame,
    extractors: Sequence[FeatureExtractor],
    stage: Stage,
) -> DataFrame:
    """Compute the ``votes`` bitmask of each distinct text, using the extractor for its fold."""
    get_extractors = _broadcast_value(texts.sparkSession, extractors)

    def apply_lfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                rows, lf_ids = get_extractors()[fold].features(fold_batch["text"])
                bitmasks = np.bincount(rows, 1 << lf_ids, len(fold_batch)).astype(
                    np.int64
                )
                yield fold_batch.drop_columns(["text", "fold"]).append_column(
                    "votes", pa.array(bitmasks)
                )

    def with_votes(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        schema = f"{df.select(*passthrough_cols).schema.toDDL()}, votes long"
        return df.select(*passthrough_cols, "text", "fold").mapInArrow(
            apply_lfs, schema
        )

    labelled_votes = stage(with_votes(labelled, "text_hash", "family", "label"))
    unlabelled_votes = with_votes(texts.withColumn("fold", F.lit(NO_FOLD)), "text_hash")
    unlabelled_votes = unlabelled_votes.join(
        broadcast_if_small(labelled_votes), "text_hash", "left_anti"
    )
    votes = labelled_votes.unionByName(unlabelled_votes, allowMissingColumns=True)
    # Collapse near-duplicates with the same votes and label, keeping the smallest text_hash.
    grouped = votes.groupBy(
        "family", F.coalesce("family", "text_hash"), "votes", "label"
    )
    return grouped.agg(F.min("text_hash").alias("text_hash")).select(
        *labelled_votes.columns
    )


def _fit_label_model(
    votes: DataFrame, lfs: Sequence[LabellingFunction], training_rows: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted model and the ``posterior`` and sampling ``rate`` per (votes, label)."""
    patterns = votes.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    bitmasks, labels, counts = (column.to_numpy() for column in patterns.columns)
    matrix = _vote_matrix(bitmasks, len(lfs))
    model = LabelModel.fit(matrix, counts, labels, np.array([lf.lean for lf in lfs]))
    posterior = np.where(np.isnan(labels), model.posterior(matrix), labels)
    strata = (posterior > 0.5).astype(int)
    rates = np.minimum(1.0, training_rows / 2 / np.bincount(strata, counts, 2)[strata])
    columns = {
        "votes": bitmasks,
        "label": patterns["label"],
        "posterior": posterior,
        "rate": rates,
    }
    return model, F.broadcast(votes.sparkSession.createDataFrame(pa.table(columns)))


def _vote_matrix(bitmasks: np.ndarray, num_lfs: int) -> np.ndarray:
    return bitmasks[:, None] >> np.arange(num_lfs) & 1


def _fit_regression(
    sample: DataFrame, lfs: Sequence[LabellingFunction], stage: Stage
) -> dict[str | None, float]:
    """Fit weights for the LF votes and discriminative terms. The intercept is keyed by None."""
    soft_labelled = sample.withColumns({"label": F.col("posterior"), "fold": F.lit(0)})
    terms = sorted(
        find_discriminative_terms(soft_labelled, 0, stage)
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )
    get_extractor = _broadcast_value(sample.sparkSession, FeatureExtractor((), terms))
    num_lfs = len(lfs)

    def with_term_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, term_ids = get_extractor().features(batch["text"])
            column = listed(
                term_ids.astype(np.int32),
                np.searchsorted(rows, np.arange(len(batch) + 1)),
            )
            yield batch.drop_columns("text").append_column("ids", column)

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("text_hash")
        term_ids, lengths = flatten_list_column(examples["ids"])
        rows, lf_ids = np.nonzero(_vote_matrix(examples["votes"].to_numpy(), num_lfs))
        intercept, weights = fit_weights(
            np.concatenate(
                [rows, np.repeat(np.arange(len(lengths)), lengths)], dtype=np.int32
            ),
            np.concatenate([lf_ids, term_ids + num_lfs], dtype=np.int32),
            examples["posterior"].to_numpy(),
            1 / examples["rate"].to_numpy(),
        )
        return pa.table(
            {"feature": [*weights, -1], "weight": [*weights.values(), intercept]}
        )

    df = sample.select("text_hash", "votes", "posterior", "rate", "text")
    examples = df.mapInArrow(
        with_term_ids, f"{df.drop('text').schema.toDDL()}, ids array<int>"
    )
    schema = "feature long, weight double"
    weights_df = examples.groupBy().applyInArrow(
        lambda group: release_memory_and_return(fit(group)), schema
    )
    feature_names = [*map(_feature_name, lfs), *terms, None]
    return {feature_names[feature]: weight for feature, weight in weights_df.collect()}
