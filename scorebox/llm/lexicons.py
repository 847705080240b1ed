"""Learn lexicon voters from labelled texts in any language.

A lexicon overfits the texts it was learned from, so a model trained on those votes would overweight
it. To avoid this leakage, the labelled texts are split into folds and each fold uses lexicons
learned from the other folds. Unlabelled texts use the lexicons learned from all folds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import small_batches
from scorebox.llm.staging import Stage
from scorebox.llm.terms import (
    REPEAT_MARKER,
    MIN_STEM_LENGTH,
    TermCounts,
    without_overlaps,
)
from scorebox.llm.voters import DenseLexicon, Lexicon

NUM_FOLDS = 4
# Fold id for unlabelled texts. Holding it out retains all labelled texts.
NO_FOLD = NUM_FOLDS

_MIN_TOXIC_TEXTS = 3
# Log-likelihood ratio and precision thresholds for discriminative and high-confidence terms.
_TELLING, _CERTAIN = 8.0, 20.0
_LEAST_PRECISION, _CERTAIN_PRECISION = 0.5, 0.9


def learn_lexicons(labelled: DataFrame, stage: Stage) -> list[tuple[Lexicon, ...]]:
    """Learn out-of-fold lexicons for each fold of (text_hash, text, label, family, fold) rows.

    A passage shared by toxic texts makes all its rare words correlate with toxicity. A term is
    therefore only used as a standalone signal if it is also the top-ranked term of a toxic text.
    """
    candidates = find_discriminative_terms(labelled, NUM_FOLDS, stage).where(
        F.col("precision") > _LEAST_PRECISION
    )
    ranked_terms = stage(_drop_overlapping_terms(stage(candidates)))
    toxic_texts = labelled.where("label = 1").select("text_hash", "fold", "text")
    matches = (
        _explode_terms(toxic_texts).join(ranked_terms, "term").where("fold <> left_out")
    )
    top_terms = matches.groupBy("left_out", "text_hash").agg(
        F.min("rank")["term"].alias("term")
    )
    top_terms = top_terms.select(
        "left_out", "term", F.lit(True).alias("best")
    ).distinct()
    is_certain = (F.col("evidence") >= _CERTAIN) & (
        F.col("precision") > _CERTAIN_PRECISION
    )
    learned_terms = ranked_terms.join(top_terms, ["left_out", "term"], "left").select(
        "left_out", "term", F.when(F.col("best"), is_certain).alias("certain")
    )
    terms_by_fold = [{} for _ in range(NUM_FOLDS + 1)]
    for held_out_fold, term, certain in learned_terms.collect():
        terms_by_fold[held_out_fold][term] = certain
    return list(map(_build_lexicons, terms_by_fold))


def find_discriminative_terms(
    texts: DataFrame, n_folds: int, stage: Stage
) -> DataFrame:
    """Return each ``term`` strongly associated with toxicity, with ``evidence`` and ``precision``.

    ``evidence`` is the log-likelihood ratio. Terms are scored with each fold held out in turn
    (``left_out``), and finally with none. A near-duplicate cluster (``family``) counts as one text
    per label, containing the union of its terms. The base rate is the toxic fraction of terms
    rather than of texts, because longer texts contain more terms.
    """
    count_cols = [f"cell_{i}" for i in range(2 * max(n_folds, 1))]
    cell = (F.col("fold") * 2 + (F.col("label") > 0.5).cast("int")).alias("cell")
    singletons = texts.where("family IS NULL").select("text", cell)
    cluster_terms = _explode_terms(
        texts.where("family IS NOT NULL").select("text", "family", cell)
    ).distinct()
    schema = ", ".join(["term string", *[f"{name} int" for name in count_cols]])
    partial_counts = singletons.mapInArrow(
        lambda batches: _count_terms(count_cols, batches), schema
    ).union(
        cluster_terms.select(
            "term", *[(F.col("cell") == i).cast("int") for i in range(len(count_cols))]
        )
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    totals = stage(totals.where(sum(map(F.col, count_cols)) >= _MIN_TOXIC_TEXTS))

    def sum_out_of_fold(cols: list[str]) -> str:
        return (
            f"{' + '.join(cols)} - array({', '.join([*cols[:n_folds], '0'])})[left_out]"
        )

    counts = totals.withColumn(
        "left_out", F.explode(F.lit(list(range(n_folds + 1))))
    ).selectExpr(
        "left_out",
        "term",
        f"{sum_out_of_fold(count_cols[::2])} AS clean",
        f"{sum_out_of_fold(count_cols[1::2])} AS toxic",
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = F.col("base")
    base_rate_agg = ((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).alias("base")
    counts = counts.join(
        F.broadcast(counts.groupBy("left_out").agg(base_rate_agg)), "left_out"
    )
    precision = F.try_divide(toxic, toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    llr = toxic * F.log(precision / base_rate) + clean_llr
    is_discriminative = (
        (toxic >= _MIN_TOXIC_TEXTS) & (precision > base_rate) & (llr >= _TELLING)
    )
    return counts.where(is_discriminative).select(
        "left_out", "term", llr.alias("evidence"), precision.alias("precision")
    )


def _count_terms(
    count_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate term counts so that a frequent term emits only one row per batch."""
    for batch in small_batches(batches):
        term_counts = TermCounts.of(batch["text"])
        cell_ids, n_terms = batch["cell"].to_numpy()[term_counts.rows], len(
            term_counts.vocabulary
        )
        counts = {
            name: np.bincount(
                term_counts.ids[cell_ids == cell], minlength=n_terms
            ).astype(np.int32)
            for cell, name in enumerate(count_cols)
        }
        yield pa.record_batch({"term": term_counts.vocabulary, **counts})


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term``."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            term_counts = TermCounts.of(batch["text"])
            rows = batch.drop_columns("text").take(term_counts.rows)
            yield rows.append_column(
                "term", term_counts.vocabulary.take(term_counts.ids)
            )

    return texts.mapInArrow(
        extract_terms, f"{texts.drop('text').schema.toDDL()}, term string"
    )


def _drop_overlapping_terms(terms: DataFrame) -> DataFrame:
    """Drop terms that match the same word as a stronger term and add ``rank`` (lower is better)."""
    # Break ties in favour of the longer term: "pathetic" should not make "path-" toxic.
    tiebreaker = f"-length(rtrim('-{REPEAT_MARKER}', term)) AS brevity"
    ranked = terms.withColumn(
        "rank", F.expr(f"struct(-evidence AS doubt, {tiebreaker}, term)")
    )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pruned_terms = list(map(without_overlaps, batch["terms"].to_pylist()))
            yield pa.record_batch(
                {"left_out": batch["left_out"], "terms": pruned_terms}
            )

    # Only terms with the same minimum-length stem can match the same word.
    by_stem = ranked.groupBy(
        "left_out", F.substring("term", 1, MIN_STEM_LENGTH).alias("stem")
    )
    sorted_terms = by_stem.agg(
        F.sort_array(F.collect_list("rank"))["term"].alias("terms")
    )
    pruned = sorted_terms.mapInArrow(prune, "left_out int, terms array<string>")
    return ranked.join(
        pruned.selectExpr("left_out", "explode(terms) AS term"), ["left_out", "term"]
    )


def _build_lexicons(terms: dict[str, bool | None]) -> tuple[Lexicon, ...]:
    """Build voters from terms flagged certain (True), likely (False) or not standalone (None)."""
    certain_terms, likely_terms = (
        frozenset(term for term, is_certain in terms.items() if is_certain is expected)
        for expected in (True, False)
    )
    return (
        Lexicon("learned, certain", 5.0, certain_terms),
        Lexicon("learned, likely", 2.0, likely_terms),
        Lexicon("learned, several", 2.0, frozenset(terms), at_least=2),
        DenseLexicon("learned, dense", 2.0, frozenset(terms), at_least=2),
    )
