"""Test label model parameter recovery and toxicity classification on held-out documents.

The insults, including those in an invented language, are synthetic test data.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from scorebox.llm.label_model import LabelModel
from scorebox.llm.lexicons import NUM_FOLDS, learn_lexicons
from scorebox.llm.regression import fit_weights
from scorebox.llm.staging import staged
from scorebox.llm.terms import TermCounts, without_overlaps
from scorebox.llm.toxicity import THRESHOLD, fit_toxicity, remove_toxic
from scorebox.llm.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    DenseLexicon,
    Lexicon,
    FeatureExtractor,
)
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    words,
)

ENGLISH_TOXIC_WORDS = ["idiot", "stupid", "scum", "moron", "pathetic"]
SYNTHETIC_TOXIC_WORDS = ["grubnak", "grubnel", "grubnoth", "zarkof", "zarkim"]


def make_labels(spark, rows):
    return frame(spark, rows, "doc_id long, toxic int")


def get_flagged_ids(model, docs_df):
    return {
        row.doc_id for row in model.score(docs_df).collect() if row.score >= THRESHOLD
    }


@pytest.fixture(scope="module")
def rows():
    """Build a corpus where every fifth document is toxic, alternating English and invented insults."""
    rng, rows = random.Random(10), []
    for doc_id in range(900):
        text = words(rng, rng.randrange(5, 120), vocabulary=900)
        if doc_id % 5 == 0:
            text += rng.sample(
                SYNTHETIC_TOXIC_WORDS if doc_id % 10 else ENGLISH_TOXIC_WORDS, 3
            )
        rows.append((doc_id, " ".join(rng.sample(text, len(text)))))
    return rows + make_edge_case_rows(1001)


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    edge_case_labels = [(0, 1), (501, None), (None, 1), (502, 0), (502, 1), (99_999, 1)]
    return fit_toxicity(
        documents(spark, rows),
        make_labels(spark, labels + edge_case_labels),
        training_rows=600,
    )


def test_classifies_held_out_documents_correctly(spark, rows, model):
    assert get_flagged_ids(model, documents(spark, rows)) == set(range(0, 900, 5))


def plain_terms(text):
    counts = Counter()
    for word in regex.findall(
        r"[\p{L}\p{N}\p{M}]+", "".join(c.lower()[0] for c in text)
    ):
        counts.update(
            [word, *[f"{word[:size]}-" for size in range(4, min(len(word), 7) + 1)]]
        )
    return {
        **counts,
        **{f"{term}+": count for term, count in counts.items() if count > 1},
    }


def reference_vote(lf, text):
    if isinstance(lf, DenseLexicon):
        total = sum(
            count for term, count in plain_terms(text).items() if term in lf.terms
        )
        return total >= max(lf.at_least, len(text.encode()) / lf.bytes_each)
    if isinstance(lf, Lexicon):
        matched_terms = plain_terms(text).keys() & lf.terms
        return (
            len(matched_terms) + sum(term.endswith("+") for term in matched_terms)
            >= lf.at_least
        )
    return bool(regex.search(lf.expression, text, regex.ASCII))


def test_terms_votes_and_scores_match_python_reference(spark, rows, model):
    texts = [text or "" for _, text in rows] + [
        "You are an IDIOT, idiot. Shut up!",
        "zarkof " * 2,
    ]
    term_counts = TermCounts.of(pa.array(texts))
    terms = [{} for _ in texts]
    for row, term, count in zip(
        term_counts.rows,
        term_counts.vocabulary.take(term_counts.ids),
        term_counts.counts,
    ):
        terms[row][term.as_py()] = count
    assert terms == list(map(plain_terms, texts))

    votes = np.array(
        [[reference_vote(lf, text) for lf in model.voters] for text in texts]
    )
    assert np.array_equal(
        FeatureExtractor(model.voters).features(pa.array(texts)), np.nonzero(votes)
    )

    expected = []
    for doc_id, (doc_terms, doc_votes) in enumerate(zip(terms, votes)):
        features = [
            *doc_terms,
            *[f"[{lf.name}]" for lf, vote in zip(model.voters, doc_votes) if vote],
        ]
        log_odds = model.intercept + sum(
            model.weights.get(feature, 0) for feature in features
        )
        expected.append((doc_id, 1 / (1 + math.exp(-log_odds))))
    scores_df = model.score(documents(spark, list(enumerate(texts))))
    assert_same_rows(scores_df.select("doc_id", "score"), expected)


def test_lexicons_do_not_leak_held_out_fold_labels(spark):
    texts = [(generate_text(n, 50), 0.0, n % NUM_FOLDS) for n in range(200)]
    texts += [
        (f"f{fold} all", 1.0, fold) for fold in range(NUM_FOLDS) for _ in range(6)
    ]
    texts += [("plain and simple", 0.0, n % NUM_FOLDS) for n in range(100)]
    schema = "text_hash long, family long, text string, label double, fold int"
    labelled_df = frame(spark, [(n, None, *row) for n, row in enumerate(texts)], schema)
    for held_out, lexicons in enumerate(learn_lexicons(labelled_df, staged)):
        assert lexicons[-1].terms == {
            "all",
            *[f"f{n}" for n in range(NUM_FOLDS) if n != held_out],
        }


def test_regression_recovers_weights_from_soft_labels():
    rng = np.random.default_rng(2)
    weights = np.array([3.0, -2.0, 0.0, 1.0])
    features = rng.random((5000, 4)) < 0.2
    targets = 1 / (1 + np.exp(2.5 - features @ weights))
    intercept, fitted_weights = fit_weights(
        *np.nonzero(features), targets, rng.uniform(1, 9, len(features))
    )
    assert [intercept, *[fitted_weights.get(n, 0) for n in range(4)]] == pytest.approx(
        [-2.5, *weights], abs=0.01
    )


@pytest.mark.parametrize("changes", [0, 3])
def test_duplicates_of_long_toxic_document_do_not_bias_model(spark, rows, changes):
    rng = random.Random(4)
    benign_text = " ".join(f"{n:04d}calm" for n in range(1000))
    duplicates = [
        (2000 + n, f"{mutate_text(rng, benign_text, changes)} stupid idiot")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (n, 1) for n, _ in duplicates
    ]
    model = fit_toxicity(
        documents(spark, rows + duplicates), make_labels(spark, labels)
    )
    eval_df = documents(spark, [*rows, duplicates[0], (3000, benign_text)])
    assert get_flagged_ids(model, eval_df) == {*range(0, 900, 5), 2000}


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    rng = random.Random(5)
    insults = [f"{n:04d}grub" for n in range(2100)]
    shuffled = [word for _ in range(8) for word in rng.sample(insults, len(insults))]
    texts = [
        " ".join(shuffled[start : start + 30]) for start in range(0, len(shuffled), 30)
    ]
    labels = [(n, int(n < len(texts))) for n in range(len(texts) + 1000)]
    texts += [generate_text(n, 200) for n in range(1000)]
    model = fit_toxicity(
        documents(spark, list(enumerate(texts))), make_labels(spark, labels)
    )
    assert model.voters[-1].terms == set(insults)
    unseen_rows = [
        (n, " ".join(insults[n : n + 30])) for n in range(0, len(insults), 30)
    ]
    scores_df = model.score(documents(spark, [*unseen_rows, (-1, "calm words")]))
    scores = dict(collect_rows(scores_df.select("doc_id", "score")))
    assert 100 * scores.pop(-1) < THRESHOLD <= min(scores.values())


def test_weak_supervision_alone_learns_english_insults_deterministically(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, make_labels(spark, []))
    assert get_flagged_ids(model, docs_df) == set(range(0, 900, 10))
    assert (
        fit_toxicity(docs_df.repartition(5), make_labels(spark, [])).weights
        == model.weights
    )


def test_every_row_is_scored_on_text_only(spark, model):
    rows = make_edge_case_rows(1)
    scores = model.score(documents(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= row.score < 0.1 for row in scores)
    assert len({(row.text_hash, row.score) for row in scores}) == len(
        {t or "" for _, t in rows}
    )


def test_filter_detects_toxicity_at_end_of_long_text(spark, model):
    toxic_text = f"{generate_text('long', 100_000)} STUPID,idiot!"
    docs_df = documents(
        spark, [(1, toxic_text), (1, "fine"), (None, "grubnak zarkof"), (None, None)]
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), [(1, "fine"), (None, None)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "calm words")]])
def test_non_toxic_corpus_gets_low_scores(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, make_labels(spark, [(1, 0), (2, 0)]))
    assert [score < 0.1 for *_, score in collect_rows(model.score(docs_df))] == [
        True
    ] * len(rows)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.5, 0.7, 0.4], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.full(6, 2.0)
    )

    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[mask].mean() for mask in votes.T], abs=0.05
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.8 > 0.1 > abs(model.correlations[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.1


def test_benign_words_sharing_a_toxic_stem_are_not_flagged(spark, model):
    docs_df = documents(spark, [(1, "the path to an idiom, morose and stupendous")])
    assert get_flagged_ids(model, docs_df) == set()


def test_extracts_distinct_words_and_stems_per_document():
    texts = pa.array(["skipped", "«ÉCOLE»—a_b, école!", "", "…", "B"])[1:]
    accented_terms = ["école", "écol-", "école-", "école+", "écol-+", "école-+"]
    for vocabulary, expected in [
        (None, {*[(0, term) for term in accented_terms], (0, "a"), (0, "b"), (3, "b")}),
        (["x", "b", "écol-", "b"], {(0, "écol-"), (0, "b"), (3, "b")}),
        (["b+", "écol-+"], {(0, "écol-+")}),
        ([], set()),
    ]:
        term_counts = TermCounts.of(
            texts, None if vocabulary is None else pa.array(vocabulary, pa.string())
        )
        pairs = zip(
            term_counts.rows, term_counts.vocabulary.take(term_counts.ids).to_pylist()
        )
        assert sorted(pairs) == sorted(expected)


def test_removes_overlapping_lexicon_terms():
    terms = ["grubn-", "grubnak", "grub-", "zarkof", "zarko-", "zarkim", "zark"]
    assert without_overlaps(terms) == ["grubn-", "zarkof", "zarkim", "zark"]
    assert without_overlaps(["grub-+", "grubnak+", "grubnak"]) == ["grub-+", "grubnak"]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("You are such an IDIOT.", {"name-calling", "personal attack"}),
        (
            "shut up or I will hurt you, m0ron",
            {"dismissal", "threat", "disguised abuse"},
        ),
        ("Thanks, and please come to Scunthorpe.", {"courtesy"}),
        ("", set()),
    ],
)
def test_text_triggers_expected_labelling_functions(text, names):
    texts = pa.array([text])
    terms = TermCounts.of(texts)
    assert {
        lf.name for lf in DEFAULT_LABELLING_FUNCTIONS if lf.votes(texts, terms)[0]
    } == names
