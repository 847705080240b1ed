"""Small corpora for tests. All text is synthetic, and some is deliberately malformed."""

import random

from pyspark.sql import functions as F

from tests.building import frame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size draw slice words seed place chunk node label score text_hash turn".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\n\n\n\n\n",
    "nul\x00byte \x00\x00 and\x1cseparator\xa0no-break em\x85next",
    "ÉCOLE İstanbul ΟΔΟΣ é ß 你好，世界 🏏🏏 \U0001f468‍\U0001f469",
    "a" * 3000,
    "ab " * 2000,
]


def words(rng, num_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(seed, num_words):
    return " ".join(words(random.Random(seed), num_words))


def mutate_text(rng, text, num_changes):
    """Return the text with ``num_changes`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows(first_id):
    """Build rows with each edge-case text twice, a duplicate row, a conflicting ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    next_id = first_id + len(rows)
    rows += [(next_id, generate_text("twice", 40))] * 2
    rows += [
        (next_id + 1, generate_text("one", 40)),
        (next_id + 1, generate_text("other", 40)),
    ]
    return [
        *rows,
        (None, generate_text("one", 40)),
        (None, generate_text("nameless", 40)),
        (None, None),
    ]


def documents(spark, rows, columns="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    docs_df = frame(spark, rows, columns).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def assert_jvm_only(build_df, monkeypatch):
    """Build and collect a DataFrame, failing if any Python code is sent to the executors."""
    from pyspark.core import rdd

    def fail_on_python_code(*_):
        raise AssertionError("Python code was sent to the executors.")

    with monkeypatch.context() as patched:
        patched.setattr(rdd, "_prepare_for_python_RDD", fail_on_python_code)
        return build_df().collect()
