"""Detect benchmark passages in training documents, allowing for word substitutions.

A document overlaps a benchmark item if they can be aligned with at most ``substitutions``
mismatches in ``window`` consecutive word positions. Words are lowercased runs of letters and
digits. Positions past the end of either text are mismatches. An item too short for this (under 11
words by default) overlaps documents that contain its exact word sequence, provided it is
*distinctive*. Non-distinctive items, such as "A" or "None of the above", also occur in clean
documents, so they are reported but do not count as contamination. Texts without words, including
empty and null ones, never overlap, and empty input returns no rows. A very long text is processed
by a single task, which holds all its words in memory.

Both sides are hashed with *spaced seeds* (Burkhardt and Kärkkäinen, 2003): masks that ignore
some positions. The masks are chosen so that at least one always avoids the substituted words, which
makes the search exact. The sides are joined on the hash and the words around each hit are compared.

A boilerplate phrase would join every item containing it to every document containing it. Such a
*skewed* seed is extended, on both sides of the join, with every mask that spans a full window. Items
sharing an extended seed overlap the same documents there, so keeping only the first is lossless.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    exclude_by_key,
)
from scorebox.llm.staging import Stage, broadcast_if_small, staged, temporary_stages
from scorebox.operators.relational import null_safe_join

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_BLOOM_BITS_PER_SEED = 3
_HIT_COLUMNS = (*DOC_KEY, "place", "item_id", "equal_words")


def _get_hashed_positions(mask: str) -> list[int]:
    return [pos for pos, symbol in enumerate(mask) if symbol == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and spaced seed masks, in which ``#`` is hashed and ``-`` is ignored.

    A short item is distinctive if it has at least ``distinctive_words`` distinct words.

    The remaining fields only affect performance. ``sieve_rows`` caps the broadcast Bloom filter of
    benchmark seeds, at 64 bits per row. It is effective up to about five seeds per row; beyond that
    more rows are shuffled. A seed is skewed if it occurs in more than ``crowd`` benchmark contexts.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "#-##---###")
    sieve_rows: int = 1 << 20
    crowd: int = 1024
    distinctive_words: int = 6

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + pos for pos in _get_hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        if not all(mask.startswith("#") for mask in self.masks):
            raise ValueError("A mask must start with '#'.")
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in shifted_masks):
                raise ValueError(
                    f"The masks would miss an overlap with places {replaced} changed."
                )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag whether each row overlaps any (item_id, text) row of the benchmark.

    Returns doc_id, ``contaminated`` and, for contaminated rows, the smallest overlapping
    ``item_id``, the maximum ``equal_words`` in a window, and the zero-based word positions of the
    first and last hit. For every row, ``common_item_id`` is the smallest ID among the items from
    :func:`find_excluded_items` that it contains in full.
    """
    rows = null_safe_join(
        select_keyed_text(docs).drop("text"),
        _find_overlaps(docs, benchmark, config),
        DOC_KEY,
        "left",
    )
    with temporary_stages(docs.sparkSession) as stage:
        if (
            hits := _find_short_item_matches(
                docs, find_excluded_items(benchmark, config), config, stage
            )
        ) is None:
            rows = rows.withColumn(
                "common_item_id", F.when(F.lit(False), F.col("item_id"))
            )
        else:
            common_matches = hits.groupBy(*DOC_KEY).agg(
                F.min("item_id").alias("common_item_id")
            )
            rows = null_safe_join(
                rows, broadcast_if_small(staged(common_matches)), DOC_KEY, "left"
            )
    is_contaminated = F.col("equal_words").isNotNull().alias("contaminated")
    detail_cols = ("item_id", "equal_words", "first_hit", "last_hit", "common_item_id")
    return rows.select("doc_id", is_contaminated, *detail_cols)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that do not overlap any benchmark item."""
    return exclude_by_key(docs, _find_overlaps(docs, benchmark, config))


def find_excluded_items(
    benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the short, non-distinctive (item_id, text) rows that never count as contamination."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    return items.where(_is_short(config) & ~_is_distinctive(config))


def _is_short(config: SpacedSeeds) -> Column:
    return F.size(_words()) < config.window - config.substitutions


def _is_distinctive(config: SpacedSeeds) -> Column:
    return F.size(F.array_distinct(_words())) >= config.distinctive_words


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Return one row per contaminated document, shuffling only seeds that pass the Bloom filter."""
    with temporary_stages(docs.sparkSession) as stage:
        items = benchmark.select("item_id", text_or_empty().alias("text"))
        contexts = stage(
            _explode_seeds(items, config.masks)
            .groupBy("seed", _context_words(config).alias("words"))
            .agg(F.min("item_id").alias("item_id"))
        )
        skewed_seeds = contexts.groupBy("seed").agg(
            (F.count("*") > config.crowd).alias("crowded")
        )
        skewed_seeds = broadcast_if_small(stage(skewed_seeds.where("crowded")))
        item_seeds = stage(
            _select_representative_contexts(
                _extend_skewed_seeds(contexts, skewed_seeds, config)
            )
        )

        candidates = _apply_bloom_filter(
            _explode_seeds(select_keyed_text(docs), config.masks), contexts, config
        )
        candidates = candidates.select(
            *DOC_KEY, "place", "seed", _context_words(config).alias("words")
        )
        hits = (
            _extend_skewed_seeds(candidates, skewed_seeds, config)
            .join(item_seeds, "seed")
            .withColumn("equal_words", _max_window_matches(config))
            .where(F.col("equal_words") >= config.window - config.substitutions)
            .select(*_HIT_COLUMNS)
        )
        short_items = items.where(_is_short(config) & _is_distinctive(config))
        if (
            exact_hits := _find_short_item_matches(docs, short_items, config, stage)
        ) is not None:
            hits = hits.union(exact_hits)
        overlaps = hits.groupBy(*DOC_KEY).agg(
            F.min("item_id").alias("item_id"),
            F.max("equal_words").alias("equal_words"),
            F.min("place").alias("first_hit"),
            F.max("place").alias("last_hit"),
        )
        return broadcast_if_small(staged(overlaps))


def _find_short_item_matches(
    docs: DataFrame, items: DataFrame, config: SpacedSeeds, stage: Stage
) -> DataFrame | None:
    """Return exact matches of short items in the documents, or None if no item has words."""
    length = F.size("test_words")
    short_items = items.select("item_id", _words().alias("test_words")).where(
        length > 0
    )
    short_items = stage(
        short_items.groupBy("test_words").agg(F.min("item_id").alias("item_id"))
    )
    masks = sorted(
        "#" * size for (size,) in short_items.select(length).distinct().collect()
    )
    if not masks:
        return None
    # Spark hashes an array element by element, so this equals the seed for a contiguous mask.
    item_seeds = short_items.withColumn(
        "seed", F.xxhash64(F.repeat(F.lit("#"), length), "test_words")
    )
    next_words = F.slice("words", F.col("place") + 1, len(masks[-1]))
    return (
        _apply_bloom_filter(
            _explode_seeds(select_keyed_text(docs), masks), item_seeds, config
        )
        .select(*DOC_KEY, "place", "seed", next_words.alias("words"))
        .join(item_seeds, "seed")
        .where(F.slice("words", 1, length) == F.col("test_words"))
        .withColumn("equal_words", length)
        .select(*_HIT_COLUMNS)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _word_at_offset(distance: int) -> Column:
    return F.get("words", F.col("place") + distance)


def _explode_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Emit one row per word and mask. Spark codegen passes ``words`` through without copying it."""
    hashes = [
        F.xxhash64(F.lit(mask), *map(_word_at_offset, _get_hashed_positions(mask)))
        for mask in masks
    ]
    # An inner explode would make Spark tokenize every text again to check for an empty array.
    tokenized = texts.withColumn("words", _words()).drop("text")
    tokenized = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    return tokenized.withColumn("seed", F.explode(F.array(*hashes)))


def _apply_bloom_filter(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Keep the rows whose seed passes a Bloom filter built from ``item_seeds``."""
    row, bits = _bloom_address(config)
    bloom_filter = item_seeds.groupBy(row.alias("row")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (row == F.col("row")) & (F.col("bits").bitwiseAND(bits) == bits)
    return doc_seeds.join(F.broadcast(bloom_filter), might_contain)


def _bloom_address(config: SpacedSeeds) -> tuple[Column, Column]:
    """Return a seed's Bloom filter row index and bitmask. Shift amounts are taken modulo 64."""
    shifts = [
        f"int(seed >> {58 - 6 * bit} & 63)" for bit in range(_BLOOM_BITS_PER_SEED)
    ]
    bits = F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))
    return F.pmod("seed", F.lit(config.sieve_rows)), bits


def _reach(config: SpacedSeeds) -> int:
    """Return the maximum offset of a seed from the start of a window that contains it."""
    return config.window - min(map(len, config.masks))


def _context_words(config: SpacedSeeds) -> Column:
    return F.array(*map(_word_at_offset, range(-_reach(config), config.window)))


def _extend_skewed_seeds(
    contexts: DataFrame, skewed_seeds: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Replace each skewed seed with one seed per enclosing window and set of ignored positions."""
    masks = [
        sum(1 << pos for pos in hashed_positions)
        for start in range(_reach(config) + 1)
        for num_matches in range(
            config.window - config.substitutions, config.window + 1
        )
        for hashed_positions in itertools.combinations(
            range(start, start + config.window), num_matches
        )
    ]
    extended_seeds = F.expr(
        f"transform(array({', '.join(f'{mask}L' for mask in masks)}),"
        " mask -> xxhash64(seed, mask, filter(words, (word, at) -> getbit(mask, at) = 1)))"
    )
    join_keys = F.when(F.col("crowded"), extended_seeds).otherwise(F.array("seed"))
    return contexts.join(skewed_seeds, "seed", "left").withColumn(
        "seed", F.explode(join_keys)
    )


def _select_representative_contexts(contexts: DataFrame) -> DataFrame:
    """Return (seed, item_id, test_words) per context, keeping only the first per extended seed."""
    sort_key = F.expr("struct(item_id IS NULL AS no_id, item_id, words AS test_words)")
    grouped = contexts.groupBy("seed", F.when(F.isnull("crowded"), F.col("words")))
    return grouped.agg(F.min(sort_key).alias("first")).select(
        "seed", "first.item_id", "first.test_words"
    )


def _max_window_matches(config: SpacedSeeds) -> Column:
    """Return the maximum number of matching words in any window around a hit."""
    match_bits = [
        F.when(F.col("words")[pos] == F.col("test_words")[pos], 1 << pos).otherwise(0)
        for pos in range(_reach(config) + config.window)
    ]
    match_mask = sum(match_bits, F.lit(0).cast("long"))
    window_masks = F.lit(
        [((1 << config.window) - 1) << start for start in range(_reach(config) + 1)]
    )
    return F.array_max(
        F.transform(window_masks, lambda mask: F.bit_count(match_mask.bitwiseAND(mask)))
    )
