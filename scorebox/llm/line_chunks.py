"""Deduplicate chunks of lines across the corpus.

Texts are split into content-defined chunks. At each line break, a rolling hash is computed over the
nearby line hashes, and the text is split at its local minima. Chunk boundaries therefore depend
only on nearby lines, so a passage is chunked the same way wherever it appears. Chunks with equal
hashes are then compared byte for byte, and only the first occurrence is kept.

Only whole chunks are removed. When the surrounding text differs, a repeated run of two or three
lines rarely contains a whole chunk, while a run of ten almost always does. A few lines remain at
either end of a long run.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.llm.documents import DOC_KEY, select_keyed_text
from scorebox.llm.staging import staged
from scorebox.operators.relational import null_safe_join


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined line chunking.

    The rolling hash spans ``window`` lines, and a chunk boundary must have a lower hash than the
    ``radius`` line breaks on either side. Chunks have at least ``radius + 1`` lines unless the text
    is shorter, and about twice that on average.
    """

    window: int = 2
    radius: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.radius < 1:
            raise ValueError(
                "The window must be 1 to 64 lines and the radius at least 1."
            )

    def chunks(self, text: Column) -> Column:
        """Split the text into chunks. Joining them with line feeds restores the original."""

        def slice_lines(lines: Column, bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, i: F.array_join(
                    F.slice(lines, bounds[i] + 1, end - bounds[i]), "\n"
                ),
            )

        def chunk_lines(lines: Column) -> Column:
            hashes = _let(
                F.transform(lines, lambda line: F.xxhash64(line)), self._rolling_hashes
            )
            return _let(
                _let(hashes, self._cuts), lambda bounds: slice_lines(lines, bounds)
            )

        return _let(F.split(text, "\n"), chunk_lines)

    def _rolling_hashes(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of the window ending at each line."""

        def hash_window(_: Column, pos: Column) -> Column:
            lags = range(self.window)
            terms = [
                _rotate_left(coalesce_zero(F.get(hashes, pos - lag)), lag)
                for lag in lags
            ]
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return F.transform(hashes, hash_window)

    def _cuts(self, hashes: Column) -> Column:
        """Return the index of each chunk's first line, followed by the total line count."""
        n_lines, radius = F.size(hashes), self.radius

        def is_boundary(pos: Column) -> Column:
            neighbours = [
                F.get(hashes, pos + step) for step in range(-radius, radius + 1) if step
            ]
            is_interior = (pos > radius) & (pos < n_lines - radius)
            return pos.isin(0, n_lines) | is_interior & (
                F.get(hashes, pos) < F.least(*neighbours)
            )

        return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate line chunks, keeping the first occurrence of each.

    Returns doc_id, the remaining ``text``, ``n_chunks``, ``n_removed`` and ``removed_bytes`` for
    each input row.

    Lines are split on line feeds. Only chunks with at least two non-blank lines can be removed, so
    single lines and empty texts are kept. Occurrences are ordered by doc_id (nulls last), then text
    hash, then position in the text. Rows with the same id and text are treated as one document and
    all get the same result. Null text is treated as empty, and empty input returns no rows. Each
    text, however long, is chunked by one task, which holds all its lines in memory.
    """
    texts = select_keyed_text(docs)
    chunks = config.chunks(F.col("text"))
    annotated = _join_positions(
        texts, _find_duplicate_chunks(texts, chunks), "left"
    ).select(
        "doc_id",
        F.octet_length("text").alias("n_bytes"),
        chunks.alias("chunks"),
        F.coalesce("places", F.array()).alias("places"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("chunks") - 1), "places"
    )
    text = F.array_join(
        F.transform(retained_positions, lambda pos: F.col("chunks")[pos]), "\n"
    )
    return annotated.withColumn("text", text).select(
        "doc_id",
        "text",
        F.size("chunks").cast("long").alias("n_chunks"),
        F.size("places").cast("long").alias("n_removed"),
        (F.col("n_bytes") - F.octet_length("text")).cast("long").alias("removed_bytes"),
    )


def _find_duplicate_chunks(texts: DataFrame, chunks: Column) -> DataFrame:
    """Return the chunk positions to remove (``places``) for each document with duplicates.

    Skew is limited because a very frequent chunk is only a key in aggregations, which are partially
    aggregated before the shuffle, and in joins, which adaptive query execution splits.
    """
    exploded_chunks = F.posexplode(chunks).alias("place", "chunk")
    positions = F.collect_set("place").alias("places")
    n_nonblank_lines = F.size(
        F.filter(F.split("chunk", "\n"), lambda line: line.rlike(r"\S"))
    )
    chunk_hashes = staged(
        texts.select(*DOC_KEY, exploded_chunks)
        .where(n_nonblank_lines > 1)
        .select(*DOC_KEY, "place", _fingerprint(F.col("chunk")).alias("hash"))
    )
    duplicate_hashes = chunk_hashes.groupBy("hash").count().where("count > 1")
    candidate_positions = staged(
        null_safe_join(chunk_hashes, duplicate_hashes, ["hash"], "left_semi")
        .groupBy(*DOC_KEY)
        .agg(positions)
    )
    candidates = _join_positions(texts, candidate_positions, "inner").select(
        *DOC_KEY, F.inline(_let(chunks, _chunks_at_positions))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC_KEY, "place")
    first_seen = candidates.groupBy("chunk").agg(F.min(sort_key).alias("first"))
    duplicates = null_safe_join(candidates, first_seen, ["chunk"]).where(
        sort_key > F.col("first")
    )
    return duplicates.groupBy(*DOC_KEY).agg(positions)


def _join_positions(texts: DataFrame, positions: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join texts to positions, so all calls reuse one text shuffle without sorting."""
    return null_safe_join(texts, positions.hint("shuffle_hash"), DOC_KEY, how)


def _fingerprint(chunk: Column) -> Column:
    """Hash a chunk to find candidates for byte comparison. Collisions only affect performance."""
    return F.xxhash64(chunk)


def _chunks_at_positions(chunks: Column) -> Column:
    return F.transform(
        "places", lambda i: F.struct(i.alias("place"), chunks[i].alias("chunk"))
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, -bits % 64))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise recompute it for every array element in a lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
