"""Mine the top collocations per language using best-first branch and bound.

A phrase with count ``a`` is scored by the minimum Dice coefficient over its splits, in millionths:
2,000,000 a / (l + r), rounded down, where ``l`` and ``r`` are the counts of the two parts. A phrase
is never more frequent than its prefix, and ``r`` is at least ``a``. A phrase and all phrases that
start with it therefore share the *upper bound* 2,000,000 a / (count of its first word + a).

The search starts from all frequent unigrams and bigrams. Each iteration scans the corpus once to
extend the phrases with the highest bounds by one word on either side, which also reveals whether a
longer phrase subsumes them. A language has converged once every phrase whose bound reaches its
top-k score threshold has been expanded. No unseen phrase can then beat or tie that score, so the
result matches an exhaustive count even though most longer phrases are never counted.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.llm.phrase_counts import CountingConfig, WordBlocks, count_words
from scorebox.llm.staging import Stage, broadcast_if_small, staged, temporary_stages

_PHRASE_KEY = ["lang", "phrase"]
_DICE_SCALE = 2_000_000


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining the ``top`` phrases of 2 to ``most_words`` words.

    A phrase must occur at least ``least_count`` times. It is subsumed if a longer phrase that
    contains it has at least ``absorbing_percent`` percent of its count.
    """

    top: int = 2000
    most_words: int = 4
    least_count: int = 30
    absorbing_percent: int = 80

    def __post_init__(self) -> None:
        if min(self.top, self.most_words - 1, self.least_count) < 1:
            raise ValueError(
                "Ask for at least one phrase, of two words or more, that occurs."
            )


def find_collocations(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    counting_config: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Return the top non-subsumed phrases per language as (lang, rank, phrase, a, l, r, n, score).

    ``docs`` requires ``text`` and ``lang``. ASCII letters are lowercased, words are split on spaces
    and tabs, and phrases never span a line break or any of ``.,;:!?``. Overlapping occurrences all
    count, and ``n`` is the language's total word count. If splits tie for the minimum, the first
    provides ``l`` and ``r``. Score ties are broken by ``a`` descending, then by the phrase's UTF-8
    bytes.

    Null text is treated as empty, a null language as 'und', and invalid UTF-8 as U+FFFD. Duplicate
    rows count separately, other columns are ignored, and empty input returns no rows. A very long
    text is split by a single task, which needs tens of times the text's size in memory.
    """
    with temporary_stages(docs.sparkSession) as stage:
        corpus = WordBlocks.of(docs, counting_config, stage)
        counts = corpus.words(config.least_count)
        frontier = expanded = counts.select(*_PHRASE_KEY)
        for iteration in itertools.count():
            extensions = corpus.extensions(frontier, config.least_count)
            counts = stage(counts.union(extensions).distinct())
            scored = stage(_score_phrases(counts, config))
            # Double the lookahead whenever expanding the frontier to full length fails to converge.
            lookahead = config.top * 2 ** (
                1 + iteration // max(1, config.most_words - 2)
            )
            thresholds = broadcast_if_small(
                stage(
                    _compute_score_thresholds(
                        scored, needed=config.top, ahead=lookahead
                    )
                )
            )
            scored = scored.join(thresholds, "lang")
            frontier = stage(_select_frontier(scored, expanded, config, stage))
            if frontier.isEmpty():
                break
            expanded = expanded.union(frontier)
        top_phrases = _rank_top_phrases(
            scored.where("score >= needed"), config.top
        ).join(corpus.languages, "lang")
        return staged(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def _widen_count(count_col: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return F.col(count_col).cast("decimal(19, 0)")


def _dice_score(left_col: str, right_col: str) -> Column:
    return F.call_function(
        "div",
        _widen_count("a") * _DICE_SCALE,
        _widen_count(left_col) + _widen_count(right_col),
    )


def _score_phrases(counts: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute the upper ``bound`` and lowest-scoring split of each counted multi-word phrase.

    ``score`` is null if a counted phrase subsumes it, or if one of its parts is not yet counted.
    """
    words = F.split("phrase", " ")
    num_words = count_words("phrase")

    def subphrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    phrases = counts.where(num_words > 1)
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), num_words - 1)))
    for side, text in {
        "l": subphrase(1, F.col("cut")),
        "r": subphrase(F.col("cut") + 1, num_words),
    }.items():
        part_counts = counts.toDF("lang", "part", side)
        splits = splits.withColumn("part", text).join(
            part_counts, ["lang", "part"], "left"
        )
    contained = F.explode(F.array(subphrase(1, num_words - 1), subphrase(2, num_words)))
    # One-word extensions suffice: any subsuming phrase contains one that also subsumes the phrase.
    extension_counts = phrases.select(
        "lang", contained.alias("phrase"), F.col("a").alias("around")
    )
    stats = (
        splits.unionByName(extension_counts, allowMissingColumns=True)
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.max("a").alias("a"),
            F.min(_dice_score("l", "a")).alias("bound"),
            F.max("around").alias("around"),
            # Null scores sort first, so a single uncounted part leaves the phrase unscored.
            F.min(
                F.when(
                    F.col("cut") > 0,
                    F.struct(_dice_score("l", "r").alias("score"), "cut", "l", "r"),
                )
            ).alias("weakest"),
        )
    )
    is_subsumed = (
        _widen_count("around") * 100 >= _widen_count("a") * config.absorbing_percent
    )
    score = F.when(~is_subsumed.eqNullSafe(True), F.col("weakest.score")).alias("score")
    return stats.where("a > 0").select(
        *_PHRASE_KEY, "a", "bound", "weakest.l", "weakest.r", score
    )


def _compute_score_thresholds(scored: DataFrame, **ranks: int) -> DataFrame:
    """Return each language's score at the given ranks, rounded down, or 0 if it has fewer phrases.

    Scores are bucketed by their first two digits, so the window sees a few hundred rows at most. A
    slightly low threshold only makes the search slightly wider.
    """
    bucket_width = F.pow(
        10, F.greatest(F.length(F.col("score").cast("string")) - 2, F.lit(0))
    ).cast("long")
    bucketed = scored.select(
        "lang", (F.col("score") - F.col("score") % bucket_width).alias("score")
    )
    histogram = bucketed.groupBy("lang", "score").agg(F.count("score").alias("count"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("score"))
    )
    thresholds = [
        F.max(F.when(F.col("reached") >= rank, F.col("score")).otherwise(0)).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        histogram.withColumn("reached", cumulative_count)
        .groupBy("lang")
        .agg(*thresholds)
    )


def _select_frontier(
    scored: DataFrame, expanded: DataFrame, config: MiningConfig, stage: Stage
) -> DataFrame:
    """Select the phrases to expand next for languages that have not converged.

    Subsumption lowers the top-k threshold and corpus scans are expensive, so this expands down to
    the ``ahead`` threshold. A phrase's suffixes are included to count the parts of its extensions.
    """
    num_words = count_words("phrase")
    candidates = scored.where(num_words < config.most_words).where("bound >= ahead")
    candidates = candidates.join(expanded, _PHRASE_KEY, "left_anti")
    active_langs = candidates.where("bound >= needed").select("lang").distinct()
    active_langs = broadcast_if_small(stage(active_langs))
    suffixes = F.transform(
        F.sequence(F.lit(1), num_words - 1),
        lambda start: F.array_join(
            F.slice(F.split("phrase", " "), start, num_words), " "
        ),
    )
    frontier = candidates.join(active_langs, "lang").select(
        "lang", F.explode(suffixes).alias("phrase")
    )
    return frontier.distinct().join(expanded, _PHRASE_KEY, "left_anti")


def _rank_top_phrases(phrases: DataFrame, top_k: int) -> DataFrame:
    """Keep the top k phrases per language, ranking in hash buckets first as ties are unbounded."""
    num_buckets = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        phrases = phrases.withColumn("rank", F.row_number().over(window).cast("long"))
        phrases = phrases.where(F.col("rank") <= top_k)
    return phrases
