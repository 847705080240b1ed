"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of
each form its completion, with a loss mask that marks the characters to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.staging import staged
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.relational import null_safe_join

_SIDES = ("chosen", "rejected")
_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn concatenates ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.
    The loss mask covers the text and ``closing`` of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    null_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, self._turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for :meth:`render` as zero-based, end-exclusive character spans."""

        def add_turn(acc: Column, turn: Column) -> Column:
            turn_end = acc["length"] + F.length(self._turn(turn))
            span = F.struct(
                (acc["length"] + F.length(self._header(turn))).alias("start"),
                (turn_end - len(self.separator)).alias("end"),
            )
            is_trained_role = turn["role"].isin(*self.trained_roles)
            spans = F.when(is_trained_role, F.array_append(acc["spans"], span))
            return F.struct(
                turn_end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("length"), F.array().cast(_SPANS).alias("spans")
        )
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _header(self, turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(self.null_role))
        return F.concat(F.lit(self.opening), role, F.lit(self.after_role))

    def _turn(self, turn: Column) -> Column:
        return F.concat(
            self._header(turn), turn["text"], F.lit(self.closing + self.separator)
        )


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair two tables of (conv_id, turn, role, text) by conv_id, and render each pair as one row.

    Returns conv_id, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``,
    ``rejected_mask`` and ``usable``, which is true when both masks are non-empty.

    Turns are compared by number, role and text. Null text is treated as empty, and null turn
    numbers sort first. Rows are deduplicated before the single shuffle. Ties on turn number are
    broken by role and text. A missing conversation is treated as empty, and identical conversations
    have empty completions. Rows with a null conv_id are dropped, and empty inputs return no rows.
    Text is not escaped, but masks remain correct even if it contains the template's markers.

    Pairs are never truncated, so each must fit in one row and one task. Use
    :func:`format_in_pages` for longer conversations.
    """
    pairs = _pair_turns(_extract_turns(chosen, rejected), "conv_id")
    return _render_pairs(pairs, F.col("common"), template, "conv_id")


def format_in_pages(
    chosen: DataFrame,
    rejected: DataFrame,
    page_turns: int,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Like :func:`format_preferences`, but with one row per ``page`` of each pair.

    A page holds up to ``page_turns`` distinct turn numbers, and no task processes more than a page
    at once. Concatenating a column's pages in order gives the full text. Mask offsets are relative
    to their page. ``usable`` is always false for pairs with multiple ``pages``.
    """
    turns = _extract_turns(chosen, rejected).withColumn("number", F.col("turn.number"))
    turn_numbers = turns.select("conv_id", "number").distinct()
    ranks = OrderedGroups.of(turn_numbers, ["conv_id"], ["number"]).with_running_totals(
        rank=F.lit(1)
    )
    page_lookup = ranks.rows.select(
        "conv_id", "number", F.expr(f"(rank - 1) div {page_turns:d} AS page")
    )
    pages = staged(
        _pair_turns(
            null_safe_join(turns, page_lookup, ["conv_id", "number"]), "conv_id", "page"
        )
    )
    sides_differ = F.col("common") < F.greatest(*map(F.size, _SIDES))
    pair_stats = pages.groupBy("conv_id").agg(
        F.count("*").alias("pages"),
        F.min(F.when(sides_differ, F.col("page"))).alias("parting"),
    )
    prompt_turns = F.when(F.col("page") > F.col("parting"), 0).otherwise(
        F.col("common")
    )
    pages = null_safe_join(pages, pair_stats, ["conv_id"])
    rendered = _render_pairs(pages, prompt_turns, template, "conv_id", "page", "pages")
    return rendered.withColumn("usable", F.col("usable") & (F.col("pages") == 1))


def _extract_turns(*side_dfs: DataFrame) -> DataFrame:
    turn = F.expr(
        "struct(bigint(turn) AS number, role, coalesce(text, '') AS text) AS turn"
    )
    chosen, rejected = (
        df.where("conv_id IS NOT NULL").select(
            "conv_id", F.lit(side).alias("side"), turn
        )
        for side, df in zip(_SIDES, side_dfs, strict=True)
    )
    return chosen.union(rejected)


def _pair_turns(turns: DataFrame, *key_cols: str) -> DataFrame:
    """Collect each side's sorted turns per key, with their common prefix length as ``common``."""
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in _SIDES
    ]
    turns_equal = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = F.array_position(F.array_append(turns_equal, False), False) - 1
    return (
        turns.groupBy(*key_cols)
        .agg(*turn_arrays)
        .withColumn("common", prefix_length.cast("int"))
    )


def _render_pairs(
    pairs: DataFrame,
    prompt_turns: Column,
    template: ChatTemplate,
    *passthrough_cols: str,
) -> DataFrame:
    split_pairs = pairs.select(
        *passthrough_cols,
        prompt_turns.alias("prompt_turns"),
        F.slice("chosen", 1, prompt_turns).alias("prompt"),
        *[F.slice(side, prompt_turns + 1, F.size(side)).alias(side) for side in _SIDES],
    )
    rendered = split_pairs.withColumns(
        {part: template.render(F.col(part)) for part in ("prompt", *_SIDES)}
        | {f"{side}_mask": template.mask(F.col(side)) for side in _SIDES}
    )
    return rendered.withColumn(
        "usable", F.least(*[F.size(f"{side}_mask") for side in _SIDES]) > 0
    )
