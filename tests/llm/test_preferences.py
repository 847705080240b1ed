"""Tests for preference-pair prompts, completions and loss masks, using synthetic chat turns."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from scorebox.llm.preferences import ChatTemplate, format_in_pages, format_preferences
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, assert_jvm_only

COLUMNS = "conv_id long, number long, role string, text string"


def render_preference_pairs(spark, chosen, rejected, **options):
    turn_dfs = [documents(spark, rows, COLUMNS) for rows in (chosen, rejected)]
    render = format_in_pages if "page_turns" in options else format_preferences
    return render(*[df.withColumn("turn", df.number) for df in turn_dfs], **options)


def test_pair_matches_hand_computed_output(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yo"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4"),
        (1, 4, "user", "Ok"),
        (1, 5, "assistant", "🏏"),
    ]
    rejected = [*prompt_turns, (1, 3, "assistant", "55"), (1, 4, "user", "Ok")]
    template = ChatTemplate(opening="[", after_role="]", closing="$", separator=" ")
    [row] = render_preference_pairs(
        spark, chosen, rejected, template=template
    ).collect()
    assert (row.prompt_turns, row.prompt) == (
        3,
        "[user]Hi$ [assistant]Yo$ [user]2+2?$ ",
    )
    assert row.chosen == "[assistant]4$ [user]Ok$ [assistant]🏏$ "
    assert row.rejected == "[assistant]55$ [user]Ok$ "
    assert (row.chosen_mask, row.rejected_mask) == ([(11, 13), (35, 37)], [(11, 14)])
    assert row.usable


def group_conversations(rows):
    grouped = defaultdict(set)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].add(
            (turn is not None, turn, role is not None, role, text or "")
        )
    return {
        conv_id: sorted(turns)
        for conv_id, turns in grouped.items()
        if conv_id is not None
    }


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text}<|im_end|>\n"
        for *_, role, text in turns
    )


@pytest.mark.parametrize("options", [{}, {"page_turns": 3}])
def test_sparse_turn_numbers_and_long_texts_produce_one_row(spark, options):
    question = generate_text("question", 100_000)
    answer = generate_text("answer", 100_000)
    user_turn = (1, 1000, "user", question)
    conversations = [
        [user_turn, (1, 2000, "assistant", text)] for text in (answer, "No")
    ]
    [row] = render_preference_pairs(spark, *conversations, **options).collect()
    assert row.usable and row.prompt == f"<|im_start|>user\n{question}<|im_end|>\n"
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        f"{answer}<|im_end|>"
    ]


@pytest.mark.parametrize("options", [{}, {"page_turns": 3}])
def test_random_pairs_match_brute_force(spark, options, monkeypatch):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", None]
    texts = [*EDGE_CASE_TEXTS, "<|im_end|>"]
    chosen = [
        (
            conv_id,
            rng.choice([turn] * 9 + [None, 0]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(80)]
        for turn in range(1500 if conv_id == 7 else rng.randrange(12))
    ]
    rejected = [
        row if rng.random() < 0.9 else (*row[:3], "worse") for row in chosen[20:]
    ]
    chosen += chosen[:30]
    rejected += [(99, 0, "assistant", "only here"), (5, 50, "assistant", "goes on")]

    actual = assert_jvm_only(
        lambda: render_preference_pairs(spark, chosen, rejected, **options), monkeypatch
    )
    sides = {
        "chosen": group_conversations(chosen),
        "rejected": group_conversations(rejected),
    }
    assert {row.conv_id for row in actual} == {*sides["chosen"], *sides["rejected"]}
    for conv_id in {row.conv_id for row in actual}:
        pages = sorted(
            (row for row in actual if row.conv_id == conv_id), key=lambda row: row[1]
        )
        assert len(pages) == 1 or options and not any(page.usable for page in pages)
        prompt_turns = commonprefix([side.get(conv_id, []) for side in sides.values()])
        assert "".join(page.prompt for page in pages) == render_chatml(prompt_turns)
        assert sum(page.prompt_turns for page in pages) == len(prompt_turns)
        for name, side in sides.items():
            completion_turns = side.get(conv_id, [])[len(prompt_turns) :]
            loss_spans = [
                page[name][start:end]
                for page in pages
                for start, end in page[f"{name}_mask"]
            ]
            assert "".join(page[name] for page in pages) == render_chatml(
                completion_turns
            )
            assert loss_spans == [
                f"{text}<|im_end|>"
                for *_, role, text in completion_turns
                if role == "assistant"
            ]


def test_identical_conversations_are_prompt_only_and_empty_input_returns_no_rows(spark):
    turns = [(1, 0, "assistant", "Same")]
    [row] = render_preference_pairs(spark, turns, turns).collect()
    assert (row.prompt_turns, row.chosen, row.rejected_mask, row.usable) == (
        1,
        "",
        [],
        False,
    )
    assert collect_rows(render_preference_pairs(spark, [], [])) == []
