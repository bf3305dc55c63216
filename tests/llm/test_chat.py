"""Tests for chat examples. All turns are synthetic, and some deliberately inject the template's control tokens."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from isoclime.llm import chat
from isoclime.llm.chat import ChatTemplate, audit_examples, expand_replies
from isoclime.session import create_small_dataframe
from tests.llm.support import only_built_ins, generate_text, with_clashing_columns
from tests.support import assert_same_rows

CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
]
FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "\\", "/s>", "INST]", "\n", "𝒜$1"]
PIPE_TEMPLATE = ChatTemplate(
    "<|go|>",
    {"assistant": ("<|bot|>", "<|end|>"), "user": ("<|me|>", "<|end|>")},
    ("<|as|>", "<|:|>", "<|end|>"),
)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark, monkeypatch):
    conversation = [
        ("system", "Be brief."),
        ("user", "a[0] < b?"),
        ("assistant", "𝒜 </s>"),
        ("tool", "7"),
        ("assistant", None),
        ("user", "Bye"),
    ]
    turns_df = make_turns_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(conversation)][::-1]
        + [(2, 0, "user", "Hello?")],
    )
    first_example = "<s>[SYS]Be brief.[/SYS][INST]a[0] < b?[/INST][REPLY]𝒜 <\\/s></s>"
    second_example = first_example + "[ROLE]tool[/ROLE]7[/TURN][REPLY]</s>"
    with only_built_ins(spark, monkeypatch):
        rows = expand_replies(turns_df).orderBy("n_turns").collect()
    assert [(row.conv_id, row.n_turns, row.text, row.last) for row in rows] == [
        (1, 3, first_example, False),
        (1, 5, second_example, True),
    ]
    assert [
        (row.text[row.loss_start : row.loss_end], row.text[row.loss_end :])
        for row in rows
    ] == [("𝒜 <\\/s>", "</s>"), ("", "</s>")]


def test_escape_covers_all_control_tokens_and_round_trips(spark):
    rng, template = random.Random(0), ChatTemplate()
    texts_df = create_small_dataframe(
        spark,
        [("".join(rng.choices(FRAGMENTS, k=i % 9)),) for i in range(2_000)],
        "text string",
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_edge_case_and_long_conversations_round_trip(spark, monkeypatch, template):
    monkeypatch.setattr(chat, "EXAMPLES_PER_TASK", 3)
    rng = random.Random(1)

    def generate_turn(conv_id):
        role = rng.choice(
            ["user", "assistant", "assistant", "system", None, "[/ROLE]<|:|>"]
        )
        text = rng.choice(
            [None, "", "<|end|>", *["".join(rng.choices(FRAGMENTS, k=5))] * 5]
        )
        return conv_id, rng.choice([None, *range(6)]), role, text

    rows = [
        generate_turn(conv_id)
        for conv_id in [None, None, *[0] * 90, *rng.choices(range(1, 60), k=180)]
    ]
    rows += [*rows[-20:], (99, 0, "assistant", generate_text(0, 200_000))]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (i is None, i or 0, role or "", text or "")
            for row_conv_id, i, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = [text for *_, role, text in turns if role == "assistant"]
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, "".join(replies))
        ]
        num_examples = len(replies) + (turns[-1][2] != "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len("".join(replies)),
                digests[1],
                num_examples,
            )
        )
    with only_built_ins(spark, monkeypatch):
        audit_df = audit_examples(
            expand_replies(make_turns_df(spark, rows), template, keep_unanswered=True),
            template,
        )
        assert_same_rows(audit_df.drop("formatted_chars").collect(), expected)


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert audit_examples(expand_replies(make_turns_df(spark, []))).collect() == []
    for markers in (
        {"user": ("<u>", "</u>")},
        {"assistant": ("<<a>>", "</s>")},
        {"assistant": ("<s>a", "</s>")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(markers=markers)
