"""Tests for chat formatting and conversation assembly. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgermart.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    assemble_conversations,
    audit_examples,
    format_turns,
)
from tests.comparison import final_plan
from tests.llm.made_up import table, with_clashing_columns

TAGGED_TEMPLATE = ChatTemplate(
    control_strings=["<|start|>", "<|end|>", "<|other|>", "<|says|>"],
    begin="",
    roles={
        "user": Role("<|start|>user\n", "<|end|>\n", ["assistant"]),
        "assistant": Role(
            "<|start|>assistant\n", "<|end|>\n", ["user"], True, True, True
        ),
    },
    first_roles=["user"],
    other_role=("<|other|>", "<|says|>", "<|end|>\n"),
)


def format_and_assemble(spark, rows, template=INSTRUCTION_TEMPLATE, **options):
    turns = with_clashing_columns(
        table(spark, "conversations", rows), "position", "state", "error"
    )
    return assemble_conversations(format_turns(turns, template), **options)


def test_formats_turns_and_applies_loss_only_to_assistant_replies(spark):
    rows = [
        (1, 9, "assistant", "</s> no [x]"),
        (1, 0, "system", None),
        (1, 4, "user", "Hi?"),
    ]
    examples = format_and_assemble(spark, rows)
    (example,) = examples.collect()
    assert example.text == r"<s>[SYS][/SYS][INST]Hi?[/INST][REPLY]<\/s> no [x]</s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"<\/s> no [x]"
    ]
    plan = final_plan(examples)
    assert (
        example.error is None and plan.count("Exchange") == 1 and "Python" not in plan
    )


def test_role_validation_reports_first_error(spark):
    expected_errors = {
        "user assistant user assistant": None,
        "system user assistant": None,
        "assistant": "out_of_order",
        "user user assistant": "out_of_order",
        "user assistant system user": "out_of_order",
        "user tool assistant": "unknown_role",
        "system user": "unfinished",
    }
    rows = [
        (i, *turn)
        for i, roles in enumerate(expected_errors)
        for turn in enumerate(roles.split())
    ]
    actual = {
        row.conv_id: row.error for row in format_and_assemble(spark, rows).collect()
    }
    assert actual == dict(enumerate(expected_errors.values()))


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, TAGGED_TEMPLATE], ids=["instruction", "tagged"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = Random(0)
    fragments = ["\\", "\n", "$1", "é😀", "user\n", "<", "["]
    for control in template.control_strings:
        fragments += [
            control,
            control[:-1],
            control[1:],
            f"{control[0]}\\{control[1:]}",
        ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice(["user", "assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(600)
    ]
    turns.append(("assistant", "long [INST] " * 50_000))
    examples = format_and_assemble(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], template
    )
    parsed, segments = examples.select(template.parse(col("text")), "segments").first()
    assert parsed == turns
    assert not any(
        c in segment.text
        for segment in segments[1::3]
        for c in template.control_strings
    )


def test_handles_nulls_ties_duplicates_and_hot_keys(spark, at_any_size):
    edge_cases = [
        (0, None, "?"),
        (0, "assistant", "é</s>"),
        (0, "user", None),
        (1, "assistant", "b"),
    ]
    edge_cases += [(1, "assistant", "b"), (None, "assistant", "last")]
    hot_key_turns = [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(200)]
    rows = [(None, *turn) for turn in reversed(edge_cases)] + [
        (1, *turn) for turn in hot_key_turns
    ]
    actual = {
        row.conv_id: row
        for row in audit_examples(format_and_assemble(spark, rows)).collect()
    }
    for conv_id, turns in ((None, edge_cases), (1, hot_key_turns)):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[conv_id][2:6] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )
    assert (actual[None].error, actual[1].error) == ("unknown_role", None)


def test_splits_long_conversations_and_handles_empty_input(spark):
    rows = [(1, i, "user", str(i)) for i in range(5)]
    parts = sorted(
        format_and_assemble(spark, rows, most_turns=2).select("part", "text").collect()
    )
    assert [text.count("[INST]") for _, text in parts] == [2, 2, 1]
    assert format_and_assemble(spark, []).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"control_strings": [*TAGGED_TEMPLATE.control_strings, "<<x>>"]},
        {"other_role": ("other:", "<|says|>", "<|end|>")},
        {"other_role": ("<|start|>", "<|says|>", "<|end|>")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(TAGGED_TEMPLATE, **change)
