"""Tests for chat layout normalization and template formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json
import random

import pytest

from riskloom.llm.chat_layouts import (
    normalize_turns,
    build_layout_catalog,
    find_unmatched_records,
)
from riskloom.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    summarize_formatted,
)
from tests.llm.samples import to_multiset, create_test_df

RECORDS_SCHEMA = "conv_id long, turn long, record string"
TURNS_SCHEMA = "conv_id long, turn long, step int, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
CASES = [
    ({"prompt": "Q", "completion": "A"}, EXCHANGE),
    ({"completion": "A", "prompt": "Q"}, EXCHANGE),
    ({"question": "Q", "answer": "A", "meta": {"tags": [{"x": 1}]}}, EXCHANGE),
    (
        {"prompt": None, "response": 42, "system": "S"},
        [("system", "S"), ("user", ""), ("assistant", "42")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        [("user", "Q\n\nC"), ("assistant", "A")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": ["A"]},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "[1]"},
                {"role": "tool", "content": [{"text": "a"}, {"x": 1}, "b"]},
            ]
        },
        [("user", "[1]"), ("tool", "a\nb")],
    ),
    (
        {"message": {"author": {"role": None}, "content": {"parts": ["é\0"]}}},
        [("", "é\0")],
    ),
    ({"role": "human", "text": "x" * 2_000_000}, [("human", "x" * 2_000_000)]),
    ({"unknown": "layout"}, []),
    ([{"prompt": "Q", "completion": "A"}], []),
]


def test_detects_layouts_by_fingerprint(spark):
    rows = [(n, 0, json.dumps(record)) for n, (record, _) in enumerate(CASES)]
    rows += [(90, 0, None), (91, None, '{"prompt":')]
    records_df = create_test_df(spark, rows, RECORDS_SCHEMA)
    expected = [
        (n, 0, step, *turn)
        for n, (_, turns) in enumerate(CASES)
        for step, turn in enumerate(turns)
    ]
    assert to_multiset(normalize_turns(records_df)) == to_multiset(expected)
    catalog = build_layout_catalog(records_df).collect()
    assert [row.records for row in catalog if row.layout == "prompt_completion"] == [2]
    assert sum(row.records for row in catalog if row.layout is None) == 4


def test_formatting_escapes_markers_and_limits_loss_spans_to_assistant_text(spark):
    turns_df = create_test_df(
        spark,
        [
            (1, 1, 0, "assistant", "\U0001f600\\</turn>"),
            (1, 0, 0, "user", "### assistant: hi"),
        ],
        TURNS_SCHEMA,
    )
    [row] = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "### user: \\1assistant: hi</turn>\n### assistant: \U0001f600\\0\\2</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "\U0001f600\\0\\2"
    ]


def test_adversarial_turns_round_trip_across_segments(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "### ",
        "#",
        ": ",
        "</turn>",
        "</turn",
        "\n",
        "0",
        "1",
        "2",
        "3",
        "é",
        "\U0001f600",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    rows = [
        (
            7 if n % 2 else n % 40 or None,
            n // 6 if n % 2 else n % 3,
            0,
            random_role(),
            random_text(),
        )
        for n in range(400)
    ]
    rows += [
        (7, None, 0, "assistant", "last"),
        (8, 0, 0, "assistant", None),
        *[(9, 0, 0, "assistant", "twice")] * 2,
    ]
    segments_df = format_conversations(
        create_test_df(spark, rows, TURNS_SCHEMA), segment_turns=16, segment_chars=600
    )
    assert segments_df.filter("conv_id = 7").count() > 8

    def build_expected_summary(conv_id):
        conv_rows = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, _, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        return conv_id, len(turns), digests[0], len(assistant_text), digests[1]

    assert to_multiset(
        summarize_formatted(segments_df).drop("formatted_chars")
    ) == to_multiset(map(build_expected_summary, {row[0] for row in rows}))


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate(turn_end="\n\n")


def test_empty_input(spark):
    assert (
        summarize_formatted(
            format_conversations(
                normalize_turns(create_test_df(spark, [], RECORDS_SCHEMA))
            )
        ).collect()
        == []
    )


def test_every_record_is_normalized_or_reported_as_unmatched(spark):
    # These records are synthetic, and one is intentionally truncated.
    raw_records = [
        '{"prompt": "hi", "completion": "hello"}',
        '{"ask": {"text": "hi"}}',
        '{"prompt": ',
        None,
        None,
    ]
    records_df = spark.createDataFrame(
        [(1, 0, record) for record in raw_records],
        "conv_id long, turn int, record string",
    )
    assert sorted(row.text for row in normalize_turns(records_df).collect()) == [
        "hello",
        "hi",
    ]
    unmatched = sorted(
        (row.record or "", row.paths)
        for row in find_unmatched_records(records_df).collect()
    )
    assert unmatched == [
        ("", []),
        ("", []),
        (raw_records[1], ["ask", "ask.text"]),
        (raw_records[2], []),
    ]
