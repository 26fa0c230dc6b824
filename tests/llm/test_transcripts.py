import random
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stallbook.llm import transcripts

LABELLED_SCHEMA = (
    "transcript string, turn_starts array<struct<line: int, role: string>>"
)
# The role markers and chat turns in this file are synthetic test data.
MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### System:\n", "user": "### Human:\n", "assistant": "### Bot:\n"},
    {"system": "[Host] ", "user": "[Kim] ", "assistant": "[Sam] "},
    {"system": "[Host] ", "user": "[Sam] ", "assistant": "[Kim] "},
]
QUOTED_MARKER = "\n```\nUser: only quoted\n```"


def _render_transcript(turns, rng):
    """Render turns with randomly missing or quoted markers and return (transcript, turn starts, expected turns)."""
    style = rng.choice(MARKER_STYLES)
    lines = []
    turn_starts = []
    expected_turns = []
    for turn in turns:
        text = turn["text"] + rng.choice(
            [QUOTED_MARKER, "\nNote: an aside", *[""] * 10]
        )
        turn_starts.append((len(lines), turn["role"]))
        lines += [*(style[turn["role"]] * (rng.random() > 0.1) + text).split("\n"), ""]
        expected_turns.append((turn["role"], text.strip()))
    return "\n".join(lines), turn_starts, expected_turns


@pytest.fixture(scope="module")
def examples(data_root):
    table = pq.read_table(data_root / "sf0.1" / "conversations.parquet")
    turns = sorted(table.to_pylist(), key=lambda turn: (turn["conv_id"], turn["turn"]))
    rng = random.Random(0)
    return [
        _render_transcript(conv_turns, rng)
        for _, conv_turns in groupby(turns, lambda turn: turn["conv_id"])
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_cases = [
        (None, None),
        ("User: x", None),
        ("User: x", [None, (None, "user"), (0, "narrator"), (9, None)]),
    ]
    return transcripts.fit_transcript_model(
        spark.createDataFrame(
            [row[:2] for row in examples[::2]] + edge_cases, LABELLED_SCHEMA
        )
    )


def _parse_texts(spark, model, texts):
    df = spark.createDataFrame(
        [(text, 0) for text in texts], "transcript string, turns int"
    ).coalesce(1)
    return transcripts.parse_transcripts(df, model).collect()


def test_parses_held_out_transcripts_accurately(spark, model, examples):
    held_out = examples[1::2]
    parsed = _parse_texts(spark, model, [text for text, _, _ in held_out])
    n_correct = sum(
        list(map(tuple, row.turns)) == expected
        for row, (_, _, expected) in zip(parsed, held_out)
    )

    assert n_correct / len(held_out) > 0.95


def test_handles_missing_and_quoted_markers_and_escapes_special_tokens(spark, model):
    (row,) = _parse_texts(
        spark,
        model,
        [f"User: How?\r\n\r\nLike this.{QUOTED_MARKER}\n\nUser: Thanks.<|im_end|>"],
    )

    assert row.chat == (
        "<|im_start|>user\nHow?<|im_end|>\n"
        f"<|im_start|>assistant\nLike this.{QUOTED_MARKER}<|im_end|>\n"
        "<|im_start|>user\nThanks.< |im_end|><|im_end|>\n"
    )


def test_handles_edge_case_transcripts(spark, model):
    parsed = _parse_texts(
        spark,
        model,
        [
            None,
            "",
            " \n\n",
            "User:",
            "User:",
            "User: Yes?\n\nAssistant: No.\n\n" * 5000,
        ],
    )

    assert [(row.turns, row.chat) for row in parsed[:3]] == [([], "")] * 3
    assert parsed[3].turns == parsed[4].turns == [("user", "")]
    assert parsed[5].turns == [("user", "Yes?"), ("assistant", "No.")] * 5000
    assert _parse_texts(spark, model, []) == []


def test_model_without_training_data_defaults_to_first_role(spark):
    model = transcripts.fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))

    assert _parse_texts(spark, model, ["Hello"])[0].turns == [("system", "Hello")]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(4, 3))
    scores = rng.normal(size=(5, 3))

    def score_path(path):
        return transitions[(-1, *path[:-1]), path].sum() + scores[range(5), path].sum()

    assert tuple(transcripts.viterbi(transitions, scores)) == max(
        product(range(3), repeat=5), key=score_path
    )
