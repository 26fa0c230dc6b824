"""Parse free-form chat transcripts into canonical turns with a hidden Markov model.

Each line has a hidden state: it either starts or continues a turn for some role. The observations are its speaker
marker, if any, and its formatting features. Viterbi decoding finds the most likely state sequence, which recovers
the roles even when a marker is missing, is only a name, or is quoted inside another turn.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    posexplode,
    regexp_replace,
    transform,
)

from stallbook.llm import frames

ROLES = ("system", "user", "assistant", "tool")
# ChatML control tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Speaker markers such as "User:", "### Human:", "**Bot:**", "[AGENT]" and "<|user|>", after an optional timestamp.
_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w .'-]{0,23}"
_TURN_MARKER = re.compile(
    rf"""[ \t]{{0,3}}(?:[\[(]?\d{{1,2}}:\d\d(?::\d\d)?[\])]?[ ])?
        (?: \#{{1,6}}[ ]?({_SPEAKER_NAME_PATTERN})(?::|$) | \*\*({_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:) | \[({_SPEAKER_NAME_PATTERN})\]:? | <\|?({_SPEAKER_NAME_PATTERN})\|?>
          | ({_SPEAKER_NAME_PATTERN}):(?=\s|$) )[ \t]?""",
    re.VERBOSE,
)
_END_PUNCTUATION = ".?!:"
_NAME_HASHES = 4096
# Cardinality of each line feature: hashed speaker name, whether the marker style matches the first marker's, speaker
# recency, previous line type, whether the line is in a code fence, length bucket and final punctuation.
_FEATURE_SIZES = (_NAME_HASHES + 1, 3, 4, 4, 2, 12, len(_END_PUNCTUATION) + 1)
# Additive smoothing, so that unseen events have a nonzero probability.
_SMOOTHING = 0.1
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities. State ``2 * r`` starts a turn for role ``r``, and state ``2 * r + 1`` continues it."""

    roles: tuple[str, ...]
    # Transition matrix indexed by [from_state, to_state]. The last row is the initial state distribution.
    transitions: np.ndarray
    # One emission matrix per feature, indexed by [value, state].
    emissions: tuple[np.ndarray, ...]


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over all transcript lines in `labelled_df`.

    Each row has a ``transcript`` and its ``turn_starts``: the zero-based ``line`` where each turn begins, and its
    ``role``. Lines before the first turn, or in a turn whose role is null or not in `roles`, are ignored.
    Only the fixed-size count tables are collected to the driver.
    """
    roles, num_states = tuple(roles), 2 * len(roles)

    @arrow_udf("array<array<int>>")
    def label_transcripts(transcripts: pa.Array, turn_starts: pa.Array) -> pa.Array:
        rows = zip(transcripts.to_pylist(), turn_starts.to_pylist())
        lines = [
            list(_label_lines(transcript, starts or [], roles))
            for transcript, starts in rows
        ]
        return pa.array(lines, pa.list_(pa.list_(pa.int32())))

    lines = labelled_df.select(
        explode(label_transcripts(frames.to_utf8("transcript"), "turn_starts")).alias(
            "line"
        )
    )
    observations = lines.select(
        col("line")[0], posexplode(F.slice("line", 2, 1 + len(_FEATURE_SIZES)))
    )
    tables = [
        np.zeros((size, num_states)) for size in (num_states + 1, *_FEATURE_SIZES)
    ]
    counts = (
        observations.toDF("state", "table", "value")
        .groupBy("state", "table", "value")
        .count()
    )
    for state, table_index, value, count in counts.collect():
        tables[table_index][value, state] = count

    # A turn can only be continued by the same role, and roles absent from the training data are unreachable.
    from_state, to_state = np.indices(tables[0].shape)
    role_seen = tables[1].sum(axis=0)[to_state // 2 * 2] > 0
    allowed = ((to_state % 2 == 0) | (from_state // 2 == to_state // 2)) & (
        role_seen | ~role_seen.any()
    )
    # Spread one pseudocount across all name buckets; otherwise smoothing would dominate a small sample.
    tables[1][1:] += 1 / _NAME_HASHES - _SMOOTHING
    emissions = tuple(
        _log_probabilities(table + _SMOOTHING, axis=0) for table in tables[1:]
    )
    # Style and recency only apply to lines with a marker. Count a missing marker only once, via the name feature.
    for feature in (1, 2):
        emissions[feature][0], emissions[feature][1:] = 0, _log_probabilities(
            tables[1 + feature][1:] + _SMOOTHING, axis=0
        )
    return TranscriptModel(
        roles, _log_probabilities((tables[0] + _SMOOTHING) * allowed, axis=1), emissions
    )


def parse_transcripts(df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript`` into ``turns`` (``role`` and ``text``) and add their ChatML rendering as ``chat``.

    A turn's text excludes the speaker marker and surrounding whitespace. A null or blank transcript yields no turns
    and an empty chat, and long transcripts are not truncated. Ties between equally likely states go to the earlier
    role. Rows are parsed independently, without a shuffle.
    """

    @arrow_udf("array<struct<role: string, text: string>>")
    def parse_turns(transcripts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _decode_turns(transcript, model)
                for transcript in transcripts.to_pylist()
            ],
            _TURNS_ARROW_TYPE,
        )

    return df.withColumn("turns", parse_turns(frames.to_utf8("transcript"))).withColumn(
        "chat", render_chat(col("turns"))
    )


def render_chat(turns: Column) -> Column:
    """Render `turns` as ChatML. Control tokens in the text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(?=im_(start|end)\|>)", "< |")
        return concat_ws(
            "", lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return concat_ws("", transform(turns, render_turn))


def viterbi(transitions: np.ndarray, emission_scores: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given each line's emission log-probability in each state."""
    if not len(emission_scores):
        return []
    best_scores = transitions[-1] + emission_scores[0]
    backpointers = []
    for line_scores in emission_scores[1:]:
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + line_scores
    path = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _log_probabilities(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=axis, keepdims=True))


def _split_lines(transcript: bytes) -> list[str]:
    return transcript.decode(errors="replace").replace("\r\n", "\n").split("\n")


def _extract_line_features(
    lines: list[str],
) -> Iterator[tuple[int, str, tuple[int, ...]]]:
    """Yield the line number, the text after any marker, and the features of each non-blank line."""
    at_start, after_blank, after_bare_marker, after_text = range(4)
    context = at_start
    in_code_fence = False
    first_style = None
    recent_speakers = [None, None]
    for line_no, line in enumerate(lines):
        if not line.strip():
            context = context and after_blank
            continue
        marker_features, text = (0, 0, 0), line
        if marker := _TURN_MARKER.match(line):
            name = marker[marker.lastindex].strip().lower()
            text = line[marker.end() :]
            first_style = first_style or marker.lastindex
            recency = recent_speakers.index(name) + 1 if name in recent_speakers else 3
            marker_features = (
                1 + zlib.crc32(name.encode()) % _NAME_HASHES,
                1 + (marker.lastindex == first_style),
                recency,
            )
            recent_speakers = (
                recent_speakers if in_code_fence else [name, recent_speakers[0]]
            )
        content = text.strip()
        ending = _END_PUNCTUATION.find(content[-1]) + 1 if content else 0
        yield line_no, text, (
            *marker_features,
            context,
            int(in_code_fence),
            min(len(content).bit_length(), 11),
            ending,
        )
        in_code_fence ^= content.startswith("```") and content.count("```") == 1
        context = after_text if content else after_bare_marker


def _label_lines(
    transcript: bytes, turn_starts: list[dict | None], roles: tuple[str, ...]
) -> Iterator[list[int]]:
    """Yield the state, previous state and features of each labelled line."""
    role_by_start_line = {
        start["line"]: start["role"] for start in turn_starts if start
    }
    initial_state = 2 * len(roles)
    role, prev_state = None, initial_state
    for line_no, _, features in _extract_line_features(_split_lines(transcript)):
        role = role_by_start_line.get(line_no, role)
        state = (
            2 * roles.index(role) + (line_no not in role_by_start_line)
            if role in roles
            else initial_state
        )
        if state != initial_state:
            yield [state, prev_state, *features]
        prev_state = state


def _decode_turns(transcript: bytes, model: TranscriptModel) -> list[tuple[str, str]]:
    lines = _split_lines(transcript)
    observations = list(_extract_line_features(lines))
    features = np.array(
        [features for _, _, features in observations], np.int64
    ).reshape(-1, len(_FEATURE_SIZES))
    states = viterbi(
        model.transitions,
        sum(table[values] for table, values in zip(model.emissions, features.T)),
    )
    turn_starts = [
        (line_no, text, state)
        for (line_no, text, _), state in zip(observations, states)
        if state % 2 == 0
    ]
    turn_ends = [line_no for line_no, _, _ in turn_starts[1:]] + [len(lines)]
    return [
        (model.roles[state // 2], "\n".join([text, *lines[line_no + 1 : end]]).strip())
        for (line_no, text, state), end in zip(turn_starts, turn_ends)
    ]
