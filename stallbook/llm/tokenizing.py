"""Batch text tokenization with a word-level cache, so each distinct word is tokenized only once."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stallbook.llm import arrays
from stallbook.llm.arrays import Ragged

ID_TYPE = np.dtype("<u4")
# Limit the size of the tokenizer file because it is broadcast.
MAX_DEFINITION_BYTES = 64 * 2**20
# Per-worker memory budget for the word cache, and Python's overhead per entry.
_MEMORY_BYTES = 80 * 2**20
_BYTES_PER_ENTRY = 130
# Latin, Greek and Cyrillic letters lie below this code point. None of them combines with the preceding character.
_END_OF_ALPHABETS = 0x530

# Tokenizer pipeline steps that never cross a word boundary, with the settings required for that to hold.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a ``tokenizers`` JSON file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_DEFINITION_BYTES} bytes that a tokenizer file may have"
        )
    return path.read_text(encoding="utf-8")


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding each `word_bounds` segment separately is known to match encoding the whole text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def matches_any(step: dict, specs: Iterable[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not context_sensitive and set(token["content"]).isdisjoint(" \n.,")

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps("normalizer", "normalizers") + pre_tokenizers
        )
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def word_bounds(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a space or newline that follows a word, and between a lowercase ASCII
    letter and ``.`` or ``,``.
    """
    before = texts.values[:-1]
    after = texts.values[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (
        (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF) & (before[1:] >= 0x80)
    )
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _cache_entry_bytes(word: bytes) -> int:
    return _BYTES_PER_ENTRY + 3 * len(word)


class WordCache[Result]:
    """Applies `func` to each distinct word in a batch of texts and caches the results within a memory budget.

    If the tokenizer may cross word boundaries, each text is treated as a single word.
    """

    def __init__(self, definition: dict, func: Callable[[str], Result]):
        self._by_word = supports_wordwise_encoding(definition)
        self._work = func
        self._known: dict[bytes, Result] = {}
        self._bytes = 0

    def __call__(self, texts: Ragged) -> tuple[list[Result], Ragged]:
        """Return the result for each distinct word, and each text's words as indices into those results."""
        if self._bytes > _MEMORY_BYTES:
            # Evict the newest entries first, since words first seen late tend to be rare.
            while self._bytes > _MEMORY_BYTES * 3 // 4:
                self._bytes -= _cache_entry_bytes(self._known.popitem()[0])
        offsets = word_bounds(texts) if self._by_word else np.unique(texts.bounds)
        dict_array = arrays.to_binary(Ragged(texts.values, offsets)).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, words))
        for index in [index for index, result in enumerate(results) if result is None]:
            word = words[index]
            results[index] = self._known[word] = self._work(
                word.decode(errors="replace")
            )
            self._bytes += _cache_entry_bytes(word)
        return results, Ragged(
            dict_array.indices.to_numpy(), np.searchsorted(offsets, texts.bounds)
        )


class PreTokenizer:
    """Normalizes and splits text without special tokens into the pre-tokens that a tokenizer passes to its model."""

    def __init__(self, tokenizer: Tokenizer, definition: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        # Fast path: most words are a space followed by letters and form a single pre-token. Build a translation
        # table for them, so the library is called only once per character.
        self._spellings, plain_pattern = {}, "(?!)"
        if (
            supports_wordwise_encoding(definition)
            and len(space_probe := self._ask(" a")) == 1
        ):
            probes = {
                code: self._ask(f"a{chr(code)}a")
                for code in range(_END_OF_ALPHABETS)
                if chr(code).isalpha()
            }
            self._spellings = {
                code: pieces[0][1:-1]
                for code, pieces in probes.items()
                if len(pieces) == 1
            }
            plain_pattern = f" ?[{''.join(map(chr, self._spellings))}]+"
            self._spellings[ord(" ")] = space_probe[0][:-1]
        self.is_plain = re.compile(plain_pattern).fullmatch

    def __call__(self, text: str) -> list[str]:
        """Return the pre-tokens of `text` in the model's alphabet."""
        return (
            [text.translate(self._spellings)]
            if self.is_plain(text)
            else self._ask(text)
        )

    def _ask(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return (
            [text]
            if self._splitter is None
            else [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
        )


class Encoder:
    """Produces the same token IDs as the ``tokenizers`` library, with no added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._model, self._pieces = self._tokenizer.model, PreTokenizer(
            self._tokenizer, config
        )
        self._memory = WordCache(config, self._encode)

    def __call__(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token IDs of each text, with `end_id` appended."""
        encoded_words, word_indices = self._memory(texts)
        table = arrays.from_binary(pa.array(encoded_words, pa.large_binary()))
        ids = Ragged(table.values.view(ID_TYPE), table.bounds // ID_TYPE.itemsize).take(
            word_indices.values
        )
        bounds = ids.bounds[word_indices.bounds]
        return Ragged(
            np.insert(ids.values, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _encode(self, word: str) -> bytes:
        if self._pieces.is_plain(word):
            ids = [token.id for token in self._model.tokenize(*self._pieces(word))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
