"""Sorted arrays of hashes and their counts, with a compact serialization format for shuffle and storage."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard

from stallbook.llm import arrays

# A key is a single 32-bit hash, or two packed into 64 bits.
HASH_BITS = np.uint64(32)
HASH_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class HashArray:
    """Distinct uint64 ``keys`` in ascending order, with one or more parallel arrays of ``counts``."""

    keys: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def empty(cls, n_count_arrays: int) -> Self:
        """Create an instance with no keys and `n_count_arrays` empty count arrays."""
        return cls(np.empty(0, np.uint64), [np.empty(0, np.int64)] * n_count_arrays)

    @classmethod
    def of_sorted(cls, keys: np.ndarray, counts: Sequence[np.ndarray] = ()) -> Self:
        """Group sorted `keys` and sum their `counts`, or count occurrences if no counts are given."""
        starts = np.flatnonzero(arrays.starts_run(keys))
        sums = [np.add.reduceat(values, starts, dtype=np.int64) for values in counts]
        return cls(keys[starts], sums or [np.diff(starts, append=len(keys))])

    @classmethod
    def total(cls, parts: Sequence[Self]) -> Self:
        """Merge `parts`, summing the counts for each key."""
        keys = np.concatenate([part.keys for part in parts])
        order = np.argsort(keys, kind="stable")
        counts = [
            np.concatenate(values)[order]
            for values in zip(*(part.counts for part in parts))
        ]
        return cls.of_sorted(keys[order], counts)

    @classmethod
    def from_arrays(cls, encoded: Sequence[np.ndarray]) -> Self:
        """Decode the output of `to_arrays`."""
        high_deltas, run_lengths, low_deltas, rank_deltas, *counts = encoded
        high = np.repeat(
            np.cumsum(high_deltas) << HASH_BITS, run_lengths.view(np.int64)
        )
        low = np.cumsum(low_deltas)[decode_modular_deltas(rank_deltas, len(low_deltas))]
        return cls(high | low, [values.view(np.int64) for values in counts])

    def to_arrays(self) -> list[np.ndarray]:
        """Encode the keys as arrays of small integers for `pack`, followed by the counts.

        The high and low hashes of the keys are deduplicated and delta-encoded separately.
        """
        high = self.of_sorted(self.keys >> HASH_BITS)
        # Pack each low hash with its key's index, so that a single plain sort ranks them all.
        sorted_by_low = np.sort(
            self.keys << HASH_BITS | np.arange(len(self.keys), dtype=np.uint64)
        )
        low = self.of_sorted(sorted_by_low >> HASH_BITS)
        ranks = np.empty(len(self.keys), np.int64)
        ranks[(sorted_by_low & HASH_MASK).view(np.int64)] = np.repeat(
            np.arange(len(low.keys)), *low.counts
        )
        high_deltas, low_deltas = (
            _delta_encode(hashes.keys.view(np.int64)) for hashes in (high, low)
        )
        return [
            high_deltas,
            *high.counts,
            low_deltas,
            encode_modular_deltas(ranks, len(low.keys)),
            *self.counts,
        ]

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Look up the counts of `keys` by binary search, returning 0 for missing keys."""
        if not len(self.keys):
            return [np.zeros(len(keys), np.int64) for _ in self.counts]
        indices = np.searchsorted(self.keys[:-1], keys)
        found = self.keys[indices] == keys
        return [values[indices] * found for values in self.counts]


def encode_modular_deltas(values: np.ndarray, modulus: int) -> np.ndarray:
    """Delta-encode `values` modulo `modulus`. Ascending runs produce small deltas."""
    deltas = _delta_encode(values)
    return deltas + modulus * (deltas < 0)


def decode_modular_deltas(deltas: np.ndarray, modulus: int) -> np.ndarray:
    """Decode the output of `encode_modular_deltas`."""
    cumulative = np.cumsum(deltas, dtype=np.int64)
    return cumulative - cumulative // modulus * modulus


def _delta_encode(values: np.ndarray) -> np.ndarray:
    deltas = values.astype(np.int64)
    deltas[1:] -= values[:-1]
    return deltas


def pack(int_arrays: Sequence[np.ndarray]) -> bytes:
    """Compress arrays of non-negative integers. Bytes are grouped by significance to improve compression."""
    widths = [
        (int(values.max(initial=0)).bit_length() + 7) // 8 for values in int_arrays
    ]
    header = np.array([len(int_arrays), *map(len, int_arrays), *widths], "<u4")
    planes = [
        (values >> 8 * byte).astype(np.uint8)
        for values, width in zip(int_arrays, widths)
        for byte in range(width)
    ]
    return zstandard.compress(b"".join([header, *planes]), level=1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack` into uint64 arrays."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n_arrays = int(data[:4].view("<u4")[0])
    offset, int_arrays = 4 + 8 * n_arrays, []
    for length, width in zip(*data[4:offset].view("<u4").reshape(2, n_arrays).tolist()):
        values = np.zeros((length, 8), np.uint8)
        values.T[:width] = data[offset : offset + length * width].reshape(width, length)
        int_arrays.append(values.view("<u8").ravel())
        offset += length * width
    return int_arrays
