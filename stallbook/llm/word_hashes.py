"""Vectorized XXH32 hashing of the words in a text buffer, avoiding a Python call for each short word."""

import numpy as np
import xxhash

_PRIME_1 = 0x9E3779B1
_PRIME_2 = 0x85EBCA77
_PRIME_3 = 0xC2B2AE3D
_PRIME_4 = 0x27D4EB2F
_PRIME_5 = 0x165667B1
# XXH32 processes inputs of at least this length in stripes. Those inputs fall back to the xxhash library.
_STRIPE_BYTES = 16


def xxh32(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``xxhash.xxh32_intdigest(data[start:end])`` for each byte range."""
    lengths = (ends - starts).astype(np.uint32)
    uint32_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    hashes = lengths + _PRIME_5
    for offset in (0, 4, 8):
        indices = np.flatnonzero(lengths >= offset + 4)
        hashes[indices] = (
            _rotate_left(
                hashes[indices] + uint32_view[starts[indices] + offset] * _PRIME_3, 17
            )
            * _PRIME_4
        )
    tail_lengths = lengths & 3
    tails = uint32_view[ends - tail_lengths]
    for offset in range(3):
        updated_hashes = (
            _rotate_left(hashes + (tails >> 8 * offset & 0xFF) * _PRIME_5, 11)
            * _PRIME_1
        )
        hashes += (updated_hashes - hashes) * (tail_lengths > offset)
    hashes = (hashes ^ hashes >> 15) * _PRIME_2
    hashes = (hashes ^ hashes >> 13) * _PRIME_3
    hashes ^= hashes >> 16
    fallback_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[fallback_indices].tolist(), ends[fallback_indices].tolist())
    hashes[fallback_indices] = [
        xxhash.xxh32_intdigest(data[start:end]) for start, end in spans
    ]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits
