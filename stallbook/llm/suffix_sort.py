"""Suffix sorting by bucket-pointer refinement (after Schürmann and Stoye, ALENEX 2005), within a single task."""

from itertools import pairwise

import numpy as np

from stallbook.llm import arrays

# Suffixes are initially bucketed by their first `Q` bytes, which fit in one machine word.
Q = 8
_SUFFIXES_PER_BLOCK = 32_768


def q_grams(data: np.ndarray) -> np.ndarray:
    """Encode the `Q` bytes at each position, zero-padded, as integers that preserve lexicographic order."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(
    grams: np.ndarray, depth: int, block_size: int = _SUFFIXES_PER_BLOCK
) -> np.ndarray:
    """Build a suffix array from a text's `q_grams`, sorted by at least the first `depth` bytes (zero-padded).

    Each suffix has a pointer to the start of its bucket in the array. Suffixes with a common prefix of `offset` bytes
    are sorted by the pointers of the suffixes `offset` positions later. This splits their bucket, and each sub-bucket
    is refined the same way at the next offset. Pointers are updated immediately, so later sorts reuse the order found
    so far and effectively compare far more than `Q` bytes. Buckets are processed about `block_size` suffixes at a time.
    """
    size = len(grams)
    suffixes = np.argsort(grams)
    # Negative sentinels past the end of the text make shorter suffixes sort first.
    pointers = np.concatenate([np.empty(size, np.int64), -1 - np.arange(depth)])

    def split_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Make each run of equal keys a bucket, and return the indices in buckets with more than one suffix."""
        is_bucket_start = arrays.starts_run(keys)
        pointers[suffixes[indices]] = np.maximum.accumulate(
            np.where(is_bucket_start, indices, 0)
        )
        return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    unsorted = split_buckets(np.arange(size), grams[suffixes])
    block_starts = np.unique(
        np.searchsorted(unsorted, pointers[suffixes[unsorted[::block_size]]])
    )
    for start, end in pairwise([*block_starts.tolist(), len(unsorted)]):
        indices, offset = unsorted[start:end], Q
        while len(indices) and offset < depth:
            block_suffixes = suffixes[indices]
            keys = (
                pointers[block_suffixes] * (size + depth)
                + pointers[block_suffixes + offset]
            )
            order = np.argsort(keys)
            suffixes[indices] = block_suffixes[order]
            indices, offset = split_buckets(indices, keys[order]), offset + Q
    return suffixes


def differs_from_previous(
    grams: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag the suffixes that differ from the previous one in their first `length` bytes. Requires ``length >= Q``."""
    matching = np.arange(1, len(suffixes))
    for offset in (length - Q, *range(0, length - Q, Q)):
        matching = matching[
            grams[suffixes[matching] + offset] == grams[suffixes[matching - 1] + offset]
        ]
    differs = np.ones(len(suffixes), bool)
    differs[matching] = False
    return differs
