"""Array helpers for tasks, which work on many texts at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A task works on this much text at a time, or on one document if that is longer.
SLAB_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Ragged:
    """Lists laid end to end: list ``i`` is ``values[bounds[i] : bounds[i + 1]]``. A text is a list of bytes."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The list that holds each of `positions`."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """The sum of each list."""
        return np.diff(lengths_to_offsets(self.values)[self.bounds])

    def take(self, lists: np.ndarray) -> "Ragged":
        """The lists with these numbers, which may repeat."""
        lengths = self.lengths()[lists]
        return Ragged(
            self.values[concat_ranges(self.bounds[lists], lengths)],
            lengths_to_offsets(lengths),
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Zero and the running totals of `lengths`."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def starts_run(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_true_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of true values that cross none of `bounds`."""
    before = np.insert(marked, 0, False)
    after = np.append(marked, False)
    edge = before != after
    edge[bounds] = True
    return np.flatnonzero(edge & after), np.flatnonzero(edge & before)


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each of `size` positions that lies in one of the ranges, which may overlap."""
    order = np.argsort(starts)
    reach = np.concatenate([[0], np.maximum.accumulate(ends[order])])
    begins = np.append(np.maximum(starts[order], reach[:-1]), size)
    # Gaps and ranges now alternate, beginning and ending with a gap.
    lengths = np.diff(np.column_stack([reach, begins]).ravel())
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def build_byte_lookup(members: Iterable[int]) -> np.ndarray:
    """True at each of the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def from_binary(column: pa.Array) -> Ragged:
    """The bytes of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary(lists: Ragged) -> pa.Array:
    """A binary column with the bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(lists.bounds * lists.values.itemsize),
        pa.py_buffer(lists.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def to_lists(owners: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """A column of `count` lists, given the ascending number of the list that each value belongs to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def to_structs(**fields: pa.Array | np.ndarray) -> pa.Array:
    """A column of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slabs(
    column: pa.Array, slab_bytes: int = SLAB_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Cut a binary column into runs of whole texts of about `slab_bytes`; give the rows and the texts of each."""
    bounds = from_binary(column).bounds
    marks = np.linspace(
        0, bounds[-1], max(round(bounds[-1] / slab_bytes), 1), endpoint=False
    )
    cuts = np.unique(np.append(np.searchsorted(bounds, marks), len(column)))
    for start, end in pairwise(cuts.tolist()):
        yield slice(start, end), from_binary(column[start:end])
    # Arrow would keep what it has freed, beside what NumPy keeps.
    pa.default_memory_pool().release_unused()


def rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``bucket`` into ones of about `rows` rows that split no bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            joined = pa.concat_batches([*held, batch.slice(start, rows)])
            buckets = joined["bucket"].to_numpy()
            last = int(np.argmax(buckets == buckets[-1]))
            if last:
                yield joined.slice(0, last)
            held = [joined.slice(last)]
    yield from held


@dataclass(frozen=True)
class Words:
    """The words of some texts, as ``numbers`` into their ``distinct`` spellings, with the bytes that each spans."""

    numbers: Ragged
    distinct: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def tokenize_lowercase(texts: Ragged, in_word: np.ndarray) -> Words:
    """Lower-case A to Z and take as words the runs of those bytes for which the `byte_table` `in_word` is true."""
    lowered = texts.values.tobytes().lower()
    data = np.frombuffer(lowered, np.uint8)
    inside = np.frombuffer(lowered.translate(in_word.tobytes()), bool)
    starts, ends = find_true_runs(inside, texts.bounds)
    coded = to_binary(
        Ragged(data[inside], lengths_to_offsets(ends - starts))
    ).dictionary_encode()
    numbers = Ragged(coded.indices.to_numpy(), np.searchsorted(starts, texts.bounds))
    return Words(numbers, coded.dictionary, starts, ends)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one. The factor is 2**64 divided by the golden ratio."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))
