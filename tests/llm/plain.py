"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import xxhash


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(hashes: list[int], max_distance: int = 3) -> list[set[int]]:
    """Return connected components of indices into `hashes`, linking pairs within Hamming distance `max_distance`."""
    components: list[set[int]] = []
    for i, value in enumerate(hashes):
        linked = [
            group
            for group in components
            if any((value ^ hashes[j]).bit_count() <= max_distance for j in group)
        ]
        components = [group for group in components if group not in linked] + [
            {i}.union(*linked)
        ]
    return components


def repeated_spans(texts: list[bytes], min_length: int) -> list[list[tuple[int, int]]]:
    seen, result = set(), []
    for text in texts:
        spans = []
        for i in range(len(text) - min_length + 1):
            if text[i : i + min_length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + min_length,
                    )
                )
            seen.add(text[i : i + min_length])
        result.append(spans)
    return result


def segments_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [
        text[start:end]
        for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(text), 0)])
    ]


def find_benchmark_overlaps(
    texts: list[str | None], items: list[tuple], n: int = 10
) -> list[tuple[int, int, tuple]]:
    """Return (word count, number of words covered by benchmark n-grams, matched item IDs) for each text."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - n + 1, bool(words))):
            ngram_index[words[i : i + n]].add(item_id)
    sizes, result = set(map(len, ngram_index)), []
    for words in map(tokenize, texts):
        candidates = ((i, size) for size in sizes for i in range(len(words) - size + 1))
        matches = [
            (i, size) for i, size in candidates if words[i : i + size] in ngram_index
        ]
        matched_ids = {
            str(id)
            for i, size in matches
            for id in ngram_index[words[i : i + size]]
            if id is not None
        }
        matched_positions = {
            i + offset for i, size in matches for offset in range(size)
        }
        result.append((len(words), len(matched_positions), tuple(sorted(matched_ids))))
    return result


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = sorted(filter(word_pattern.search, (text or "").split("\n")))
    ngram_starts = defaultdict(list)
    for i in range(len(words) - 7):
        ngram_starts[" ".join(words[i : i + 8])].append(i)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(len(list(group)) - 1 for _, group in groupby(lines)),
        len(
            {
                i + offset
                for starts in ngram_starts.values()
                if len(starts) > 1
                for i in starts
                for offset in range(8)
            }
        ),
    )


def bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    words = re.findall(rb'[^\x20\x09-\x0D.,;:"()]+', (text or "").encode().lower())
    return list(pairwise([b"", *words, b""])) if words else []


class KneserNey:
    """Bigram language model with interpolated modified Kneser-Ney smoothing, keyed directly by words."""

    def __init__(self, texts: list[str | None]):
        self.followers = defaultdict(Counter)
        for text in texts:
            for first, second in bigrams(text):
                self.followers[first][second] += 1
        self.predecessors = Counter(
            word for counts in self.followers.values() for word in counts
        )
        self.discount = self._discount(
            [count for counts in self.followers.values() for count in counts.values()]
        )
        self.word_discount = self._discount(list(self.predecessors.values()))
        self.uniform = sum(map(self.word_discount, self.predecessors.values())) / (
            len(self.predecessors) + 1
        )
        self.bigram_types = self.predecessors.total()

    def probability(self, first: bytes, second: bytes, left_out: int = 0) -> float:
        counts = self.followers[first] - Counter({second: left_out})
        predecessors = self.predecessors[second] - (left_out and not counts[second])
        continuation_prob = (
            predecessors - self.word_discount(predecessors) + self.uniform
        ) / self.bigram_types
        if not counts:
            return continuation_prob
        discounted_count = counts[second] - self.discount(counts[second])
        return (
            discounted_count
            + sum(map(self.discount, counts.values())) * continuation_prob
        ) / counts.total()

    def log_perplexity(self, text: str, left_out: int = 0) -> float:
        return -sum(
            math.log(self.probability(*pair, left_out)) for pair in bigrams(text)
        ) / len(bigrams(text))

    @staticmethod
    def _discount(counts: list[int]):
        n, discounts = Counter(counts), [0]
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
        discounts = [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]
        return lambda count: discounts[min(count, 3)]
