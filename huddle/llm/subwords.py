"""Hashed word and character n-gram features, and scores that are linear in them.

A document's features are averaged. A score that is linear in the average can be
summed word by word, so a task computes each distinct word once and then only
looks words up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import Interner, as_bytes, by_block

#: A task forgets its words when it has seen this many, to bound its memory.
WORDS_KEPT = 400_000

MIX = np.uint64(0x9E3779B97F4A7C15)


class Subwords:
    """Features of a word: the word itself and the n-grams of its characters,
    with marks for its start and end, each hashed into one of 2**``bits`` buckets."""

    def __init__(self, sizes: Sequence[int], bits: int):
        self.sizes, self.bits = tuple(sizes), bits

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(position of the word in ``words``, bucket) for every feature."""
        texts = [w.decode(errors="replace") for w in words]
        lengths = np.array([len(t) + 2 for t in texts], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        characters = np.frombuffer("".join(f"\2{t}\3" for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        whole = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        owners, hashes = [np.arange(len(words))], [whole * MIX]
        for n in self.sizes:
            gram = np.full(max(0, len(characters) - n + 1), n, np.uint64)
            for k in range(n):
                gram = (gram ^ characters[k:k + len(gram)]) * MIX
                gram ^= gram >> np.uint64(31)
            inside = owner[:len(gram)] == owner[n - 1:]
            owners.append(owner[:len(gram)][inside])
            hashes.append(gram[inside] * MIX)
        buckets = np.concatenate(hashes) >> np.uint64(64 - self.bits)
        return np.concatenate(owners), buckets.astype(np.int64)

    def average(self, words: list[bytes]) -> np.ndarray:
        """The share of each bucket among the features of ``words``."""
        counts = np.bincount(self.of(words)[1], minlength=1 << self.bits) if words else np.zeros(1 << self.bits)
        return counts / max(1, counts.sum())


class WordSums:
    """Averages of ``weights`` (bucket, score) over the features of each document."""

    def __init__(self, subwords: Subwords, weights: np.ndarray):
        self.subwords, self.weights = subwords, weights
        self._forget()

    def _forget(self) -> None:
        self.seen, self.table = Interner(), np.zeros((0, self.weights.shape[1] + 1))

    def __call__(self, documents: list[list[bytes]]) -> np.ndarray:
        if len(self.seen) > WORDS_KEPT:
            self._forget()
        numbers = [self.seen.numbers(words) for words in documents]
        if fresh := self.seen.fresh:
            owner, bucket = self.subwords.of(fresh)
            columns = [np.bincount(owner, w[bucket], len(fresh)) for w in self.weights.T]
            self.table = np.vstack([self.table, np.stack([*columns, np.bincount(owner, minlength=len(fresh))], 1)])
            self.seen.fresh = []
        sums = np.array([self.table[n].sum(axis=0) for n in numbers]).reshape(len(documents), -1)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def averages(rows: DataFrame, text: str, label: str, subwords: Subwords,
             words: Callable[[bytes], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature averages and labels of a bounded sample, for training on the driver.

    Each row arrives as half-precision shares of the 2**bits buckets, whatever
    the length of its text.
    """
    def make():
        return lambda column: pa.array(
            [subwords.average(words(t)).astype(np.float16).tobytes() for t in as_bytes(column)], pa.binary())

    found = rows.select(F.col(label).alias("label"), by_block(make, "binary")(F.col(text)).alias("shares")).toArrow()
    shares = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float16).reshape(-1, 1 << subwords.bits)
    return shares.astype(np.float32), np.array(found["label"].to_pylist())
