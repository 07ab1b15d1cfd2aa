"""Benchmark passages in training text, found with suffix arrays.

Training text is cut into shards of bounded size. Each shard sorts the suffixes
of its word sequence, and every suffix of every benchmark item is looked up in
that order by binary search. The benchmark is the stated query set; it travels
to the shards in blocks of bounded size.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import alphanumeric_words, as_bytes, by_block, stored

WINDOW = 10
#: Benchmark text that is searched for at once.
QUERY_BYTES = 8 << 20


class Queries:
    """Benchmark items as one sequence of word numbers, with a 0 after each item.

    ``starts`` and ``widths`` describe the suffixes to look up: one for every
    window of ``WINDOW`` words, or for the whole item where it has fewer.
    """

    def __init__(self, items: list[tuple[str, bytes]]):
        self.ids = [item for item, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        sequence, starts, widths, owners = [0], [], [], []
        for number, (_, text) in enumerate(items):
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in alphanumeric_words(text)]
            width = min(WINDOW, len(own))
            for k in range(len(own) - width + 1 if own else 0):
                starts.append(len(sequence) + k)
                widths.append(width)
                owners.append(number)
            sequence += [*own, 0]
        self.sequence = np.array(sequence + [0] * WINDOW, np.int64)
        self.starts, self.widths, self.owners = (np.array(x, np.int64) for x in (starts, widths, owners))
        self.bits = len(self.vocabulary).bit_length() + 1

    def bounds(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Sort keys of the first and the last suffix that begins with each query."""
        offset = np.arange(WINDOW)
        inside = offset < self.widths[:, None]
        found = self.sequence[self.starts[:, None] + offset]
        top = (1 << self.bits) - 1
        return (_keys(np.where(inside, found, 0).T, self.bits), _keys(np.where(inside, found, top).T, self.bits))


def _keys(columns, bits: int) -> list[np.ndarray]:
    """Pack word numbers into as few 63-bit keys as hold them, in order."""
    packed, room = [], 0
    for column in columns:
        if room < bits:
            packed.append(np.zeros(len(column), np.int64))
            room = 63
        packed[-1] = (packed[-1] << bits) | column
        room -= bits
    return packed


class SuffixArray:
    """The suffixes of a word sequence, sorted by their first ``WINDOW`` words.

    Only suffixes that start with ``least`` words of the benchmark's vocabulary
    are kept; no query can begin any other.
    """

    def __init__(self, sequence: np.ndarray, bits: int, least: int):
        known = np.concatenate([[0], np.cumsum(sequence[:-WINDOW] != 0)])
        starts = np.flatnonzero(known[least:] - known[:-least] == least)
        keys = _keys((sequence[starts + k] for k in range(WINDOW)), bits)
        order = np.lexsort(keys[::-1])
        self.starts = starts[order]
        self.keys = [k[order] for k in keys]

    def search(self, wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """Binary search: how many suffixes sort before each wanted key, or,
        with ``after``, not behind it."""
        low = np.zeros(len(wanted[0]), np.int64)
        high = np.full(len(low), len(self.starts))
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            before, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, want in zip(self.keys, wanted):
                here = key[middle]
                before |= equal & (here < want)
                equal &= here == want
            up = open_ & (before | (equal & after))
            low = np.where(up, middle + 1, low)
            high = np.where(open_ & ~up, middle, high)
        return low


def _longest(text: np.ndarray, queries: Queries, least: int, bounds, pairs: int = 1 << 20):
    """Longest verbatim matches as (start in text, start in queries, words, item)."""
    array = SuffixArray(text, queries.bits, least)
    if not len(array.starts):
        return
    first, last = array.search(bounds[0], False), array.search(bounds[1], True)
    hit = np.flatnonzero(last > first)
    ends = np.cumsum((last - first)[hit])
    start = 0
    while start < len(hit):
        # Bounded work at a time, however often one passage occurs.
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + pairs, "right")))
        part = hit[start:stop]
        counts = (last - first)[part]
        rank = np.repeat(first[part] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        query = np.repeat(part, counts)
        p, q = array.starts[rank], queries.starts[query]
        # A match that could start one word earlier is part of a longer one.
        whole = (text[p - 1] != queries.sequence[q - 1]) | (text[p - 1] == 0)
        p, q, query = p[whole], q[whole], query[whole]
        n = queries.widths[query].copy()
        growing = np.arange(len(p))
        while len(growing):
            a = text[p[growing] + n[growing]]
            growing = growing[(a != 0) & (a == queries.sequence[q[growing] + n[growing]])]
            n[growing] += 1
        yield from zip(p.tolist(), q.tolist(), n.tolist(), queries.owners[query].tolist())
        start = stop


MATCH = "struct<word:long,n_words:long,item_id:string>"
FOUND = f"struct<n_words:long,matches:array<{MATCH}>>"


def _searcher(shared):
    """Search one block of documents, which is one shard with its suffix array."""
    def make():
        queries = shared.value
        get, bounds = queries.vocabulary.get, queries.bounds()
        least = int(queries.widths.min()) if len(queries.widths) else WINDOW

        def apply(column: pa.Array) -> pa.Array:
            sequence, starts, counts = [np.zeros(1, np.int64)], [], []
            place = 1
            for text in as_bytes(column):
                own = alphanumeric_words(text)
                starts.append(place)
                counts.append(len(own))
                sequence.append(np.fromiter(map(get, own, repeat(0)), np.int64, len(own)))
                sequence.append(np.zeros(1, np.int64))
                place += len(own) + 1
            shard = np.concatenate([*sequence, np.zeros(WINDOW, np.int64)])
            matches: list[list] = [[] for _ in counts]
            if len(queries.starts):
                for p, _, n, item in _longest(shard, queries, least, bounds):
                    doc = bisect_right(starts, p) - 1
                    matches[doc].append({"word": p - starts[doc], "n_words": n, "item_id": queries.ids[item]})
            return pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(matches, pa.list_(pa.struct(
                    [("word", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string())])))],
                ["n_words", "matches"])
        return apply
    return make


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Add ``n_words`` and ``matches`` to ``docs``: every longest verbatim match
    with a benchmark item, as (first word, number of words, item_id).

    A match has at least ``WINDOW`` words, or is a whole shorter item. Null and
    empty texts have no words and match nothing; an item without words is
    never found, and an item without an id counts as ''. Benchmark text beyond
    ``query_bytes`` is searched for in further passes over ``docs``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("text is not null")
    volume = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-volume // query_bytes))
    out = docs
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        queries = Queries([(r["item_id"], bytes(r["text"])) for r in block.collect()])
        search = by_block(_searcher(spark.sparkContext.broadcast(queries)), FOUND)
        out = out.withColumn("_found", search(F.col(text)))
        found = F.col("_found.matches")
        out = out.withColumns({"n_words": F.col("_found.n_words"),
                               "matches": F.concat("matches", found) if k else found}).drop("_found")
        if k + 1 < passes:
            out = stored(out, "decontaminate")
    return out


def hit_words(matches: Column) -> Column:
    """Words covered by at least one match."""
    def step(done: Column, m: Column) -> Column:
        end = m["word"] + m["n_words"]
        return F.struct(F.greatest(done["end"], end).alias("end"),
                        (done["n"] + F.greatest(F.lit(0), end - F.greatest(done["end"], m["word"]))).alias("n"))
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(matches), F.struct(zero.alias("end"), zero.alias("n")), step, lambda done: done["n"])
