"""Byte-level BPE: texts to token ids and back, without regular expressions.

A text is first cut into words: runs of letters, of digits or of other signs,
each with the space before it, contractions, and runs of white space. Where a
word starts depends on the character and on what the words before it left open,
which is the state of a small automaton. Its transitions are functions from state to
state; since composing functions is associative, all parts of a block of
text are composed side by side, joined, and then walked through together. Each distinct word is merged once in a
task; texts are put together from the ids of their words.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from huddle.llm.texts import Interner, Lists, as_bytes, by_block

#: A task forgets its words when it has seen this many, to bound its memory.
WORDS_KEPT = 200_000
#: Text that is encoded at a time; the arrays for it take some sixty times as much.
BLOCK_BYTES = 1 << 20
#: Words up to this many bytes are merged side by side.
SHORT_WORD = 100
ENCODED = "struct<ids:array<int>,ends:array<int>>"

#: Kinds of characters. The last four depend on what follows: white space with
#: a visible character after it, and apostrophes with s, t, m, d or re, ve, ll.
LETTER, NUMBER, SIGN, SPACE, WHITE, BREAK, LAST_SPACE, LAST_WHITE, SHORT, LONG = range(10)
#: What is open after a character: nothing, a run of one kind, a space that the
#: next run takes along, or a contraction that lacks one or two letters.
CLOSED, LETTERS, NUMBERS, SIGNS, LEAD, GAP, ONE_MORE, TWO_MORE = STATES = range(8)
STARTS = 8


def _automaton() -> np.ndarray:
    """The state after each (kind, state), plus ``STARTS`` where a word begins."""
    out = np.zeros((10, len(STATES)), np.uint8)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SIGN, SIGNS), (SHORT, SIGNS), (LONG, SIGNS),
                      (SPACE, GAP), (WHITE, GAP)):
        first = {SHORT: ONE_MORE, LONG: TWO_MORE}.get(kind, run)
        out[kind] = STARTS + first
        out[kind, run] = run
        if run != GAP:
            out[kind, LEAD] = run
    out[LETTER, ONE_MORE], out[LETTER, TWO_MORE] = CLOSED, ONE_MORE
    out[BREAK] = out[LAST_WHITE] = STARTS + CLOSED
    out[LAST_SPACE] = STARTS + LEAD
    return out


AUTOMATON = _automaton()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point by its Unicode category."""
    out = np.full(0x110000, SIGN, np.uint8)
    categories = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    for letter, kind in (("L", LETTER), ("N", NUMBER), ("Z", WHITE)):
        out[np.array([c == letter for c in categories])] = kind
    out[[9, 10, 11, 12, 13, 0x85]] = WHITE
    out[ord(" ")] = SPACE
    return out


def word_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where words start in a row of code points. The places ``breaks`` separate
    texts; each counts as a word of its own."""
    kinds = _kinds()[points]
    kinds[breaks] = BREAK
    white = (kinds == SPACE) | (kinds == WHITE)
    last = white & ~np.append(white[1:] | (kinds[1:] == BREAK), True)
    kinds[last] += LAST_SPACE - SPACE
    at = np.flatnonzero(points == ord("'"))
    later = np.append(points, [0, 0])
    one, two = later[at + 1], later[at + 2]
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    kinds[at[pair]] = LONG
    # The text in rows of equal length, read column by column; a break fills it up.
    width = int(len(kinds) ** 0.5) + 1
    columns = np.pad(kinds, (0, -len(kinds) % width), constant_values=BREAK).reshape(-1, width).T * np.uint8(len(STATES))
    table = AUTOMATON.ravel().astype(np.intp)
    after = table & (STARTS - 1)
    after_row = np.tile(np.arange(len(STATES)), (columns.shape[1], 1))
    for column in columns:
        after_row = after.take(column[:, None] + after_row)
    state = np.zeros(columns.shape[1], np.intp)
    for row in range(1, len(state)):
        state[row] = after_row[row - 1, state[row - 1]]
    found = np.empty(columns.shape, np.uint8)
    for place, column in zip(found, columns):
        here = column + state
        place[:], state = table.take(here), after.take(here)
    return np.flatnonzero(found.T.ravel()[:len(kinds)] & STARTS)


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base 64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word: of all neighbours that make up a token, those of the
    lowest rank are joined first, from the left, until none is left to join."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    stop, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], k, k + 2) for k in range(size - 1) if (pair := word[k:k + 2]) in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = stop[start]
        # Parts that were joined since have another end, or none.
        if not middle or middle >= size or stop[middle] != end:
            continue
        stop[start], stop[middle] = end, 0
        if end < size:
            before[end] = start
        for left in (before[start], start):
            if left >= 0 and stop[left] < size:
                right = stop[stop[left]]
                if (rank := ranks.get(word[left:right])) is not None:
                    heappush(heap, (rank, left, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:stop[start]]])
        start = stop[start]
    return ids


class Merger:
    """Merges many short words at once, one pair of each in every step."""

    #: The rank of neighbours that make up no token.
    NONE = 1 << 31

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        joined = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                        for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.keys, self.values = np.array([*joined, (1 << 63 - 1, self.NONE)], np.int64).T.copy()

    def _joined(self, left: np.ndarray, right: np.ndarray, same_word: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        place = np.searchsorted(self.keys, key)
        return np.where(same_word & (self.keys[place] == key), self.values[place], self.NONE)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        pairs = self._joined(ids, np.append(ids[1:], 0), np.append(word[1:] == word[:-1], False)) if len(ids) else ids
        done = [(word[:0], ids[:0])]
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # Of equal ranks the leftmost is the lowest.
            rank, at = np.divmod(np.minimum.reduceat(pairs * len(ids) + np.arange(len(ids)), first), len(ids))
            kept = np.repeat(rank < self.NONE, np.diff(np.append(first, len(ids))))
            done.append((word[~kept], ids[~kept]))
            at, rank = at[rank < self.NONE], rank[rank < self.NONE]
            ids[at] = rank
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            ids, word, pairs = ids[kept], word[kept], pairs[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                pairs[left] = self._joined(ids[left], ids[right], (word[left] == word[right]) & (left < right))
        word, ids = map(np.concatenate, zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes blocks of texts; keeps the ids of the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.merger = Merger(ranks)
        self.words, self.ids = Interner(), Lists()

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words. A long word has a merging of its own, whose
        time does not grow with the square of its length."""
        ids, lengths = self.merger([w if len(w) <= SHORT_WORD else b"" for w in words])
        long = [k for k, w in enumerate(words) if len(w) > SHORT_WORD]
        before = np.append(0, np.cumsum(lengths))[long]
        own = [merge(words[k], self.ranks) for k in long]
        lengths[long] = [len(i) for i in own]
        ids = np.insert(ids, np.repeat(before, lengths[long]), [i for part in own for i in part])
        self.ids.add(ids, lengths)

    def __call__(self, column: pa.Array) -> pa.Array:
        if len(self.words) > WORDS_KEPT:
            self.words, self.ids = Interner(), Lists()
        texts = as_bytes(column)
        text = b"\n".join([*texts, b""])
        # Each text ends with a line break that is not part of it.
        breaks = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
        begins = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        starts = begins[word_starts(np.frombuffer(text.decode().encode("utf-32-le"), np.uint32), np.searchsorted(begins, breaks))]
        stops = np.append(starts[1:], len(text))
        own = np.ones(len(starts), bool)
        own[np.searchsorted(starts, breaks)] = False
        starts, stops = starts[own], stops[own]
        numbers = self.words.numbers([text[a:b] for a, b in zip(starts.tolist(), stops.tolist())])
        self._learn(self.words.fresh)
        self.words.fresh = []
        ids, ends = self.ids.joined(numbers)
        offsets = np.append(0, ends)[np.append(0, np.searchsorted(starts, breaks))]
        # How far each token reaches into its text, in bytes.
        reach = np.append(0, np.cumsum(self.lengths[ids]))
        reach = reach[1:] - np.repeat(reach[offsets[:-1]], np.diff(offsets))
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())) for values in (ids, reach)]
        return pa.StructArray.from_arrays(lists, ["ids", "ends"])


class Decoder:
    """Puts every token where its end says."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        known = np.array([ranks[t] for t in tokens], np.int64)
        sizes = np.array([len(t) for t in tokens], np.int64)
        self.lengths, self.begins = (np.zeros(known.max(initial=-1) + 1, np.int64) for _ in range(2))
        self.lengths[known], self.begins[known] = sizes, np.cumsum(sizes) - sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, *columns: pa.Array) -> pa.Array:
        out = []
        for row in zip(*columns):
            ids, ends = (c.values.to_numpy(zero_copy_only=False) if c.is_valid else np.zeros(0, np.int64) for c in row)
            size = self.lengths[ids]
            place = np.arange(ends[-1] if len(ends) else 0)
            out.append(self.letters[place + np.repeat(self.begins[ids] - ends + size, size)].tobytes())
        return pa.array(out, pa.binary())


def encode(text: Column, file: bytes) -> Column:
    """(ids, ends) of a text under the ranks in ``file``: its token ids, and for
    each token the number of bytes up to its end. No string counts as a special
    token. A null or empty text has no ids."""
    return by_block(lambda: Encoder(parse_ranks(file)), ENCODED, BLOCK_BYTES)(text)


def decode(encoded: Column, file: bytes) -> Column:
    """The bytes of an encoded text; null counts as no ids."""
    return by_block(lambda: Decoder(parse_ranks(file)), "binary")(encoded["ids"], encoded["ends"])


def round_trip(text: Column, file: bytes) -> Column:
    """(ids, ends, decoded): what ``encode`` gives, and what ``decode`` makes of that.
    One worker does both, which takes half the memory of two."""
    def make():
        ranks = parse_ranks(file)
        encoder, decoder = Encoder(ranks), Decoder(ranks)

        def apply(column: pa.Array) -> pa.Array:
            coded = encoder(column).flatten()
            return pa.StructArray.from_arrays([*coded, decoder(*coded)], ["ids", "ends", "decoded"])
        return apply

    return by_block(make, ENCODED.replace(">>", ">,decoded:binary>"), BLOCK_BYTES)(text)
