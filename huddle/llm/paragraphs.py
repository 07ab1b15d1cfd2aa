"""Paragraphs that repeat, exactly or nearly, within and across documents."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.minhash import SHINGLE, SIGNED_SQL, SIMILARITY, Signer, bands_for, similar_groups
from huddle.llm.texts import as_bytes, by_block, stored

#: Two minima a band reach the recall with 12 bands; three would take 17, which cost more to sign and to shuffle.
ROWS = 2
BANDS = bands_for(ROWS, 0.9999)
#: Shorter paragraphs (headings, greetings) repeat by nature and are left alone.
MIN_WORDS = 20
PLACE_SQL = "line:int,start:long,n_words:long,from_byte:int,n_bytes:int"


def _among(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


SPACE, STOP = _among(b" \t\n\r\v\f"), _among(b".!?")


def _cut_order(words: list[bytes], opens: np.ndarray) -> np.ndarray:
    """For each word, how early a cut before it is made; lower goes first.

    Sentence starts (``opens``) go before other words. Apart from that only the
    word and its neighbours count, so copies are cut alike, however they are wrapped.
    """
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    around = np.concatenate([own[:1], own, own[-1:]])
    mixed = (around[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ own) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = ((mixed ^ (mixed >> np.uint64(29))) + around[2:]) * np.uint64(0x165667B19E3779F9)
    return (mixed >> np.uint64(1)) | (~opens).astype(np.uint64) << np.uint64(63)


def _passages(order: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Cut a text into passages of ``least`` to ``2 * least - 1`` words."""
    found, todo = [], [(0, len(order))]
    while todo:
        start, stop = todo.pop()
        if stop - start < 2 * least:
            found.append((start, stop))
            continue
        inner = order[start + least:stop - least + 1]
        # Of equal places the middle one, so that monotonous text is halved each time.
        lowest = np.flatnonzero(inner == inner.min())
        cut = start + least + int(lowest[len(lowest) // 2])
        todo += [(cut, stop), (start, cut)]
    return found


def _nearly(passage: tuple[int, int], line: tuple[int, int]) -> bool:
    """Whether a passage and a line that it overlaps would count as similar."""
    (a, b), (c, d) = passage, line
    both = max(min(b, d) - max(a, c) - SHINGLE + 1, 0)
    return 100 * both >= SIMILARITY * (b - a + d - c - 2 * (SHINGLE - 1) - both)


def _units(text: bytes, least: int) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of each unit of a text, and its place as in ``PLACE_SQL``."""
    words = text.lower().split()
    if len(words) < least:
        return [], np.zeros((0, 5), np.int64)
    characters = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], SPACE[characters], [True]])
    begins, ends = np.flatnonzero(space[:-2] & ~space[1:-1]), np.flatnonzero(~space[1:-1] & space[2:]) + 1
    line = np.searchsorted(np.flatnonzero(characters == ord("\n")), begins)
    new_line = np.append(True, line[1:] != line[:-1])
    borders = np.append(np.flatnonzero(new_line), len(words)).tolist()
    every_line = list(zip(borders, borders[1:]))
    lines = [(a, b) for a, b in every_line if b - a >= least]
    order = _cut_order(words, np.append(True, STOP[characters[ends[:-1] - 1]]))
    parts = []
    for a, b in _passages(order, least):
        around = every_line[bisect_right(borders, (a + b) // 2) - 1]
        # Such a line stands for the passage; both would be taken for a repeat.
        if around[1] - around[0] < least or not _nearly((a, b), around):
            parts.append((a, b))
    start, stop = np.array(lines + parts, np.int64).reshape(-1, 2).T
    places = np.stack([line[start], start, stop - start, begins[start], ends[stop - 1] - begins[start]], axis=1)
    return [words[a:b] for a, b in lines + parts], places


def _signer(min_words: int):
    def make():
        signer = Signer(BANDS, ROWS)

        def apply(column: pa.Array) -> pa.Array:
            ends, places, units = [0], [np.zeros((0, 5), np.int64)], []
            for text in as_bytes(column):
                own, where = _units(text, min_words)
                units += own
                places.append(where)
                ends.append(len(units))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array(values, kind) for values, kind in zip(np.concatenate(places).T, kinds)]
            names = [field.split(":")[0] for field in f"{PLACE_SQL},{SIGNED_SQL}".split(",")]
            found = pa.StructArray.from_arrays([*columns, *signer.sign(units).flatten()], names)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
        return apply
    return make


def repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Paragraphs of ``min_words`` words or more that occur again, exactly or
    with a Jaccard similarity of 0.75 or more between their five-word shingles.

    A paragraph is a line of the text. The text is also compared in passages of
    less than twice ``min_words``, cut where the words themselves say so, whatever
    the line breaks; what two texts share is thus found inside longer lines and
    across short ones. A passage has a row of its own, also in a repeated line.

    Returns (doc_id, line, start, n_words, first_doc_id, first_line, first_start,
    removed): ``line`` and ``start``, the number of words before it in the text,
    count from 0; the first of each component, by doc_id and place, stays and
    the others are removals, except what overlaps the first one. Null and empty
    texts have no paragraphs. A repeated row counts as a repeated document.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = by_block(_signer(min_words), f"array<struct<{PLACE_SQL},{SIGNED_SQL}>>")
    units = stored(keyed.withColumn("_signed", signed("text")).select("doc_id", "text_key", F.inline("_signed"))
                   .withColumn("unit", F.monotonically_increasing_id()), "paragraphs")

    def texts_of(wanted: DataFrame) -> DataFrame:
        rows = units.select("unit", "doc_id", "text_key", "from_byte", "n_bytes").join(wanted, "unit")
        same = keyed["doc_id"].eqNullSafe(rows["doc_id"]) & (keyed["text_key"] == rows["text_key"])
        part = F.substring(F.col("text").cast("binary"), F.col("from_byte") + 1, F.col("n_bytes"))
        # A row that was delivered repeatedly is compared once.
        return keyed.join(rows, same).groupBy("unit").agg(F.any_value(part.cast("string")).alias("text"))

    groups = similar_groups(units, texts_of)
    place = F.struct("doc_id", "start", "n_words", "line", "text_key")
    rows = units.select("doc_id", "text_key", "line", "start", "n_words", "fingerprint")
    in_groups = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("lowest"))
                       .join(groups, "fingerprint"), "paragraphs")
    first = in_groups.groupBy("component").agg(F.min("lowest").alias("first"))
    labels = in_groups.join(first, "component").select("fingerprint", "first")
    overlaps = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")) \
        & (F.col("start") < F.col("first.start") + F.col("first.n_words")) & (F.col("first.start") < F.col("start") + F.col("n_words"))
    return rows.join(labels, "fingerprint").select(
        "doc_id", "line", "start", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
        F.col("first.start").alias("first_start"), (~overlaps).alias("removed"))
