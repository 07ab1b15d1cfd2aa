"""Shared pieces of the text operators: Arrow columns in bounded blocks, word
interning, and tables that later steps read more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.session import work_folder

#: A task handles about this much text at a time, whatever Spark's batch size.
BLOCK_BYTES = 4 << 20


def blocks(columns: Sequence[pa.Array], max_bytes: int = BLOCK_BYTES) -> Iterator[list[pa.Array]]:
    """Cut columns of texts or lists into runs of about ``max_bytes``; a value stays whole."""
    lengths = [pc.list_value_length(c) if pa.types.is_list(c.type) else pc.binary_length(c) for c in columns]
    sizes = [pc.fill_null(n, 0).to_numpy(zero_copy_only=False) for n in lengths]
    ends = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield [c.slice(start, stop - start) for c in columns]
        start = stop


def by_block(make: Callable[[], Callable[..., pa.Array]], returns: str, max_bytes: int = BLOCK_BYTES) -> Callable[..., Column]:
    """A column function from one or more text columns to ``returns``.

    ``make`` runs once in each task and returns the function that maps one
    block of rows, of about ``max_bytes``, to as many results, which leave the
    task's memory before the next block. The function counts as nondeterministic
    so that Spark never evaluates it twice for one row.
    """
    def run(batches):
        apply = make()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for part in blocks(columns, max_bytes):
                yield apply(*part)

    def column(*texts: Column) -> Column:
        given = Iterator[tuple[pa.Array, ...]] if len(texts) > 1 else Iterator[pa.Array]
        run.__annotations__ = {"batches": given, "return": Iterator[pa.Array]}
        return F.arrow_udf(run, returns).asNondeterministic()(*texts)

    return column


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


#: ASCII letters in lower case; other ASCII characters except digits separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
             for c in range(256))


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(FOLD).split()


class Interner(dict):
    """Numbers words in order of first sight; ``fresh`` lists those that are new
    since it was last emptied."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class Lists:
    """Lists of whole numbers, numbered in the order in which they were added."""

    def __init__(self) -> None:
        self.flat, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Add lists that stand in ``values`` one after the other."""
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, values])

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists ``numbers`` one after the other, and where each ends."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.flat[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(lengths.sum())], ends


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hash of ``key``.

    The choice does not depend on partitioning, and nothing is shuffled but the
    count of each label.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for r in counts:
        chosen |= (F.col(label) == r[label]) & (draw < per_label / r["n"])
    return rows.where(chosen)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The rows are then fixed, their lineage is cut, and a lost executor costs
    only the tasks it was running.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
