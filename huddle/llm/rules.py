"""Quality rules kept in a bitmask ledger.

Every rule is evaluated once for each document. The ledger stores the
measurements and one failure bit per rule, so that a policy (a named, versioned
choice of rules) is a bitwise test on a stored column: changing the policy, or
asking what a rule costs, never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import as_bytes, by_block

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Rule name and when a document with measurements ``m`` fails it, in bit order.
#: Append new rules; a rule's place is its bit in stored ledgers.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeat_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(window, twice))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _measurer():
    def apply(column: pa.Array) -> pa.Array:
        rows = np.array([_measure_text(t) for t in as_bytes(column)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(rows[:, k].copy()) for k in range(len(MEASURES))], MEASURES)
    return apply


measure = by_block(_measurer, "struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``rule_ledger``: a struct of the measurements and ``failed``, the
    failure bits of all rules.

    Words are runs of non-whitespace. A null or empty text has no words: every
    measurement is 0 and only ``too_few_words`` fails. Rows are judged one by
    one, so repeated rows get equal entries; all other columns pass unchanged.
    """
    out = docs.withColumn("rule_ledger", measure(F.col(text)))
    m = F.col("rule_ledger")
    bits = [F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    failed = reduce(Column.bitwiseOR, bits).cast("long")
    return out.withColumn("rule_ledger", m.withField("failed", failed))


def passes(policy: Policy, failed: Column) -> Column:
    """True where no rule of ``policy`` has failed."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(failed: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """What each rule of each policy costs.

    ``failed`` has the column ``failed``. Documents are first counted per
    distinct bitmask (at most 2 to the number of rules), and only those counts
    are compared with the policies. Returns (version, rule, n_kept, n_failed,
    n_only): the documents the policy keeps, those that fail the rule, and
    those that would come back if the rule alone were dropped.
    """
    rules = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(r).alias("rule"),
                 F.lit(p.mask).cast("long").alias("mask"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for p in policies for r in p.rules])
    counts = failed.groupBy("failed").agg(F.count(F.lit(1)).alias("n")).select("failed", "n", F.inline(rules))
    hit = F.col("failed").bitwiseAND(F.col("mask"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.groupBy("version", "rule").agg(
        total(hit == 0).alias("n_kept"), total(hit.bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(hit == F.col("bit")).alias("n_only"))
