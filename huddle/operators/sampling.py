"""Per-row sampling that is repeatable and independent of partitioning.

A row is kept when the first 32 bits of the MD5 digest of
``salt|key1|key2...``, read as a fraction of 2^32, fall below the sampling
fraction. The decision depends only on the salt and the row's key, so a
retried or re-partitioned run keeps the same rows, and a new salt (the run
id) draws a fresh, independent batch. The rule is plain text hashing, so any
engine (a SQL check, a downstream system) can reproduce a batch exactly. The
filter is a built-in expression: it stays in the scan's code-generated stage
and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def unit_hash(salt: str, cols: Sequence[Column | str]) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``salt`` and ``cols``.

    NULL key parts are skipped in the text that is hashed.
    """
    cs = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws("|", F.lit(salt), *cs))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(_TWO_32)


def sample_percent(df: DataFrame, percent: float, keys: Sequence[str] | None = None,
                   salt: str | None = None, seed: int | None = None) -> DataFrame:
    """Keep about ``percent`` percent of the rows, each independently.

    With ``salt`` the choice is a hash of the salt and ``keys`` (all columns
    when no keys are given). Without one it is Spark's Bernoulli sampler,
    which is random per run and depends on partitioning.
    """
    if percent >= 100:
        return df
    frac = percent / 100.0
    if salt is None:
        return df.sample(withReplacement=False, fraction=frac, seed=seed)
    return df.where(unit_hash(salt, list(keys or df.columns)) < F.lit(frac))
