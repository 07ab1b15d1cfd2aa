"""Freeze a batch so that every later use sees the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Needed only for nondeterministic batches (Bernoulli samples) that are used
    more than once, such as a sample that is both upserted and exported. A
    reliable checkpoint survives the loss of the executors that computed it;
    keyed samples are deterministic and need no freezing.
    """
    return df.checkpoint(eager=True)
