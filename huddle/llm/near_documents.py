"""Near-duplicate documents and the one of each group that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.minhash import SIGNED_SQL, Signer, bands_for, similar_groups
from huddle.llm.texts import as_bytes, by_block, stored

ROWS = 4
BANDS = bands_for(ROWS, 0.99999)


def _signer():
    signer = Signer(BANDS, ROWS)
    return lambda column: signer.sign([t.lower().split() for t in as_bytes(column)])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents whose sets of five-word shingles have a Jaccard similarity of
    0.75 or more are linked; ``component_id`` is the smallest doc_id that can be
    reached over links, and ``kept`` holds where that is the document itself.
    ``text_key`` is ``xxhash64(text)``. A text of one to four words is one
    shingle. Null and empty texts link with nothing and stay. Rows that repeat a
    doc_id are judged by their own texts; a row without doc_id stays unless it
    is linked with a document that has one.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = by_block(_signer, f"struct<{SIGNED_SQL}>")
    units = stored(keyed.withColumn("_signed", signed("text")).select(
        F.monotonically_increasing_id().alias("unit"), "doc_id", "text_key", "_signed.*"), "near-documents")

    def texts_of(wanted: DataFrame) -> DataFrame:
        rows = units.select("unit", "doc_id", "text_key").join(wanted, "unit").dropDuplicates(["unit"])
        same = keyed["doc_id"].eqNullSafe(rows["doc_id"]) & (keyed["text_key"] == rows["text_key"])
        # A row that was delivered repeatedly is compared once.
        return keyed.join(rows, same).groupBy("unit").agg(F.any_value("text").alias("text"))

    groups = similar_groups(units, texts_of)
    rows = units.select("doc_id", "text_key", "n_shingles", "fingerprint")
    in_groups = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).join(groups, "fingerprint"), "near-documents")
    smallest = in_groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = in_groups.join(smallest, "component").select("fingerprint", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    return rows.join(labels, "fingerprint", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))
