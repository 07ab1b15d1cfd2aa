"""From raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

``run(spark, sf_dir)`` applies the stages to the ``documents`` table. Each stage
takes (spark, documents so far, table folder); what it returns is written below
``spark.checkpoint.dir`` and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import decontaminate, near_documents, pieces, rules, secrets
from huddle.llm.queries import piece_model
from huddle.llm.texts import stored


def _apart(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, ``row``, so that none is taken for
    a column that a stage adds."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard rule policy."""
    return rules.ledger(_apart(docs)).where(rules.passes(rules.STANDARD, F.col("rule_ledger.failed"))).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of a document that
    was delivered repeatedly. Null and empty texts are no copies of each other."""
    removed = near_documents.near_duplicates(docs).where("not kept").select("doc_id", "text_key")
    keyed = _apart(docs).withColumn("_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(removed["doc_id"]) & (keyed["_key"] == removed["text_key"])
    left = keyed.join(removed, same, "left_anti")
    some_text = F.coalesce(F.col("text") != "", F.lit(False))
    # Few rows are repeated, so only those are brought together with their texts.
    repeated = keyed.where(some_text).groupBy("doc_id", "_key").count().where("count > 1") \
        .select(F.col("doc_id").alias("_id"), F.col("_key").alias("_text"))
    again = some_text & left["doc_id"].eqNullSafe(repeated["_id"]) & (left["_key"] == repeated["_text"])
    once = left.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, again, "left_anti").unionByName(once).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.benchmark_matches(_apart(docs), benchmark).where(F.size("matches") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a placeholder."""
    found = secrets.find_secrets(_apart(docs), secrets.train(secrets.labelled_tokens(docs)))
    found = found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    encoded = docs.withColumn("_encoded", pieces.encode(F.col("text"), piece_model()))
    known = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return encoded.select(*known, F.size("_encoded.ids").alias("n_pieces"), "_encoded.*")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
