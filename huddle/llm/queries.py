"""The text jobs as functions of (session, table folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import (
    byte_pairs,
    decontaminate,
    hilbert,
    language,
    near_documents,
    paragraphs,
    pieces,
    quality,
    rules,
    secrets,
    toxicity,
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rule measurements, failure bits and verdict."""
    m = F.col("rule_ledger")
    base = rules.passes(rules.BASE, m["failed"])
    return rules.ledger(_documents(spark, sf_dir)).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), (~base).alias("base_failed"),
        (base & rules.passes(rules.STANDARD, m["failed"])).alias("kept"),
        m["failed"].alias("failed_rules"), F.lit(rules.STANDARD.version).alias("policy"))


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in eight equally long runs of a curve through language, source and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, sf_dir).select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id", "text_crc32", "size"], 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, word for word."""
    found = decontaminate.benchmark_matches(
        _documents(spark, sf_dir).select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    n_hit = decontaminate.hit_words(F.col("matches"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph that occurs again somewhere, and the occurrence that stays."""
    return paragraphs.repeated_paragraphs(_documents(spark, sf_dir))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, and the one of each group that stays."""
    return near_documents.near_duplicates(_documents(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept")


def _held_out(fold: int, folds: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of the labels is never learned from."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", F.coalesce(_held_out(0, 5), F.lit(False)).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out(0, 5) & F.col("toxic").isNotNull())
    prior = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.1))).first()[0]
    model = toxicity.train(docs.where("not held_out").select("doc_id", "text"), labels.where("toxic = 1"), prior)
    return docs.select("doc_id", "held_out", toxicity.score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the labels is never learned from."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", F.coalesce(_held_out(0, 5), F.lit(False)).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out(0, 5)).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.select("doc_id", "text"), labels)
    return docs.select("doc_id", "held_out", quality.score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is never learned from."""
    docs = _documents(spark, sf_dir).withColumn("held_out", F.coalesce(_held_out(2, 4), F.lit(False)))
    model = language.train(docs.where("not held_out"))
    return docs.withColumn("_found", language.identify(model, F.col("text"))).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known formats, and where they are."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    model = secrets.train(secrets.labelled_tokens(docs))
    found = secrets.find_secrets(docs, model)

    def number(name: str):
        return F.size(F.filter("known_secrets", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *map(number, secrets.FORMATS),
                        F.sha2(secrets.described(F.col("known_secrets")), 256).alias("base_sha256"),
                        secrets.described(F.col("secrets")).alias("spans"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The file ``name`` in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that of TOKENIZER_DIR."""
    return tokenizer_file("piece_bpe_32k.model", folder)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as piece ids, checked against the sentencepiece library and by decoding."""
    docs = _documents(spark, sf_dir).withColumn("_encoded", pieces.encode(F.col("text"), piece_model()))
    return docs.select("doc_id", F.size("_encoded.ids").alias("n_pieces"), "_encoded.*")


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text that they decode to, as digests."""
    coded = byte_pairs.round_trip(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return _documents(spark, sf_dir).select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
