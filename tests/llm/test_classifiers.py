"""Held-out accuracy of the learned scores, and their answers to odd rows."""

import pytest
from pyspark.sql import functions as F

from huddle.llm import language, quality, queries, toxicity


def _accuracy(found, right):
    return found.agg(F.avg(right.cast("double"))).first()[0]


def test_toxicity_on_held_out_rows(spark, data_dir):
    found = queries.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    assert _accuracy(found.where("toxic = 1"), F.col("predicted") == 1) > 0.75
    assert _accuracy(found.where("toxic = 0"), F.col("predicted") == 0) > 0.97


def test_a_word_that_only_toxic_examples_hold_is_learned(spark):
    # Texts made up for the test. The toxic ones are so few that none is among the unlabelled examples.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 12, "you zorgle person").otherwise("a kind person").alias("text"))
    model = toxicity.train(docs, docs.where("doc_id < 12"), 0.01, n_unlabelled=40)
    assert model.weights[b"zorgle"] > 0


def test_quality_on_held_out_rows(spark, data_dir):
    found = queries.quality_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    assert _accuracy(found.where("quality = 1"), F.col("predicted") == 1) > 0.95
    assert _accuracy(found.where("quality = 0"), F.col("predicted") == 0) > 0.7


def test_languages_on_held_out_rows(spark, data_dir):
    found = queries.languages(spark, f"{data_dir}/sf0.01").where("held_out")
    right = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert _accuracy(found.join(right, "doc_id"), F.col("lang") == F.col("lang_pred")) > 0.98


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def test_odd_texts_get_a_score(spark, docs, odd_rows):
    odd = odd_rows.union(spark.createDataFrame([(30, "123 !?", "x", 0)], odd_rows.schema))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    tongue = language.train(docs)
    rows = odd.select(
        "text", toxicity.score(toxicity.train(docs, docs.where("doc_id % 9 = 0"), 0.1, 50, 100), F.col("text")).alias("toxic"),
        quality.score(quality.train(docs, labels, 50), F.col("text")).alias("good"),
        language.identify(tongue, F.col("text")).alias("found")).collect()
    assert len(rows) == odd.count() and all(0 <= r["toxic"] <= 1 and 0 <= r["good"] <= 1 and 0 <= r["found"]["score"] <= 1 for r in rows)
    assert {r["text"] for r in rows if r["found"]["lang"] == "und"} == {None, "", "123 !?"}


def test_nothing_to_learn_from(docs):
    none = docs.where(F.lit(False))
    assert toxicity.train(none, none, 0.1).weights == {}
    assert docs.select(language.identify(language.train(none), F.col("text")).alias("f")).where("f.lang != 'und'").count() == 0
    assert docs.select(quality.score(quality.train(docs, docs.where(F.lit(False)).select("doc_id", F.lit(1).alias("label"))), F.col("text")).alias("s")).where("s != 0.5").count() == 0


def test_rare_languages_are_learned_and_number_signs_are_no_letters(spark):
    # Texts made up for the test.
    rows = [(k, "the cat and the dog went to the old house", "en") for k in range(40)] + [(50, "собака и кошка идут домой", "ru")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["½", "² ①", "", None, "собака и кошка", "the dog and the cat"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(language.identify(model, F.col("text"))["lang"]).collect()
    assert [r[0] for r in found] == ["und"] * 4 + ["ru", "en"]
