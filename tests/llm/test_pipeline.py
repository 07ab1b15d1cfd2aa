"""The whole pipeline on made-up documents with columns named like those it adds."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import passage


def test_documents_pass_the_stages_once_and_whole(spark, scratch):
    tail = " end of a plain text"
    # The password is made up for the test.
    texts = {1: passage(0, 80), 2: passage(0, 80) + tail, 3: passage(100, 60) + " password = Zx81kQ77pLmN0x", 4: "too short",
             5: passage(200, 60), 6: passage(300, 70)}
    rows = [(k, t) for k, t in texts.items()] + [(6, texts[6])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("rule_ledger", "n_words", "secrets", "matches", "known_secrets", "_key", "n_chars"):
        docs = docs.withColumn(name, F.lit("kept") if name != "n_chars" else F.lit(0).cast("long"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b", passage(210, 20))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
    found = {r["doc_id"]: r.asDict() for r in docs.collect()}
    assert docs.count() == 3 and set(found) == {1, 3, 6}
    assert all({v for k, v in r.items() if k not in ("doc_id", "text", "n_chars")} == {"kept"} for r in found.values())
    assert found[3]["text"].endswith(" [secret]") and found[3]["n_chars"] == len(found[3]["text"])
    encoded = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in encoded.collect()) == [1, 3, 6]
