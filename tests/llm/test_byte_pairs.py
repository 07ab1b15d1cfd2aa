"""Byte-level BPE against the tiktoken library, and back to the bytes."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from huddle.llm import byte_pairs, queries

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_file("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])


def test_ids_match_tiktoken_and_decode(spark, data_dir, odd_rows, ranks):
    draw = random.Random(3)
    signs = ["'", "s", "t", "re", "ll", "ve", " ", "  ", "\n", "\t", "1", "½", "é", "漢", "🙂", "!", "　", "\x1c", "\x85", "\0", "́"]
    drawn = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(3000)]
    texts = [*drawn, "a" * 30_000, "!'" * 500, "<|endoftext|>", " " * 5000]
    made = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text") \
        .union(odd_rows.select("doc_id", "text")).union(made)
    coded = docs.withColumn("coded", byte_pairs.encode(F.col("text"), ranks))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    for r in coded.withColumn("back", byte_pairs.decode(F.col("coded"), ranks)).collect():
        text, coded_text = r["text"] or "", r["coded"]
        assert coded_text["ids"] == library.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()
        assert coded_text["ends"][-1:] == ([len(text.encode())] if text else [])


def test_every_document_has_its_digests(spark, data_dir):
    from hashlib import sha256

    folder = f"{data_dir}/sf0.001"
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=byte_pairs.parse_ranks(
        queries.tokenizer_file("byte_bpe_50k.tiktoken")))
    want = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode_ordinary(r["text"] or "")
        want.add((r["doc_id"], len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((r["text"] or "").encode()).hexdigest()))
    assert set(map(tuple, queries.byte_pair_ids(spark, folder).collect())) == want
