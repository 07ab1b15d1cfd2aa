"""Near-duplicate documents and paragraphs against brute force."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from huddle.llm.components import components
from huddle.llm.minhash import _shingle_set, bands_for
from huddle.llm.near_documents import near_duplicates
from huddle.llm.paragraphs import repeated_paragraphs
from tests.llm.conftest import passage


def _lowest(vertices, links):
    lowest = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def _similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == _lowest({x for pair in links for x in pair}, links)


def test_documents_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    sets = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = _shingle_set(words) if words else frozenset()
    # Texts without a common shingle can't be similar.
    holders = {}
    for i, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)}
    wanted = _lowest(sets, [(a, b) for a, b in pairs if _similar(sets[a], sets[b])])
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == wanted
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (wanted[r["doc_id"]] == r["doc_id"]) for r in found)


def test_odd_documents(odd_rows):
    found = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(odd_rows).collect()]
    assert len(found) == odd_rows.count()
    groups = {i: c for i, c, _ in found}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, None: None, 11: 11}
    assert {i for i, _, kept in found if kept} == {1, 4, 5, 6, 8, 9, 10, None, 11}


def test_repeated_paragraphs(odd_rows):
    found = {(r["doc_id"], r["line"]): (r["first_doc_id"], r["first_line"], r["removed"]) for r in repeated_paragraphs(odd_rows).collect()}
    assert found[(9, 1)] == (9, 1, False) and found[(10, 1)] == (9, 1, True)
    assert found[(1, 0)] == (1, 0, False) and found[(3, 0)] == (1, 0, True)
    # Document 11 repeats one passage within its only line.
    assert {i for i, _ in found} == {1, 2, 3, 9, 10, 11}
    assert found[(11, 0)][:2] == (11, 0)


def _removed_words(rows, doc_id):
    return {w for r in rows if r["doc_id"] == doc_id and r["removed"] for w in range(r["start"], r["start"] + r["n_words"])}


def test_a_passage_inside_longer_lines_is_found(spark):
    shared = passage(0, 100)
    rows = [(1, f"{passage(100, 90)} {shared} {passage(190, 60)}"), (2, f"{passage(250, 70)} {shared} {passage(320, 75)}")]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = _removed_words(found, 2)
    assert not _removed_words(found, 1) and len(removed & set(range(70, 170))) >= 40
    assert len(removed - set(range(70, 170))) <= 10


def test_a_passage_wrapped_into_short_lines_is_found(spark):
    def wrapped(text, n):
        words = text.split()
        return "\n".join(" ".join(words[k:k + n]) for k in range(0, len(words), n))

    shared = passage(0, 120)
    rows = [(1, f"{passage(200, 7)}\n{wrapped(shared, 12)}"), (2, f"{wrapped(passage(220, 36), 12)}\n{wrapped(shared, 12)}"),
            (3, f"{passage(300, 30)}\n{wrapped(shared, 9)}")]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not _removed_words(found, 1)
    assert all(len(_removed_words(found, i) & set(range(start, start + 120))) >= 60 for i, start in ((2, 36), (3, 30)))


def test_the_pipeline_keeps_one_row_of_a_repeated_document(spark):
    rows = [(1, passage(0, 60))] * 3 + [(2, passage(0, 60)), (3, passage(100, 60)), (3, passage(200, 60))] \
        + [(None, passage(300, 60))] * 2 + [(4, None)] * 2 + [(5, "")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()))
    assert found == Counter({**dict.fromkeys([rows[0], rows[4], rows[5], rows[6]], 1), (4, None): 2, (5, ""): 2})


@pytest.mark.parametrize("rows", [2, 3, 4])
def test_bands_reach_the_recall(rows):
    assert 1 - (1 - 0.75 ** rows) ** bands_for(rows, 0.999) >= 0.999


def test_empty_table(odd_rows):
    none = odd_rows.where(F.lit(False))
    assert near_duplicates(none).count() == repeated_paragraphs(none).count() == 0
