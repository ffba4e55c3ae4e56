import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staykit.llm import neighbours, simhash

DOCS = "doc_id long, text string, fingerprint string, node string"


def words(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(400)) for _ in range(n))


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)  # so that buckets are cut into tiles
    rng = random.Random(2)
    texts = [None, "", " \n", "a b", "A  b"]
    for _ in range(12):
        base = words(rng, 200).split()
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], DOCS)
    prints = np.array([simhash.fingerprint(t) for t in texts])
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 2
    group = np.arange(len(texts))
    while True:
        smaller = np.array([group[row].min() for row in near])
        if (smaller == group).all():
            break
        group = smaller
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == list(enumerate(group.tolist()))
    assert len(set(group.tolist())) < len(texts)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_neighbours_find_most_of_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    got = neighbours.nearest_neighbours(spark.read.parquet(f"{sf001}/embeddings.parquet"), "vec_id % 20 = 0").collect()
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = neighbours.cosines(vectors, vectors[i])
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        found = {r["vec_id"]: r["score"] for r in got if r["query_id"] == ids[i]}
        assert len(found) == 5
        hits, total = hits + len(found.keys() & set(ids[best].tolist())), total + 5
    assert hits / total >= 0.9


def test_neighbours_leave_out_unusable_vectors_and_break_ties_by_id(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [4.0, 0.0]), (2, [4.0, 0.0]), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, None), (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (1, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, "vec_id = 0", k=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 0.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), "vec_id = 0").count() == 0


def test_one_row_of_each_group_stays(spark):
    text = words(random.Random(1), 60)
    rows = [(4, text), (4, text), (None, text), (9, text + " "), (None, "other " * 9), (None, "other " * 9), (5, "a"), (5, "b c d e f"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("x"), "nth_copies": F.lit(1)})
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert kept[0].asDict().keys() == set(docs.columns)
    assert sorted((r["text"] or "").strip()[:5] for r in kept) == sorted([text[:5], "other", "a", "b c d", ""][:5])


def test_pipeline_stages_with_nulls_repeats_and_no_rows(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    rows = [(1, f"So: {item}"), (1, "clean text"), (None, None), (2, ""), (2, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left) == [(0, ""), (1, "clean text"), (2, ""), (2, "")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
        out = stage(spark, docs, sf001)
        assert out.count() <= len(rows) and (name == "token_ids" or out.columns == docs.columns)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pipeline_keeps_clean_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = corpus_pipeline.run(spark, path)
    kept = {r["doc_id"] for r in out.select("doc_id").collect()}
    assert 0.6 * docs.count() < out.count() < docs.count()
    leaks = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, path).select("doc_id").collect()}
    assert kept <= leaks
