"""Sharding, nearest neighbours and the whole pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.texts import ODD, odd_docs, prose
from vesselrisk.llm import neighbours, sharding
from vesselrisk.llm.storage import written


@pytest.mark.parametrize("bucket", [sharding.BUCKET_BYTES, 5000])
def test_shards_hold_every_record_once(spark, monkeypatch, bucket):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", bucket)
    rows = [(k, prose(k, k % 90)) for k in range(400)] + ODD[:3]
    docs = odd_docs(spark, rows)
    found = sharding.shard(docs, shards=5)
    got = found.collect()
    assert sorted(map(str, (r["record"] for r in got))) == sorted(map(str, docs.collect()))
    for s in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots))) and len(slots) > 40
    order = [r["record"]["doc_id"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    again = [r["record"]["doc_id"] for r in sorted(sharding.shard(docs.repartition(3), shards=5).collect(), key=lambda r: (r["shard"], r["slot"]))]
    assert order == again != sorted(order)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).select(sharding.shard_of("id", 8).alias("old"), sharding.shard_of("id", 9).alias("new"))
    assert keys.where("new != old and new != 8").count() == 0
    assert 250 < keys.where("new = 8").count() < 420


def test_shards_on_odd_rows(spark):
    assert sharding.shard(odd_docs(spark), shards=3).count() == len(ODD)
    assert sharding.shard(odd_docs(spark, []), shards=3).count() == 0


def brute_nearest(vectors, query, k):
    away = [(float(np.sqrt(((np.array(v) - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(away)[:k]


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    vectors = {k: (centres[k % 20] + 0.7 * rng.normal(size=32)).tolist() for k in range(3000)}
    vectors |= {3000 + k: vectors[100] for k in range(500)}  # a large group of equal vectors
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [None] + [1.0] * 31), (9004, [float("nan")] * 32), (9005, [1.0]), (None, [1.0] * 32)]
    df = spark.createDataFrame(list(vectors.items()) + odd, "vec_id long, embedding array<double>").withColumn("id", F.lit("?"))
    asked = df.where("vec_id % 100 = 0 or vec_id > 9000")
    got = {}
    for r in neighbours.nearest(df, asked, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == {k for k in vectors if k % 100 == 0}
    want = {q: brute_nearest(vectors, q, 10) for q in got}
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in got)
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, i in got[100]] == list(range(3000, 3010)) == [i for _, i in want[100]]
    for q, found in got.items():
        assert found == sorted(found)
        assert all(abs(s - np.linalg.norm(np.array(vectors[q]) - vectors[i])) < 1e-12 for s, i in found)


def test_neighbours_of_few_and_none(spark):
    df = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(4)], "vec_id int, embedding array<float>")
    got = [tuple(r) for r in neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0)]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_pipeline_stages_on_the_corpus(spark):
    d = data_dir("odd")
    docs = spark.read.parquet(d + "/documents.parquet")
    labels = spark.read.parquet(d + "/labels.parquet").where("quality = 1")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        clean = docs.join(labels, "doc_id", "left_semi").where("size(split(text, ' ')) >= 80").count()
        docs = written(stage(spark, docs, d))
        assert docs.columns == columns and docs.count() <= before
        if name.startswith("quality"):
            assert docs.join(labels, "doc_id", "left_semi").where("size(split(text, ' ')) >= 80").count() > 0.97 * clean
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, d)
    assert packed.select("doc_id").distinct().count() == before
    full = packed.agg(F.sum("length") / F.countDistinct("sequence_id")).first()[0]
    assert full > 0.95 * 2048


@pytest.mark.parametrize("rows", [ODD, []])
def test_pipeline_stages_on_odd_rows(spark, rows):
    docs = odd_docs(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert written(stage(spark, docs, data_dir("sf0.001"))).columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(rows)
