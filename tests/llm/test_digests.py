"""Digest columns of the corpus jobs, worked out again from the texts of the given documents."""

import hashlib
import zlib

from tests.conftest import data_dir
from tests.llm.test_duplicates import WORD, brute_removed
from vesselrisk.llm import jobs
from vesselrisk.llm.storage import corpus_table


def texts(spark):
    return {r["doc_id"]: r["text"] for r in corpus_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()}


def test_repeated_passages_digest_the_kept_words(spark):
    docs = texts(spark)
    kept = brute_removed(list(docs.items()), 13)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in jobs.repeated_passages(spark, data_dir("sf0.001")).collect()}
    sizes = {k: len(WORD.findall(t or "")) for k, t in docs.items()}
    assert got == {k: (sizes[k], sizes[k] - len(w), hashlib.sha256(" ".join(w).encode()).hexdigest()) for k, w in kept.items()}
    assert any(n for _, n, _ in got.values())


def test_shards_digest_the_texts_and_have_no_holes(spark):
    docs, slots = texts(spark), {}
    rows = jobs.sharded_documents(spark, data_dir("sf0.001")).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in docs.items()}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)  # one more shard only takes rows into itself
    assert len(rows) == len(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())
