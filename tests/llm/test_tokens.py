"""Token ids and counts, packing, sampled segmentation and decoding."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import ODD, odd_docs, prose
from vesselrisk.llm import packing, pieces, tokencounts
from vesselrisk.llm.bytepairs import byte_bpe
from vesselrisk.llm.jobs import tokenizer_file


def hard_texts():
    rng = random.Random(1)
    letters = " \n\t ab's1!éÉ\x1c　日İ́ΣIll<|"
    made = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(2000)]
    return made + ["a<|endoftext|>  b <|startoftext|> c", "I'LL  it's", prose(1, 500)] + [t or "" for _, t in ODD]


def test_ids_equal_the_library():
    encoder = byte_bpe(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for t in hard_texts():
        assert np.frombuffer(encoder.ids(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_counts_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(t,) for t in [*hard_texts(), None]], "text string")
    for r in docs.select("text", tokencounts.token_count(docs, path).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("rows", [[(k, prose(k, (k * 37) % 3000)) for k in range(60)], ODD, []])
def test_packed_sequences_hold_every_token_once(spark, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = packing.pack(odd_docs(spark, rows).coalesce(2), path, size=512).collect()
    want = Counter((k, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)) for k, t in rows)
    docs, filled = Counter(), {}
    by_doc = {}
    for r in got:
        ids = np.frombuffer(r["tokens"], "<u4")
        assert len(ids) == r["length"] <= 512
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append((r["start"], r["piece"], tuple(ids.tolist())))
    for k, parts in by_doc.items():
        if sum(d == k for d, _ in rows) == 1:
            docs[k, sum((ids for *_, ids in sorted(parts)), ())] += 1
            assert [p for _, p, _ in sorted(parts)] == list(range(len(parts)))
            assert all(len(ids) == 512 for start, _, ids in parts if start)
    assert all(want[d] for d in docs)
    assert sum(r["length"] for r in got) == sum(len(ids) * n for (_, ids), n in want.items())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512


def test_best_fit_and_its_bound():
    bins = packing.OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 5, 4, 5)] == [(0, 0), (1, 0), (0, 6), (1, 5)]  # each goes where it fits best
    bins = packing.OpenSequences(10, limit=2)
    for n in (9, 8, 7):
        bins.place(n)
    assert bins.open == 2 and bins.place(1) == (1, 8)  # the fullest has closed


def test_sampled_pieces_follow_the_exact_distribution():
    vocabulary = pieces.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    known = {vocabulary.reads[k].decode(): (k, w) for k, w in zip(vocabulary.ids.tolist(), vocabulary.weights)}

    def ways(text):
        if not text:
            yield (), 0.0
        for end in range(1, len(text) + 1):
            if found := known.get(text[:end]):
                for rest, weight in ways(text[end:]):
                    yield (found[0], *rest), found[1] + weight

    n = 20_000
    ids, sizes = pieces.segment(["there"] * n, np.arange(n), vocabulary)
    ends = np.cumsum(sizes)
    drawn = Counter(tuple(ids[e - s:e].tolist()) for e, s in zip(ends, sizes))
    exact = {way: math.exp(w) for way, w in ways(" there")}
    assert set(drawn) <= set(exact)
    assert all(abs(drawn[way] / n - w / sum(exact.values())) < 0.02 for way, w in exact.items())


def test_segmentation_is_lossless_and_reproducible(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = [(k, t) for k, t in enumerate(hard_texts())]
    docs = odd_docs(spark, rows + [(10**6, None)])
    cut = pieces.sampled_pieces(docs, model, seed=3)
    texts = dict(rows)
    first = {r["doc_id"]: r for r in cut.select("*", pieces.decoded("piece_ids", model).alias("back")).collect()}
    assert all(r["lossless"] and r["back"] == texts.get(k, "") for k, r in first.items()) and len(first) == len(rows) + 1
    again = pieces.sampled_pieces(docs.repartition(5, F.rand(1)), model, seed=3).collect()
    assert {r["doc_id"]: r["piece_ids"] for r in again} == {k: r["piece_ids"] for k, r in first.items()}
    library = SentencePieceProcessor(model_file=model)
    assert library.decode(first[2002]["piece_ids"]) == rows[2002][1]
    assert pieces.sampled_pieces(docs.limit(0), model).count() == 0
