"""Token-id files: bit packing, whole documents in key order, single ranges of ids."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD, odd_docs, prose
from vesselrisk.llm import jobs, tokenfiles
from vesselrisk.llm.storage import new_folder


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_any_range_unpacks(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, np.uint32)
    packed = tokenfiles.pack_ids(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    for first, last in ((0, 1001), (0, 0), (3, 4), (500, 777), (1000, 1001)):
        assert (tokenfiles.unpack_ids(packed, width, first, last) == ids[first:last]).all()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("block, file", [(tokenfiles.BLOCK_IDS, tokenfiles.FILE_BYTES), (50, 20_000)])
def test_files_hold_all_ids_in_key_order(spark, monkeypatch, library, block, file):
    monkeypatch.setattr(tokenfiles, "BLOCK_IDS", block)
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", file)
    rows = [(k, prose(k, k % 60)) for k in range(300, 0, -1)] + [(7000, prose(1, 20_000)), (7001, None), (7002, "")]
    path = new_folder(spark, "tokens")
    tokenfiles.write_token_ids(spark.createDataFrame(rows, "doc_id long, text string"), path, jobs.tokenizer_file("byte_bpe_50k.json"))
    want, stream = [], []
    for key, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((key, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    got = [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["tokens"])) for r in tokenfiles.read_token_ids(spark, path).orderBy("doc_id").collect()]
    assert got == want
    for first, last in ((0, 1), (777, 1801), (len(stream) - 5, len(stream) + 5)):
        assert tokenfiles.read_id_range(spark, path, first, last).tolist() == stream[first:last]


@pytest.mark.parametrize("rows", [ODD, []])
def test_token_files_of_odd_rows(spark, library, rows):
    path = new_folder(spark, "tokens")
    tokenfiles.write_token_ids(odd_docs(spark, rows), path, jobs.tokenizer_file("byte_bpe_50k.json"))
    got = tokenfiles.read_token_ids(spark, path).collect()
    count = {True: 0} | {text: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in rows}
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == sorted((str(k), count[t]) for k, t in rows)
    assert sorted(r["start"] for r in got) == np.cumsum([0] + [r["n_tokens"] for r in sorted(got, key=lambda r: r["start"])])[:-1].tolist()


def test_digests_of_stored_documents(spark, library, tmp_path):
    rows = [(3, "made of words"), (1, None), (2, "日本語 <|endoftext|>")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want, start = [], 0
    for key, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in jobs.stored_token_ids(spark, str(tmp_path)).orderBy("doc_id").collect()] == want
    assert os.listdir(tmp_path) == ["documents.parquet"]
