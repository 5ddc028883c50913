"""SimHash near-duplicates, connected components and repeated passages."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.texts import ODD, odd_docs, prose
from vesselrisk.llm import repeats, simhash
from vesselrisk.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, near):
    """Smallest member of each one's group, by following every near pair."""
    found = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(values[a], values[b]) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 400)
    texts = [base, base.upper(), base + " tail", prose(2, 400), "", None, "one two", "ONE two", *ODD[3:6], "A  b\vc", "a b c"]
    for k in range(12):  # near copies that differ in one more word each
        words = base.split()
        words[k] = "changed"
        texts.append(" ".join(words))
    texts = [t[1] if isinstance(t, tuple) else t for t in texts]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    docs = odd_docs(spark, rows)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, shingle=3, distance=2).collect()}
    prints = {k: brute_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r["fingerprint"] for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r["component_id"] for k, r in got.items()} == brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)


@pytest.mark.parametrize("rows", [ODD, []])
def test_near_duplicates_on_odd_rows(spark, rows):
    got = simhash.near_duplicates(odd_docs(spark, rows), shingle=3, distance=2).collect()
    assert len(got) == len(rows)
    assert all((r["component_id"] is None) == (r["doc_id"] is None) for r in got)


@pytest.mark.parametrize("subtree", [1 << 13, 8])
def test_trie_join_over_many_subtrees(spark, monkeypatch, subtree):
    monkeypatch.setattr(simhash, "SUBTREE", subtree)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 60, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 5), np.uint64)
    prints = sorted({int(p) for c, f in zip(centres, flips) for p in (c, c ^ f[0], c ^ f[0] ^ f[1], c ^ f[2] ^ f[3] ^ f[4])})
    values = dict(enumerate(prints))
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), k) for k, p in values.items()], "print long, node long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(df, 2)).collect()}
    want = brute_groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {k: found.get(k, k) for k in values} == want
    assert len(set(want.values())) < len(values)


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, 5), (5, 7), (9, 9)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), 5: 5, 7: 5}


def brute_removed(rows, window):
    words = {k: WORD.findall(t or "") for k, t in rows}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - window + 1):
            first.setdefault(tuple(words[k][i:i + window]), k)
    kept = {}
    for k, w in words.items():
        gone = {i + n for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < k for n in range(window)}
        kept[k] = [x for i, x in enumerate(w) if i not in gone]
    return kept


@pytest.mark.parametrize("block_bytes", [repeats.BLOCK_BYTES, 2000])
def test_repeats_equal_a_window_by_window_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 3 * block_bytes)
    shared = [prose(50 + k, n).split() for k, n in enumerate((12, 13, 14, 30, 80))]
    rng = random.Random(8)
    rows = []
    for k in range(40):
        words = prose(k, rng.randint(0, 120)).split()
        for passage in rng.sample(shared, 2):
            i = rng.randint(0, len(words))
            words[i:i] = passage
        rows.append((k, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(k, rows[3][1]) for k in (60, 61, 62)] + [(70, None), (71, ""), (72, prose(3, 5000)), (73, prose(3, 5000) + " end")]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(odd_docs(spark, rows), window=13).collect()}
    want = brute_removed(rows, 13)
    assert {k: WORD.findall(r["text"] or "") for k, r in got.items()} == want
    for k, text in rows:
        assert got[k]["n_words"] == len(WORD.findall(text or "")) and got[k]["n_removed"] == got[k]["n_words"] - len(want[k])
        if not got[k]["n_removed"]:
            assert got[k]["text"] == text  # line breaks stay


def test_windows_away_from_shared_anchors_are_left_alone():
    passage = prose(90, 20)
    texts = [f"{prose(91, 200)} {passage} {prose(92, 200)}", f"{prose(93, 303)} {passage}"]
    block = repeats._Block(pa.table({"id": [1, 2], "text": [t.encode() for t in texts]}), 13)
    found, counts = np.unique(block.anchors()[1], return_counts=True)
    places = block.windows(found[counts > 1])
    assert {200 + k for k in range(8)} <= set(places.tolist())
    assert len(places) < 60  # of more than 700
    gone = block.repeated(found[counts > 1], np.empty(0, np.uint64))
    assert np.flatnonzero(gone).tolist() == list(range(block.starts[1] + 303, block.starts[1] + 323))
    assert not block.repeated(np.empty(0, np.uint64), np.empty(0, np.uint64)).any()


@pytest.mark.parametrize("rows", [ODD, []])
def test_repeats_on_odd_rows(spark, rows):
    docs = odd_docs(spark, rows)
    got = repeats.remove_repeats(docs)
    assert got.columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "n_removed"]
    assert got.count() == len(rows)
    assert got.agg({"n_removed": "sum"}).first()[0] in (0, None)  # rows that share a key leave each other alone
