"""The prefix trie of conversations against one built turn by turn, and digests of long lists."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vesselrisk.llm import digests, jobs, prefixes

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(conversations):
    """Rows of jobs.shared_prefixes for {conv_id: [(role, text), ...]}."""
    members, total = defaultdict(list), defaultdict(lambda: [0, 0])
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for d in range(len(node) + 1):
            total[node[:d]][0] += node not in children
            total[node[:d]][1] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, inside in members.items():
        ended = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        rows.append((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), children.get(node, 0), *total[node],
                     hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("height", [32, 2])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, height):
    monkeypatch.setattr(prefixes, "BAND", height)
    rng = random.Random(5)  # made-up chat turns with few distinct texts, so that prefixes are shared
    conversations = {k: [(rng.choice(["user", ""]), rng.choice(["a", "é"])) for _ in range(rng.randint(0, 6))] for k in range(120)}
    conversations |= {k: [("user", "a")] * 9 for k in range(200, 260)}
    conversations[500] = [("user", str(k)) for k in range(70)]
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).replace("", None).withColumn("node", F.lit("?"))
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(tuple(r) for r in jobs.shared_prefixes(turns, members).collect()) == brute_trie(conversations)


def test_trie_of_odd_rows(spark):
    # Made-up turns: a null number comes first, rows without a conversation don't count, repeated rows do.
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, None, None), (2, 1, None, None),
            (None, 0, "user", "a"), (-3, 0, "user", "x" * 100_000)]
    want = brute_trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("", ""), ("", "")], -3: [("user", "x" * 100_000)]})
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(tuple(r) for r in jobs.shared_prefixes(turns, turns.select("conv_id")).collect()) == want
    assert jobs.shared_prefixes(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0


def test_places_in_a_large_group(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, id, 1) as g", "hash(id) as v")
    got = defaultdict(list)
    for r in prefixes.with_places(rows, "g", ["v"]).orderBy("g", "place").collect():
        got[r["g"]].append((r["place"], r["v"]))
    assert all([p for p, _ in found] == list(range(1, len(found) + 1)) and found == sorted(found, key=lambda f: f[1]) for found in got.values())
    assert len(got[1]) == 3333


def test_digest_of_long_lists(spark):
    numbers = {"a": range(-5000, 20_000, 7), "b": [3], "c": [10**15, 2, 2]}
    rows = [(g, n) for g, found in numbers.items() for n in found] + [("d", None), (None, 1)]
    got = dict(map(tuple, digests.list_digests(spark.createDataFrame(rows, "g string, n long"), "g", "n").collect()))
    assert got == {g: hashlib.sha256(",".join(map(str, sorted(set(n)))).encode()).hexdigest() for g, n in numbers.items()}
