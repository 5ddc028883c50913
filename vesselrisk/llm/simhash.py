"""SimHash near-duplicates: fingerprints, and the links between all that differ in few bits.

Links come from a self-join of the binary trie of fingerprints. Pairs of nodes are followed down
together; a pair collects one error per level at which its sides part, and is dropped as soon
as the errors exceed the bit distance. Spark deals out the pairs of subtrees below a common depth
that are still within the distance; tasks walk each pair to its end. A group of equal texts is one
fingerprint in all of this, and a task returns no more links than it takes to hold its groups
together, so neither copies nor near copies multiply.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vesselrisk.llm.storage import checkpointed
from vesselrisk.operators.components import connected_components

HASH_SEED = 42
#: Fingerprints in a subtree at which the trie isn't dealt out further, and the greatest dealing depth.
SUBTREE, MAX_DEPTH = 1 << 13, 24
#: Pairs of fingerprints at which a pair of nodes is compared directly, and pairs held at a time.
LEAF_PAIRS, AT_ONCE = 256, 1 << 20


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    hashed = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED),
                 map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    n = len(words) - shingle + 1
    hashes = np.fromiter(hashed, np.dtype(">u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle: int) -> Column:
    """64-bit SimHash of a whole text over the XXH64 of its `shingle`-word sequences, A-Z lower-cased.

    A shorter text counts as one sequence. Null and wordless texts get zero.
    """
    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        found = (_fingerprint(t or b"", shingle) for t in texts.to_pylist())
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of i and j, pairwise; `parent` then names the first member of each group."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def trie_links(prints: np.ndarray, split: int, depth: int, errors: int, distance: int) -> np.ndarray:
    """For each of the sorted `prints`, the first member of its group of near prints.

    The trie's two nodes to start from hold the prints before and from `split`; both are at `depth`
    and already differ in `errors` bits. With `split` 0 a node is joined with itself.
    """
    parent = np.arange(len(prints))
    n = len(prints)
    first = np.array([[0, split or n, split, n, errors]], np.int64)  # a from, a to, b from, b to, errors
    todo = [(depth, first)]
    while todo:
        depth, nodes = todo.pop()
        sizes = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        small = (sizes <= LEAF_PAIRS) | (depth == 64)
        _compare(prints, nodes[small], sizes[small], distance, parent)
        nodes = nodes[~small]
        if not len(nodes):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        # Where the bit turns to one inside each node: prints are sorted, and a node's share a prefix.
        cut = [np.searchsorted(prints, prints[nodes[:, k]] & ~(bit - np.uint64(1)) | bit) for k in (0, 2)]
        a = [(nodes[:, 0], np.clip(cut[0], nodes[:, 0], nodes[:, 1])), (np.clip(cut[0], nodes[:, 0], nodes[:, 1]), nodes[:, 1])]
        b = [(nodes[:, 2], np.clip(cut[1], nodes[:, 2], nodes[:, 3])), (np.clip(cut[1], nodes[:, 2], nodes[:, 3]), nodes[:, 3])]
        below = np.concatenate([np.column_stack([*a[x], *b[y], nodes[:, 4] + (x != y)]) for x in (0, 1) for y in (0, 1)
                                ])
        itself = np.tile(nodes[:, 0] == nodes[:, 2], 4)
        mirrored = itself & (below[:, 0] > below[:, 2])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance) & ~mirrored]
        todo += [(depth + 1, below[k:k + AT_ONCE]) for k in range(0, len(below), AT_ONCE)]
    return parent


def _compare(prints: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, distance: int, parent: np.ndarray) -> None:
    """Link the near prints among all pairs of each pair of small nodes."""
    blocks = np.searchsorted(np.cumsum(sizes), np.arange(AT_ONCE, sizes.sum() + AT_ONCE, AT_ONCE), "left") + 1
    start = 0
    for end in blocks:
        part, size = nodes[start:end], sizes[start:end]
        start = end
        if not len(part):
            continue
        node = np.repeat(np.arange(len(part)), size)
        k = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
        width = (part[:, 3] - part[:, 2])[node]
        i, j = part[node, 0] + k // width, part[node, 2] + k % width
        near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= distance)
        _merge(parent, i[near], j[near])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that hold together all groups of `prints` (print, node) within `distance` bits.

    `print` is distinct. The dealing depth follows the largest subtree, so that near copies that
    crowd one corner of the trie are dealt out as well.
    """
    def prefix(depth):
        return F.shiftrightunsigned("print", 64 - depth) if depth else F.lit(0).cast("long")

    depth = max(0, (prints.count() // SUBTREE).bit_length())
    while depth < MAX_DEPTH:
        most = prints.groupBy(prefix(depth).alias("p")).count().agg(F.max("count")).first()[0] or 0
        if most <= 2 * SUBTREE:
            break
        depth += 2
    flips = [sum(1 << b for b in bits) for k in range(min(distance, depth) + 1) for bits in combinations(range(depth), k)]

    def links(key: tuple, table: pa.Table) -> pa.Table:
        own, other = key[0].as_py(), key[1].as_py()
        values = table["print"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, nodes = values[order], table["node"].to_numpy()[order]
        split = int(np.searchsorted(values, np.uint64(other) << np.uint64(64 - depth))) if own != other else 0
        if own != other and split in (0, len(values)):
            parent = np.arange(len(values))
        else:
            parent = trie_links(values, split, depth, (own ^ other).bit_count(), distance)
        linked = parent != np.arange(len(parent))
        return pa.table({"a": nodes[linked], "b": nodes[parent[linked]]})

    dealt = (prints.withColumn("own", prefix(depth))
             .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
             .select("print", "node", F.least("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("p"),
                     F.greatest("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("q")))
    return dealt.groupBy("p", "q").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, fingerprint and component_id, the smallest key reachable over links.

    Fingerprints link at `distance` or fewer differing bits; those of wordless texts link like any
    other. `key` is a whole number; a document without one keeps a null component and links none.
    """
    prints = checkpointed(docs.select(F.col(key).cast("long").alias("id"), fingerprint(docs[text], shingle).alias("print")))
    groups = checkpointed(prints.groupBy("print").agg(F.min("id").alias("node")).where("node is not null"))
    found = connected_components(near_links(groups, distance))
    classes = (groups.join(found, "node", "left")
               .select("print", F.coalesce("component", "node").alias("component")))
    return (prints.join(classes, "print", "left")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id")))
