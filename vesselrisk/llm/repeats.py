"""Substring de-duplication: words of passages that an earlier document holds too are removed.

Passages are found by difference-cover anchors. Shorter runs of words are hashed only where the
position modulo 7 is 0, 1 or 3. Any two positions share an offset under 7 that brings both to
such a place, so two equal windows always share an aligned anchor. Only windows around anchors
that occur twice are then hashed in full and compared, within a block of documents as between blocks.

Documents are dealt into blocks of bounded size. A block sends each distinct hash once, however many
of its documents hold it, so a passage that a third of all documents share weighs no more than
as many hashes as there are blocks. Hashes meet in ranges of bounded size; a block sends a row only
to ranges that it has hashes for, so its rows are never more than its hashes. Windows are compared by
64-bit hashes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselrisk.llm.words import HASHES

PERIOD, COVER = 7, (0, 1, 3)
#: UTF-8 bytes of text in a block, and those that a range of hashes comes from.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 16 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTORS = np.random.default_rng(13).integers(0, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


class _Block:
    """The documents of one block as one run of word hashes."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["id"].to_numpy()
        self.texts = table["text"].to_pylist()
        codes = [HASHES.codes((t or b"").split()) for t in self.texts]
        self.sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([*codes, np.empty(0, np.uint64)])
        self.doc = np.repeat(np.arange(len(codes)), self.sizes)
        self.at = np.arange(len(self.words)) - self.starts[self.doc]
        self.whole = self.at + window <= self.sizes[self.doc]
        self.window = window

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the `length` words from each of `positions`."""
        found = np.zeros(len(positions), np.uint64)
        for k in range(length):
            found += self.words[positions + k] * _FACTORS[k]
        return found ^ found >> np.uint64(32)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of all documents that hold a window."""
        length = self.window - PERIOD + 1
        fits = (self.at + length <= self.sizes[self.doc]) & (self.sizes[self.doc] >= self.window)
        places = np.flatnonzero(fits & np.isin(self.at % PERIOD, COVER))
        return places, self.hashes(places, length)

    def windows(self, shared: np.ndarray) -> np.ndarray:
        """Positions of the windows that hold an anchor of the sorted `shared`."""
        places, found = self.anchors()
        places = places[_among(found, shared)]
        near = np.zeros(len(self.words), bool)
        for k in range(PERIOD):
            near[places[self.at[places] >= k] - k] = True
        return np.flatnonzero(near & self.whole)

    def repeated(self, shared: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """True for words in windows around `shared` anchors that are among `earlier` or in an earlier document of the block.

        Both arrays are sorted.
        """
        places = self.windows(shared)
        found, ids = self.hashes(places, self.window), self.ids[self.doc[places]]
        hit = _among(found, earlier)
        order = np.argsort(found, kind="stable")
        same = np.cumsum(np.append(True, found[order][1:] != found[order][:-1])[:len(order)]) - 1
        first = np.full(same[-1] + 1 if len(same) else 0, np.iinfo(np.int64).max)
        np.minimum.at(first, same, ids[order])
        hit[order] |= ids[order] > first[same]
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, places[hit], 1)
        np.add.at(edges, places[hit] + self.window, -1)
        return np.cumsum(edges)[:-1] > 0


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _joined(column: pa.ChunkedArray, dtype=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """`text` without the words marked in `gone`; each kept word keeps the space before it."""
    ends = np.fromiter((m.end() for m in _WORD.finditer(text)), np.int64, len(gone))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))  # kept runs: from, to, from, to ...
    runs = [text[ends[a - 1] if a else 0:ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(runs).lstrip()


def remove_repeats(docs: DataFrame, *, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the words of any `window`-word passage that a document with a smaller key holds too.

    All windows are judged on the texts as given. Adds n_words, the words before, and n_removed;
    columns of these names are replaced. Untouched texts, null among them, stay as they are.
    Documents without a key count as the last ones; rows that share a key leave each other alone.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks, n_ranges = total // BLOCK_BYTES + 1, total // RANGE_BYTES + 1
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    blocks = docs.select(
        F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(n_blocks)).alias("block"),
        F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col(text).cast("binary").alias("text"), F.struct(*others).alias("rest"))

    def dealt(block: int, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
        """A row for each range of hashes that the sorted `hashes` fall into."""
        ranges = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        full, cuts = np.unique(ranges, return_index=True)
        cuts = [*cuts.tolist(), len(hashes)]
        parts = {c: pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                 for c, v in {"hashes": hashes, **more}.items()}
        return pa.table({"range": full.astype(np.int64), "block": np.full(len(full), block, np.int64), **parts})

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        found, counts = np.unique(_Block(table, window).anchors()[1], return_counts=True)
        return dealt(key[0].as_py(), found, twice=counts > 1)

    def shared(table: pa.Table) -> pa.Table:
        hashes, twice = _joined(table["hashes"]), _joined(table["twice"], bool)
        found, counts = np.unique(np.concatenate([hashes, hashes[twice]]), return_counts=True)
        return back(table, found[counts > 1])

    def back(table: pa.Table, wanted: np.ndarray) -> pa.Table:
        rows = (np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist())
        return pa.table({"block": table["block"], "hashes": pa.array([h[_among(h, wanted)].tobytes() for h in rows], pa.binary())})

    def windows(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(table, window)
        places = block.windows(np.sort(_joined(known["hashes"])))
        found, ids = block.hashes(places, window), block.ids[block.doc[places]]
        order = np.lexsort((ids, found))
        found, at = np.unique(found[order], return_index=True)
        return dealt(key[0].as_py(), found, ids=ids[order][at])

    def earlier(table: pa.Table) -> pa.Table:
        hashes, ids = _joined(table["hashes"]), _joined(table["ids"], np.int64)
        order = np.lexsort((ids, hashes))
        known, at = np.unique(hashes[order], return_index=True)
        first = ids[order][at]
        rows = []
        for h, i in zip(table["hashes"].to_pylist(), table["ids"].to_pylist()):
            h = np.frombuffer(h, np.uint64)
            rows.append(h[np.frombuffer(i, np.int64) > first[np.searchsorted(known, h)]].tobytes())
        return pa.table({"block": table["block"], "hashes": pa.array(rows, pa.binary())})

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(table, window)
        anchor = known["anchor"]
        gone = block.repeated(*(np.sort(_joined(known.filter(mask)["hashes"])) for mask in (anchor, pc.invert(anchor))))
        n_removed = np.bincount(block.doc[gone], minlength=len(block.texts))
        texts = [_cut(t, gone[a:a + size]) if k else t
                 for t, a, size, k in zip(block.texts, block.starts, block.sizes, n_removed)]
        return pa.table({"text": pa.array(texts, pa.binary()), "rest": table["rest"],
                         "n_words": block.sizes, "n_removed": n_removed.astype(np.int64)})

    of_docs = blocks.groupBy("block")
    hashes = "range long, block long, hashes binary"
    around = of_docs.applyInArrow(anchors, f"{hashes}, twice binary").groupBy("range").applyInArrow(shared, "block long, hashes binary")
    found = of_docs.cogroup(around.groupBy("block")).applyInArrow(windows, f"{hashes}, ids binary")
    held = found.groupBy("range").applyInArrow(earlier, "block long, hashes binary")
    known = around.withColumn("anchor", F.lit(True)).union(held.withColumn("anchor", F.lit(False)))
    schema = (StructType().add("text", "binary").add("rest", blocks.schema["rest"].dataType)
              .add("n_words", "long").add("n_removed", "long"))
    result = of_docs.cogroup(known.groupBy("block")).applyInArrow(cut, schema)
    return result.select(*[F.col("text").cast("string").alias(c) if c == text else F.col("rest")[c].alias(c)
                           for c in docs.columns if c == text or c in others], "n_words", "n_removed")
