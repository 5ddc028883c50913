"""Token-id files: the ids of all documents in key order, in as few bits as the vocabulary needs.

Every id takes the same number of bits, so id k of a block starts at bit k times that width, and any
range of ids is unpacked at once without reading what lies before it. A block holds whole documents and
knows where it starts in its file; a second, small table says where each file starts in the whole.
Spark's Parquet writer stores the blocks, so the files can lie in any shared store, and a task that
is lost and run again leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesselrisk.llm.bytepairs import byte_bpe

#: A block closes after the document that brings it to this many ids.
BLOCK_IDS = 1 << 16
#: UTF-8 bytes of text whose ids share a file.
FILE_BYTES = 64 << 20
END_OF_DOCUMENT = 0


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each id, one id after the other, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """The ids from number `first` up to but without `last`."""
    at = np.arange(first, last, dtype=np.int64) * width
    begin = first * width >> 3
    held = packed[begin:(last * width + 7) >> 3] + bytes(8)
    # Eight bytes from the one in which an id starts hold the whole id.
    words = np.ndarray(len(held) - 7, "<u8", held, strides=(1,))
    return (words[(at >> 3) - begin] >> (at & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, *, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents to the new folder `path`, in ascending order of `key`.

    A document is its text's ids under the byte-level BPE file `tokenizer` and a closing 0; null counts
    as empty. Documents without a key come first; those that share a key follow each other, all kept.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe(tokenizer), END_OF_DOCUMENT.to_bytes(4, "little")
        width = max(1, (encoder.library.get_vocab_size() - 1).bit_length())
        file, start = TaskContext.get().partitionId(), 0
        keys: list = []
        texts: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int32()), pa.array([start], pa.int64()), pa.array([start + held], pa.int64()), pa.array([width], pa.int32()),
                 pa.array([keys], pa.list_(key_type)), pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                 pa.array([pack_ids(np.frombuffer(b"".join(texts), "<u4"), width)], pa.binary())],
                ["file", "start", "end", "width", "keys", "lengths", "ids"])

        for batch in batches:
            key_type = batch.schema.field("key").type
            for k, t in zip(batch["key"].to_pylist(), batch["text"]):
                keys.append(k)
                texts.append(encoder.ids(t.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    start, held, keys, texts = start + held, 0, [], []
        if keys:
            yield block()

    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Rows that share a key are told apart by their text, so that many of them don't fill one file.
    order = ["key", F.octet_length("text"), F.xxhash64("text")]
    ordered = chosen.repartitionByRange(size // FILE_BYTES + 1, *order).sortWithinPartitions(*order)
    (ordered.mapInArrow(blocks, f"file int, start long, end long, width int, keys array<{kind}>, lengths array<long>, ids binary")
     .write.parquet(f"{path}/blocks"))
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("file").agg(F.max("end").alias("n_ids"))
    so_far = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0))  # a row per file
    sizes.select("file", (so_far - F.col("n_ids")).alias("file_start"), so_far.alias("file_end")).write.parquet(f"{path}/files")


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of `write_token_ids`: its key, start, n_tokens and tokens.

    `start` counts the ids of all documents before it; `tokens` are little-endian unsigned 32-bit ids.
    """
    blocks = (spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/files"), "file")
              .select((F.col("file_start") + F.col("start")).alias("start"), "width", "keys", "lengths", "ids"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lengths = batch["lengths"][k].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack_ids(batch["ids"][k].as_py(), batch["width"][k].as_py(), 0, int(ends[-1])).tobytes()
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][k].values, pa.array(starts + batch["start"][k].as_py()), pa.array(lengths),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["key", "start", "n_tokens", "tokens"])

    return blocks.mapInArrow(documents, f"key {kind}, start long, n_tokens long, tokens binary").withColumnRenamed("key", key)


def read_id_range(spark: SparkSession, path: str, first: int, last: int) -> np.ndarray:
    """Ids number `first` up to but without `last` of all documents in a row, such as one training sequence.

    Only the blocks that hold them are read, and only these ids are unpacked.
    """
    found = [np.empty(0, "<u4")]
    files = spark.read.parquet(f"{path}/files").where((F.col("file_start") < last) & (F.col("file_end") > first))
    for file, start, _ in files.select("file", "file_start", "file_end").orderBy("file").collect():
        blocks = spark.read.parquet(f"{path}/blocks").where(
            (F.col("file") == file) & (F.col("start") < last - start) & (F.col("end") > first - start))
        for r in blocks.select("start", "end", "width", "ids").orderBy("start").toLocalIterator():
            at = start + r["start"]
            found.append(unpack_ids(bytes(r["ids"]), r["width"], max(0, first - at), min(r["end"] - r["start"], last - at)))
    return np.concatenate(found)
