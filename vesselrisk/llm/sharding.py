"""Sharding by a two-pass external shuffle.

The first pass scatters the records uniformly, by seeded hashes, into buckets that fit into memory; Spark's
shuffle files are the external part. The second pass reads one bucket at a time, puts its
records into random order with a Fisher-Yates shuffle and writes them. The shard of a record depends only
on its key, the seed and the number of shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselrisk.session import checkpoint_dir

#: Text bytes in a bucket; each record counts this much on top.
BUCKET_BYTES, RECORD_BYTES = 24 << 20, 100


def shard_of(key: Column | str, shards: int, seed: int = 0) -> Column:
    """Shard from 0 by rendezvous hashing: the shard whose seeded hash with the key is highest.

    With one more shard a record either stays or moves to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, *, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0) -> None:
    """Write `docs` in random order to `path`, one folder per shard and one file per bucket.

    The files hold the record (all columns of `docs`), its bucket and its position there. Records
    without a key share a shard. The path must not exist.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES)).first()[0] or 0
    buckets = size // (shards * BUCKET_BYTES) + 1  # in each shard
    scattered = docs.select(
        F.struct(*docs.columns).alias("record"),
        (shard_of(key, shards, seed) * buckets
         + F.pmod(F.xxhash64(F.lit(seed + 1), key, text), F.lit(buckets))).cast("int").alias("bucket"))
    # Sorting by a seeded hash first makes the shuffle start from the same order in every run.
    turn = F.xxhash64(F.lit(seed + 2), f"record.{key}", f"record.{text}")
    (scattered.repartitionById(int(shards * buckets), F.col("bucket"))
     .groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct(turn.alias("turn"), "record"))).alias("records"))
     .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "drawn"))
     .select("bucket", "position", "drawn.record", F.floor(F.col("bucket") / buckets).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of `write_shards`, of this `schema`, with their shard and slot.

    A slot is a gapless number from 0 in the shard's order.
    """
    files = StructType().add("bucket", "integer").add("position", "integer").add("record", schema).add("shard", "integer")
    stored = spark.read.schema(files).parquet(path)
    sizes = stored.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (stored.join(starts, ["shard", "bucket"])
            .select("record", "shard", (F.col("start") + F.col("position")).alias("slot")))


def shard(docs: DataFrame, *, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """`docs`, sharded into a new folder beside the checkpoints: record, shard and slot."""
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/shards-{uuid.uuid4().hex}"
    write_shards(docs, path, shards=shards, key=key, text=text, seed=seed)
    return read_shards(docs.sparkSession, path, docs.schema)
