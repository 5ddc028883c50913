"""SHA-256 digests over long ordered lists, with no list held whole in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that share all but this many lowest bits are joined to one text first.
RUN_BITS = 12


def list_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """Per `group`, the lowercase hex `sha256` of its distinct whole numbers, ascending, in decimal, comma-joined.

    Numbers meet in short runs, wherever their group's rows are; only the runs' texts then pass through
    the task that hashes the group, one after the other. Rows without a group or number are left out.
    """
    wanted = rows.select(F.col(group).alias("group"), F.col(number).cast("long").alias("number")).dropna()
    runs = (wanted.groupBy("group", F.shiftright("number", RUN_BITS).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_set("number")).cast("array<string>"), ",").alias("text")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            found = []
            for group_now, text in zip(batch["group"].to_pylist(), batch["text"].to_pylist()):
                if group_now == now:
                    digest.update(b",")
                else:
                    found.append((now, digest.hexdigest()))
                    now, digest = group_now, hashlib.sha256()
                digest.update(text.encode())
            kind = batch.schema.field("group").type
            yield _table(found, kind)
        if now is not None:
            yield _table([(now, digest.hexdigest())], kind)

    def _table(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        found = [f for f in found if f[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in found], kind), pa.array([d for _, d in found], pa.string())], ["group", "sha256"])

    kind = wanted.schema["group"].dataType.simpleString()
    ordered = runs.repartition("group").sortWithinPartitions("group", "run").select("group", "text")
    return ordered.mapInArrow(hashed, f"group {kind}, sha256 string").withColumnRenamed("group", group)
