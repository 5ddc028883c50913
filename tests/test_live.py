"""Live alerts and the ordered feed: any arrival order, batch size and restart gives the same rows."""

import random

import pytest
from vesselrisk.operators.polygons import region_shapes
from vesselrisk.streaming.ordered import run_ordered_feed


def land(df, folder, name):
    """One more file of a landed table."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_feed_waits_for_lower_numbers(spark, tmp_path, files_per_batch):
    schema, run = "id bigint, vessel string", str(tmp_path / "run")
    files = [[7, 8], [2, 5], [3], [1, 4], [10], [6]]

    def feed(some):
        for ids in some:
            land(spark.createDataFrame([(k, f"v{k}") for k in ids], schema), tmp_path, "log")
        got = run_ordered_feed(spark, str(tmp_path), "log", schema, run, files_per_batch)
        assert got.columns == ["feed_no", "vessel"]
        return sorted(tuple(r) for r in got.collect())

    assert feed(files[:3]) == []
    assert feed(files[3:5]) == [(k, f"v{k}") for k in range(1, 6)]
    assert feed(files[5:]) == [(k, f"v{k}") for k in range(1, 9)]  # 9 is still missing
    reached = {}
    for r in spark.read.parquet(run + "/feed").collect():
        reached.setdefault(r["batch"], []).append(r["feed_no"])
    assert [k for batch in sorted(reached) for k in sorted(reached[batch])] == list(range(1, 9))
