"""Batch runs: one region's rerun touches only that region and only the anomaly log grows."""

import datetime as dt
import glob

import pytest
from vesselrisk.sinks.tables import _hadoop_fs, single_writer


def test_a_finished_writer_leaves_the_next_lock_alone(spark, tmp_path):
    path = str(tmp_path / "log")
    with single_writer(spark, path):
        with pytest.raises(RuntimeError, match="process"), single_writer(spark, path):
            pass
    fs, lock = _hadoop_fs(spark, path + ".writer.lock")
    assert not fs.exists(lock)
    assert not fs.cancelDeleteOnExit(lock)  # nothing is left to delete when this process ends
