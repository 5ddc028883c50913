"""Region-partitioned snapshot tables and append-only logs on Parquet.

Snapshot tables are replaced by region with Spark's dynamic partition overwrite, so a
rerun of some regions leaves every other region untouched and is idempotent.  Logs are
appended by one writer at a time, guarded by an exclusive lock file.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import os
import socket

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselrisk.session import fresh_run_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists (local or any Hadoop file system)."""
    try:
        fs, jpath = _hadoop_fs(spark, path)
        return bool(fs.exists(jpath))
    except Exception:
        return os.path.exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when a table is a folder of part files rather than one file."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.isDirectory(jpath))


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder; 0 if there is none."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


@contextlib.contextmanager
def single_writer(spark: SparkSession, table_path: str):
    """Hold an exclusive lock file next to a table while appending to it.

    The lock is created atomically (create-if-absent) and names its holder. It is deleted on exit, also when
    the process ends early, and never by anyone else. A process that is killed leaves it behind;
    the next writer then fails with the holder's name, and an operator decides.
    """
    lock = table_path.rstrip("/") + ".writer.lock"
    fs, jpath = _hadoop_fs(spark, lock)
    try:
        out = fs.create(jpath, False)
    except Exception as exc:
        raise RuntimeError(f"another writer holds {lock}: {_first_line(fs, jpath)}") from exc
    fs.deleteOnExit(jpath)
    out.write(bytearray(f"{socket.gethostname()}, process {os.getpid()}, since {dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S} UTC".encode()))
    out.close()
    try:
        yield
    finally:
        fs.delete(jpath, False)
        fs.cancelDeleteOnExit(jpath)  # the next lock of this name is another writer's


def _first_line(fs, jpath) -> str:
    """Content of a lock, if it is still there."""
    try:
        source = fs.open(jpath)
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()
    except Exception:
        return "holder unknown"


def _region_folder(spark: SparkSession, path: str, region: str) -> str:
    """Partition folder of a region, its name escaped as Spark's writer does."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return f"{path.rstrip('/')}/region={escape(region)}"


def replace_regions(df: DataFrame, path: str, regions: list[str], kind: str = "parquet") -> None:
    """Replace the rows of `regions` in a region-partitioned table of files of one `kind`.

    Rows of other regions stay as they are; a requested region without new rows ends up
    empty; rerunning the same request gives the same table.  All new rows are written beside
    the table and take their place only when the write has succeeded, so `df` may read the
    table it replaces, and a failure leaves the old rows as they were.
    """
    spark = df.sparkSession
    requested = sorted(set(regions))
    new = df.where(F.col("region").isin(requested))
    written = Observation()
    counts = [F.count_if(F.col("region") == r).alias(f"n{k}") for k, r in enumerate(requested)]
    (new.observe(written, F.count("*").alias("n"), *counts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("region").format(kind).save(path))
    nothing = spark.createDataFrame([], StructType([f for f in new.schema if f.name != "region"]))
    for k, region in enumerate(requested):
        if not written.get[f"n{k}"]:
            nothing.write.mode("overwrite").format(kind).save(_region_folder(spark, path, region))


def read_regions(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a region-partitioned table written by `replace_regions`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df`, written once to a new folder among the results and read back."""
    path = fresh_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a log table under the single-writer lock; empty input only creates the table."""
    spark = df.sparkSession
    with single_writer(spark, path):
        df.write.mode("append").parquet(path)
