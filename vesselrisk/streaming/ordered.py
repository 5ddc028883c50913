"""A live feed in one ascending order over all batches, even when files arrive out of order.

Rows carry consecutive numbers. A row is held back until all lower numbers are delivered; rows held back lie
in a table per batch, which the next batch reads. A batch that runs again after a failure starts from the
same table and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselrisk.sinks.tables import path_exists
from vesselrisk.streaming.feed import read_batches, table_stream


def first_missing(numbers: DataFrame, start: int) -> int:
    """The lowest number from `start` on that the column `id` lacks."""
    seen = numbers.select("id").distinct()
    ends = seen.select((F.col("id") + 1).alias("id")).join(seen, "id", "left_anti").where(F.col("id") > start)
    return (ends.agg(F.min("id")).first()[0] or start) if seen.where(F.col("id") == start).count() else start


def run_ordered_feed(spark: SparkSession, source_dir: str, name: str, schema: str, run_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliver the rows of table `name`, numbered by `id` from 1, as far as they have arrived without gaps.

    Returns all rows delivered so far, with `feed_no` in place of `id`. Calling it again with the same
    `run_dir` goes on where the last call, finished or not, stopped.
    """
    delivered = ", ".join(f"{'feed_no' if f.name == 'id' else f.name} {f.dataType.simpleString()}" for f in StructType.fromDDL(schema))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        held, reached = f"{run_dir}/held", f"{run_dir}/reached"
        rows, start = batch, 1
        if batch_id and path_exists(spark, f"{reached}/batch={batch_id - 1}"):
            start = spark.read.schema("id long").parquet(f"{reached}/batch={batch_id - 1}").first()["id"]
            rows = rows.union(spark.read.schema(schema).parquet(f"{held}/batch={batch_id - 1}"))
        rows = rows.persist()
        end = first_missing(rows, start)
        rows.where(F.col("id") >= end).write.mode("overwrite").parquet(f"{held}/batch={batch_id}")
        (rows.where(F.col("id") < end).withColumnRenamed("id", "feed_no").orderBy("feed_no")
         .write.mode("overwrite").parquet(f"{run_dir}/feed/batch={batch_id}"))
        # Written last: a batch counts as done only when the next one can start from it.
        spark.range(end, end + 1).write.mode("overwrite").parquet(f"{reached}/batch={batch_id}")
        rows.unpersist()

    (table_stream(spark, source_dir, name, schema, files_per_batch).writeStream.foreachBatch(deliver)
     .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return read_batches(spark, f"{run_dir}/feed", delivered)
