"""Start positions of a stream over a file log, frozen in the checkpoint folder.

A Kafka source takes start offsets as an option and then keeps its own position in
the checkpoint.  A file log has no offsets of its own, so the job saves the
per-partition start positions next to its checkpoint the first time it starts and
reuses them on every restart: the checkpoint decides what was read, the frozen
positions what is skipped, and a cursor that advanced meanwhile cannot hide records
of files that were not read yet.
"""

from pyspark.sql import DataFrame, SparkSession

from tickstream.session import complete_table


def frozen_positions(spark: SparkSession, folder: str, compute) -> DataFrame:
    """Positions (topic, partition, last_offset) saved under `folder`, computed once.

    `compute` is a zero-argument function returning the positions DataFrame, one row
    per topic partition.
    """
    path = f"{folder}/start_positions"
    if not complete_table(spark, path):
        compute().select("topic", "partition", "last_offset").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
