"""Keyed tables on Parquet.

A keyed table is partitioned by a column derived from its key (a UTC date).  An
upsert reads only the partitions the update touches, merges them with the update by
key (the greatest order wins), and replaces exactly those partitions with dynamic
partition overwrite.  Applying the same update twice leaves the same table, so a
micro-batch that is replayed after a failure is harmless.
"""

from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.latest import latest_by
from tickstream.session import path_exists


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence,
    partition_col: str,
    keep_when_equal: Sequence[str] = None,
    persist: bool = True,
    incoming_wins: bool = False,
) -> int:
    """Merge `updates` into the table at `path`; returns the number of partitions touched.

    `updates` carries every table column, `partition_col` included.  Rows of one key
    compete by `order` (a list of columns compared as a struct, NULL lowest).  With
    `keep_when_equal`, a winner whose columns of that list equal (NULL-safe) those of
    the key's lowest row keeps that row instead, so re-applying an unchanged value
    leaves the stored row, bookkeeping columns included, as it was.  With `incoming_wins`
    a row of the update beats the stored one whatever their order.  The distinct
    partition values of one update are few (the days a batch covers), so they are
    collected to build a literal partition filter that prunes the read.

    The update is read twice (its partition values, then the merge).  `persist` keeps
    it between the two, which suits small or expensive updates (a micro-batch, an
    aggregate); for a large raw reload pass `persist=False`: the partition values then
    come from a scan pruned to the columns they derive from.
    """
    columns = updates.columns
    if persist:
        updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return 0
        incoming = lambda df, value: df.withColumn("_incoming", F.lit(value)) if incoming_wins else df
        merged = incoming(updates, True)
        if path_exists(spark, path):
            stored = (
                spark.read.option("basePath", path)
                .parquet(path)
                .where(F.col(partition_col).isin(touched))
                .select(*columns)
            )
            merged = incoming(stored, False).unionByName(merged)
        values = [c for c in columns if c not in keys and c != partition_col]
        order = ["_incoming", *order] if incoming_wins else order
        if keep_when_equal:
            merged = _stable_latest(merged, [*keys, partition_col], order, values, keep_when_equal).select(*columns)
        else:
            merged = latest_by(merged, [*keys, partition_col], order, values).select(*columns)
        (
            rebalanced(merged, partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
        return len(touched)
    finally:
        if persist:
            updates.unpersist()


def _stable_latest(df: DataFrame, keys, order, values, compare) -> DataFrame:
    order_struct = F.struct(*[F.col(o) for o in order])
    row = F.struct(*[F.col(v) for v in values])
    grouped = df.groupBy(*keys).agg(
        F.max_by(row, order_struct).alias("_new"), F.min_by(row, order_struct).alias("_old")
    )
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}"))
    pick = F.when(same, F.col("_old")).otherwise(F.col("_new")).alias("_w")
    return grouped.select(*keys, pick).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by the table partition before writing, with adaptive execution
    splitting large partitions and merging small ones to its advisory size, so each
    table partition is written as a few right-sized files instead of one small file
    per shuffle task."""
    return df.hint("rebalance", partition_col)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace a small table with `df`, which may be computed from that same table.

    The new content is checkpointed (to the session's reliable checkpoint folder)
    before the old files are removed, so the write never reads what it deletes.
    """
    df.checkpoint(eager=True).write.mode("overwrite").parquet(path)
