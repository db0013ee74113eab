"""Session settings the jobs rely on, and the shared folder they keep state in."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Days, hours and text dates of the feed are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from `spark.checkpoint.dir`.  When it is unset, the session's warehouse folder
    (shared storage on a cluster) is used and registered as the checkpoint folder, so
    `DataFrame.checkpoint()` works too.  On a cluster that folder must not be a local path.
    """
    sc = spark.sparkContext
    base = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    )
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local_path = warehouse.startswith(("file:", "/"))
        if local_path and not sc.master.startswith("local"):
            raise ValueError(f"executors may not share {warehouse}; set {CHECKPOINT_DIR_CONF} to a shared folder")
        base = warehouse.rstrip("/") + "/_tickstream"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works on any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def complete_table(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write (Spark's _SUCCESS marker).

    An overwrite removes the old files before writing the new ones, so a failure in
    between leaves a folder without the marker; readers of such small state tables
    rebuild them from their source instead of trusting a partial copy.
    """
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Deals rows by columns to all of the session's shuffle partitions.

    With their number given, adaptive execution leaves the partitions apart.  It would merge them
    down to the number of cores, and a task's memory would then grow with the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def persisted(df: DataFrame) -> DataFrame:
    """Persists a table in as many partitions as its size asks for.

    By default a cached table keeps the full shuffle width, and every job over a small one then
    runs hundreds of empty tasks.
    """
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.persist()
    finally:
        conf.set(name, before)


def large_cluster_conf(shuffle_partitions: int = 4000) -> dict:
    """Settings the jobs are designed for on a large cluster.

    Adaptive execution re-plans joins and coalesces or splits shuffle partitions from
    runtime sizes; the RocksDB state store keeps streaming state off the JVM heap; the
    shuffle width of a stream is fixed by its first run, so it is set up front.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
