"""Spark session settings and shared folders for jobs that keep state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution (coalesces small
# shuffles, splits skewed partitions), UTC timestamps, Arrow for the few
# pandas UDFs, and RocksDB for streaming state that grows with the data.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shapemeter", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder for their state")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/shapemeter/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shapemeter/{job}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``write_table`` puts into fresh folders in this block when it ends.

    Results that are still to be computed must not depend on them by then.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            remove_folder(spark, path)


def write_table(df: DataFrame, job: str, output: str | None = None) -> DataFrame:
    """Write a job's result as Parquet and return the written table.

    ``output`` defaults to a fresh folder under the shared checkpoint folder;
    an existing ``output`` is never replaced (the write fails instead). The
    write commits only when the whole job succeeds, so a job that fails
    leaves no rows behind.
    """
    spark = df.sparkSession
    path = output
    if not path:
        run = new_run_dir(spark, job)
        path = f"{run}/{job}"
        if _temporary:
            _temporary[-1].append(run)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_buckets(df: DataFrame, job: str, column: str) -> DataFrame:
    """Write a table dealt by ``column`` into a fresh folder; joins on it don't shuffle it again."""
    spark = df.sparkSession
    run = new_run_dir(spark, job)
    if _temporary:
        _temporary[-1].append(run)
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    name = f"buckets_{uuid.uuid4().hex}"
    (df.repartition(buckets, column).write.bucketBy(buckets, column)
     .saveAsTable(name, format="parquet", path=f"{run}/{job}"))
    table = spark.table(name)
    # Only the catalog knows of buckets. The name can go once they are read from it; the files stay.
    spark.sql(f"drop table {name}")
    return table
