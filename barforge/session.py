"""Session helpers: a sensible local/cluster session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "barforge", driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the candle jobs.

    All candle times are UTC, so the session time zone is pinned.  Adaptive
    query execution is on so that joins against small derived tables (file
    verdicts, block carries, segment lengths) become broadcasts only when their
    measured size allows it, and skewed join partitions are split at run time.
    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver heap is also the executors' memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every table in this domain is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir``.  A local session without
    the setting (as in tests) gets a fresh local folder, registered with the
    context so that later calls find it; a cluster must name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="barforge-ckpt-"))
    return context.getCheckpointDir()


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "error") -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist, unless ``mode`` allows it) and return the written copy.

    It is read with the written schema, as an empty partitioned table holds no file to take one from.
    """
    writer = by_folder(df, partition_by).write.partitionBy(partition_by) if partition_by else df.write
    writer.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def by_folder(df: DataFrame, column: str) -> DataFrame:
    """Gather the rows of each value of ``column`` before they are written to a folder of their own.

    Otherwise every task writes a file into nearly every folder.  Adaptive execution still splits values with very
    many rows over several tasks.
    """
    return df.hint("rebalance", F.col(column))


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where a job writes its tables: ``output_dir``, or a new folder under the shared checkpoint folder."""
    return (output_dir or f"{checkpoint_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}").rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from the written copy.

    Long series pipelines join small derived tables (bucket offsets, block
    carries, segment lengths) back to the rows they came from; cutting the
    lineage at stage boundaries keeps plans flat, avoids recomputing the
    upstream for every branch, and survives lost executors, unlike a local
    checkpoint.  Writing a table computes the input once (an RDD checkpoint
    would compute it twice, once to count and once to save).
    """
    spark = df.sparkSession
    target = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(target)
    return spark.read.parquet(target)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the configured number of shuffle partitions, however small it looks.

    Adaptive execution joins partitions by their compressed size.  Rows that compress well, such as draws of one
    symbol, would then meet in few tasks and fill their memory when they are sorted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def expanding(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the configured number of shuffle partitions.

    Used before steps whose output is many times larger than their input
    (window arrays, window tables): adaptive execution would otherwise size
    partitions from the small input and put the large output in a few tasks.
    The size estimate of an exploded table is that of its small input, so the
    result also carries a sort-merge join hint: it must never be chosen as the
    broadcast side of a join.
    """
    return spread(df, keys).hint("merge")


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any store that Spark can read."""
    store, target = _file_system(spark, path)
    return store.exists(target)


def source_stamp(spark: SparkSession, paths: list[str]) -> tuple:
    """Identity of the files under input paths: path, size and modification time of each, at any depth."""
    stamp = []
    for path in paths:
        store, target = _file_system(spark, path)
        files = store.listFiles(target, True)
        while files.hasNext():
            f = files.next()
            stamp.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(stamp))
