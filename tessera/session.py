"""Session helpers: building a local session for tests and finding the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small sides,
# skew-join splitting, partition coalescing) and a fixed session time zone so that
# timestamp_ntz arithmetic never depends on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "tessera", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the library's defaults (used by tests and the command line)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores, stream checkpoints and lineage cuts live below it, so that every executor
    and a restarted driver see the same files.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # One machine shares all of its folders with itself.
        value = spark.conf.get("spark.sql.warehouse.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the cluster")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        target = spark.conf.get("spark.checkpoint.dir", None) or fallback
        if target:
            sc.setCheckpointDir(target)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in order, in any file system that Spark reads."""
    path, files = _file_system(spark, pattern)
    return sorted(str(f.getPath()) for f in files.globStatus(path) or [])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all its files. Callers pass only folders they wrote themselves."""
    path, files = _file_system(spark, path)
    files.delete(path, True)
