"""Session settings and the shared folder for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed for. Adaptive execution coalesces small shuffle
# partitions, splits skewed ones and turns joins into broadcasts from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "edupanel",
                  max_partition_bytes: str = "1m", driver_memory: str = "8g") -> SparkSession:
    """A local session for development and tests.

    Small test files are split into ``max_partition_bytes`` scan tasks so that every core
    works; on a cluster keep Spark's default (128 MB) or size it to executor memory.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a cluster this must be a shared file system. A local-mode session without the
    setting gets a folder under the system temp dir, since local mode is one machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        path = tempfile.mkdtemp(prefix="edupanel-checkpoints-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of ``purpose``."""
    root = checkpoint_root(spark)
    return f"{root}/edupanel/{purpose}/{uuid.uuid4().hex}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remove ``path``, a written folder from ``run_folder``, when the driver's JVM ends."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem so that any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def newest_path(spark: SparkSession, pattern: str) -> str | None:
    """The greatest path that matches a glob pattern, or None."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return max((status.getPath().toString() for status in found or []), default=None)
