"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "supplycat") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off, UTC clock."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, ``spark.checkpoint.dir``.

    On a cluster it has to be a folder that every executor can reach, so a
    session without one is refused. Only a local session, whose tasks all run
    on this machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="supplycat-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for tables written to cut lineage or hold stream state."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder; what is written there is deleted when the process ends."""
    path = work_dir(spark, f"{name}/{uuid.uuid4().hex}")
    atexit.register(_delete, spark, path)
    return path


def settle(df: DataFrame, name: str = "settled") -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the input
    once (``Dataset.checkpoint`` computes it twice: once to count, once to
    write). Executors lost later re-read the written files instead of
    recomputing the plan. The files are deleted when the process ends.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_folder`` named, unless the session has ended before."""
    if spark.sparkContext._jsc is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
