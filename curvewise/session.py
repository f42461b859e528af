"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on.  Adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time; UTC keeps dates and
# timestamps free of daylight-saving gaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Runtime SQL settings the jobs need whatever session they are given.  The
# wide matrix has 165 columns; above ``maxFields`` Spark turns off both
# whole-stage code generation and the vectorised Parquet reader, so the limit
# is raised to keep the matrix scan columnar.  Values are gathered by place in
# shuffle partitions of some 16 MB, within a hash table: beyond 128 places Spark
# would else sort the records of larger partitions, and spill them to disk.
# Files are read in pieces of that size too, as what a task shuffles is much larger.
JOB_SQL_CONF = {
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}


# A shuffle begins with partitions of at most about so many dated values.
PARTITION_VALUES = 400_000


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings in :data:`JOB_SQL_CONF` on ``spark``."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def deal_by_size(spark: SparkSession, values: int) -> None:
    """Let shuffles begin with enough partitions for so many dated values.

    Spark joins partitions that turn out small, but never splits those that gather
    values by key.  With a fixed number they would grow with the table, until a task
    has to sort its share on disk.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, values // PARTITION_VALUES + 1))


def build_session(app_name: str = "curvewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults.

    On a cluster, leave ``master`` as None so spark-submit decides, and pass
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **JOB_SQL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints under it, never to a
    machine-local temporary folder.  On a cluster it must be set by whoever
    starts the session; a local-mode session without it gets a fresh folder
    on its own disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) when starting the session")
        # A single-machine session: its own disk is the shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, name: str, folder: str, output: str | None = None) -> str:
    """Where job ``name`` over the tables of ``folder`` keeps what it writes: ``output`` if given.

    By default it is one place under the shared folder for each input folder, so
    that a job run again replaces, or goes on from, what it left before.
    """
    if output:
        return output.rstrip("/")
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
