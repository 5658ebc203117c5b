"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time (one building can hold a tenth of all
# rows), timestamps are wall-clock values without a zone, and a key repeated in a
# JSON object is no error (the last one counts).  Parquet files hold about eight
# times their size in memory, which decides whether a table is small enough to broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.fileCompressionFactor": "8",
}


def build_session(master: str | None = None, app_name: str = "rentgrid", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings that may change on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change after start
            pass


def is_local(spark: SparkSession) -> bool:
    """Whether all of Spark runs on this machine."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach.  Only a local
    session may name none: it gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rentgrid-")
        sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/rentgrid/{purpose}/{uuid.uuid4().hex}"


def pin(df, purpose: str = "pinned", **options):
    """Write a frame once to the shared checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the input once
    (a checkpoint without a cache computes it twice) and stores it as
    columnar Parquet; a lost executor re-reads files instead of recomputing.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
