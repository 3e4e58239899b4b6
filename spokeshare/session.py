"""Session helpers: building a session for local runs and locating shared scratch storage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "spokeshare"):
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead; the analyses only
    rely on Spark defaults (adaptive execution, ANSI mode).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a folder of its own.

    Jobs that write tables, cut lineage or keep streaming state write there. On a cluster the
    session has to name it, because a machine-local folder does not survive the loss of an executor.
    """
    root = checkpoint_root(spark)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokeshare-"))
        root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run of one job."""
    return os.path.join(require_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a small aggregate once to the shared checkpoint folder and read it back.

    Steps that use it several times then read the trips once, and a lost executor costs its running
    tasks only.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder that holds a job's tables for one input folder, the same on every run."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(require_checkpoint_root(spark), "results", f"{job}-{source}")
