"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "capcast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The time zone is pinned to UTC because the feeds carry UTC instants and
    the reports speak of UTC days, hours and months. AQE stays on so that
    shuffle partitions coalesce and skewed joins split at runtime.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cores(spark: SparkSession) -> int:
    """Task slots of the session: the context's default parallelism, or the
    shuffle-partition setting where no context is reachable (remote sessions)."""
    try:
        return spark.sparkContext.defaultParallelism
    except NotImplementedError:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Streaming progress and lineage-cutting tables live below it so that a job
    survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except NotImplementedError:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location") from None
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
        # A local session has no shared storage to name; its own scratch folder serves.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="capcast-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, below the checkpoint root.

    Rerunning the job over the same source resumes from its recorded progress.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/capcast/{job}/{digest}"
