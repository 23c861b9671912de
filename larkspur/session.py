"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "larkspur",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` defaults to Spark's own setting; a small number
    suits tests on one machine.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder: the one given to
    ``setCheckpointDir`` or named by ``spark.checkpoint.dir``.  When neither is
    set and the session runs in local mode, a fresh temporary folder becomes
    the checkpoint folder; on a cluster one must be set, because a
    machine-local folder is not visible to every executor.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="larkspur-")
        context.setCheckpointDir(base)
    return context.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, for one table or model."""
    return f"{work_dir(spark)}/larkspur/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the work folder as a reliable checkpoint and
    return it cut from its lineage.  The plan runs once: it is cached while
    the checkpoint is written, then the cache is released, so nothing stays
    in memory after the job."""
    work_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
