"""Spark session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or publish tables need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``, which must be set; only in local mode, where one
machine is the whole cluster, is a folder created when none is named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution (runtime coalescing,
# skew-join splitting and broadcast conversion), UTC session time and ANSI
# arithmetic so bad casts fail loudly instead of producing nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starvote",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    only one machine can see.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        # In local mode the one machine is the whole cluster, so a fresh
        # folder of its own is shared by every task.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starvote-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def durable(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read from there after.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    context = frame.sparkSession.sparkContext
    folder = shared_dir(frame.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def default_store_root(spark: SparkSession, name: str, source_root: str) -> str:
    """Folder under the shared folder for store ``name`` built from ``source_root``."""
    import hashlib

    tag = hashlib.sha1(source_root.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/starvote/{name}-{tag}"
