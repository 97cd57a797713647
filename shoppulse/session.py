"""Session helpers: a tuned local session for tests and a shared folder for state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the library's plans are written for.  AQE re-plans joins at run
# time (it turns a small join side into a broadcast and splits skewed shuffle
# partitions), and coalesces the many small shuffle partitions of small inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoppulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured as the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job stores.

    This is ``spark.checkpoint.dir``, which must name storage that every executor
    can reach.  Only a local session may leave it unset: it gets a fresh folder
    under the system temp directory once.  On a cluster that is an error.  The
    SparkContext's checkpoint folder (used by ``DataFrame.checkpoint``) is
    pointed at the same place when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session: only the session setting is available
    if sc is not None:
        root = root or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root and sc.master.startswith("local") and "cluster" not in sc.master:
            import tempfile
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoppulse-ckpt-"))
            root = sc.getCheckpointDir()
        elif root and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_job_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, run_id: str) -> str:
    """The stable folder of a named run, so a restart resumes its checkpoint."""
    return f"{checkpoint_root(spark)}/{job}/{run_id}"

