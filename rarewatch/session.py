"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "rarewatch",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffles are coalesced and skewed join
    partitions are split at run time; the time zone is pinned to UTC so that
    dates taken from timestamps do not depend on the machine.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Scan splits and post-shuffle partitions of about 128 MB each fit
               # comfortably in an executor core's memory share.
               .config("spark.sql.files.maxPartitionBytes", "128m")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions at run time, so erring high
    is cheap while erring low makes tasks spill; one partition per 128 MB of
    input is the starting point (100 TB gives about 800,000).
    """
    return max(minimum, -(-input_bytes // target_bytes))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs write intermediate tables, models and stream checkpoints below it, so
    that any executor (and a restarted driver) can read them back. The folder
    must be set on the session; nothing falls back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/rarewatch/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared root.

    The context picks ``spark.checkpoint.dir`` up at start; when the setting
    arrived later (on the session only), it is registered here.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor
    that wrote them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
