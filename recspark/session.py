"""Session helpers: a sensible default session and shared-folder lookup."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "recspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC session time.

    On a cluster leave ``master`` unset so the launcher decides; set
    ``shuffle_partitions`` to roughly total input size / 128 MB, since
    adaptive execution only coalesces partitions, it never splits them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # ALS and the least-squares refinement checkpoint to shared storage;
        # let Spark delete those files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the job refuses to guess a
    machine-local folder, because executors on other hosts could not see it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``spark.checkpoint.dir`` the context's checkpoint folder too."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/recspark/{name}-{uuid.uuid4().hex[:12]}"


def release_unused(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files and stored blocks of frames and models that are no longer in use.

    Spark finds them when the driver's memory is collected, which a loop over large models cannot wait for.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
