"""Session set-up and the shared working folder.

Jobs that write (loads, landings, streams) need a folder that every executor can reach.
They take it from ``spark.checkpoint.dir``, the shared folder the cluster names for
checkpoints, or from ``SparkContext.setCheckpointDir``. Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes
# (a join side is broadcast only when its measured size is under the threshold),
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rentlake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    from_context = spark.sparkContext.getCheckpointDir()
    if from_context:
        return from_context.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a folder every executor can reach."
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-specific folder for one job below the shared folder."""
    return f"{shared_dir(spark)}/rentlake/{job}/{uuid.uuid4().hex}"


def ship_library() -> None:
    """Send rentlake's Python code to the executors together with the functions that use
    it (pickled by value), so Python-side operators work even where the package is not
    installed on the workers."""
    from pyspark import cloudpickle

    import rentlake

    cloudpickle.register_pickle_by_value(rentlake)
