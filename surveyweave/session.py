"""Session defaults and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "surveyweave",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    On a cluster pass ``master=None`` and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); adaptive execution coalesces small ones.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job outputs.

    Uses the checkpoint directory the cluster names (``spark.checkpoint.dir``).
    Only when none is configured does it fall back to a folder below the SQL
    warehouse, which on a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_surveyweave_checkpoints"
        sc.setCheckpointDir(d)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder for results that later applications look up, such as saved models.

    ``spark.surveyweave.output.dir`` names it; by default it lies in the folder
    of ``spark.checkpoint.dir``, else in the SQL warehouse.  Unlike
    ``shared_dir`` it is the same for every application.
    """
    named = spark.conf.get("spark.surveyweave.output.dir", None)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return (named or f"{base.rstrip('/')}/surveyweave_output").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/surveyweave/{job}/{uuid.uuid4().hex}"
