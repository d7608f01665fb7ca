"""Session settings and shared working folders.

The library needs these session settings:

* ``spark.sql.legacy.javaCharsets=true`` so that CSV can be read and written
  as GBK or GB18030 (Spark 4 otherwise rejects those charset names);
* ``spark.sql.session.timeZone=UTC`` because the data carries wall-clock
  times with no zone;
* few tasks to list files, since uploads are many small files and Spark
  would otherwise start a task for each;
* adaptive execution, so shuffle widths and skewed partitions are sized at
  run time instead of by a fixed number.

Intermediate and job outputs that have no caller-given target go under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be set by the deployment; only a local session without one gets a
private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "caseflow",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs to an existing session.

    The charset flag must stay set until every action that reads or writes
    GBK text has run, so it is set here and never reset.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a fresh private folder (and the setting is filled in); a cluster
    session raises, because a machine-local folder would not be visible to
    the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or object storage) for job outputs")
    root = tempfile.mkdtemp(prefix="caseflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A path under the shared root for output ``name``.

    With ``fresh`` a unique suffix keeps concurrent or repeated runs apart.
    """
    base = f"{shared_root(spark)}/caseflow-work/{name}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote URIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
