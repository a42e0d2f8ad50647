"""Session tuning and the shared working folder for stateful jobs.

Jobs that keep state (tables, change streams, load history) write under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage (HDFS, object store); it is read from the session and never
replaced.  Only a local session without the setting gets a fresh local folder,
which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job may change at runtime: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Rows for Python workers come in batches of bounded size, however long their texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Timestamps are zone-free (timestamp_ntz); pin the zone anyway so that any
    # zoned value a user passes in is read the same on every machine.
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are designed for, and make sure
    ``DataFrame.checkpoint()`` writes to the shared folder."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    shared_root(spark)
    return spark


# Fallback folders of local sessions started without spark.checkpoint.dir
# (which cannot be set on a running session), one per application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A local session without the setting gets one new temporary folder for the
    life of the application.  Any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="cairn-"))
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/cairn/{purpose}-{uuid.uuid4().hex[:12]}"
