"""Session settings and the shared working folder.

Jobs that persist intermediate tables write them under the folder the cluster
names in ``spark.checkpoint.dir``: a shared, fault-tolerant location that every
executor can read. Only a local session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution sizes shuffles from
# runtime statistics, turns a join into a broadcast only when the measured side
# is small, and splits skewed join partitions (one customer holds a large share
# of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SPARK_DEFAULT_LISTING_PARALLELISM = "10000"


def tune_file_listing(spark: SparkSession) -> None:
    """List many explicit files with one task per core, not one per file.

    A micro-batch of landing files is read as an explicit list of paths, and
    Spark checks them with a listing job of up to 10,000 tasks, one per path:
    for thousands of small files the task overhead dwarfs the reads. Listing
    stays parallel (it matters on object stores), just in core-sized tasks.
    A value the user has set is left alone."""
    current = spark.conf.get(_LISTING_PARALLELISM, _SPARK_DEFAULT_LISTING_PARALLELISM)
    if current == _SPARK_DEFAULT_LISTING_PARALLELISM:
        cores = max(8, spark.sparkContext.defaultParallelism)
        spark.conf.set(_LISTING_PARALLELISM, str(cores))


_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
_SPARK_DEFAULT_SCAN_BYTES = "134217728b"


def tune_order_scans(spark: SparkSession) -> None:
    """Read order records in parts of 32 MB instead of 128 MB.

    A landed line takes about a dozen bytes in its file but some two hundred in
    memory, where tasks sort the lines they read to find each one's newest version.
    A value the user has set is left alone."""
    if spark.conf.get(_SCAN_BYTES, _SPARK_DEFAULT_SCAN_BYTES) == _SPARK_DEFAULT_SCAN_BYTES:
        spark.conf.set(_SCAN_BYTES, "32m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a local session without one, a new
    private folder is created and registered (never on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="marigold-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
