"""Where jobs keep their intermediate and output tables.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never invents a local one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    On a cluster the session must name one: a machine-local fallback would
    break as soon as a second executor joined, so this raises.  Only a
    local-mode session (one machine, as in tests) without a setting gets a
    fresh scratch folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'tables', 'sales')``."""
    return posixpath.join(shared_dir(spark), "tillwise", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path below the shared folder (for scratch tables)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
