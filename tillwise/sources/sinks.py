"""Writing tables so that readers never see a partial one.

A table lives in a folder with two parts:

* ``data/<version>/`` holds one complete copy of the rows per write;
* ``commits/`` is a small JSON table with one row per finished write.

``write_table`` writes a new version folder and only then appends its commit
row, so a job stopped part-way leaves the previous version current, and a
rerun simply commits a fresh version with the same rows.  ``read_table``
reads the newest committed version.  Nothing is overwritten, so this works on
any shared file system, object stores included.  Old versions stay until an
operator removes them; only ``OwnTable`` removes versions, and only its own.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import fresh_path

COMMIT_SCHEMA = "version string, location string, note string"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    note: str = "",
) -> str:
    """Write ``df`` as the new current version of the table at ``path``.

    Returns the version folder written.  ``partition_by`` lays the rows out
    in ``col=value`` folders so that readers filtering on those columns read
    only the matching files.
    """
    path = path.rstrip("/")
    version = _new_version()
    location = posixpath.join(path, "data", version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    spark = df.sparkSession
    commit = spark.createDataFrame(
        [(version, location, note)], COMMIT_SCHEMA
    )
    commit.coalesce(1).write.mode("append").json(posixpath.join(path, "commits"))
    return location


def _latest_commit(spark: SparkSession, path: str):
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(
            posixpath.join(path.rstrip("/"), "commits")
        )
    except AnalysisException:
        return None
    latest = F.max_by(F.struct("location", "note"), "version").alias("c")
    row = commits.agg(latest).first()
    return row["c"] if row and row["c"] is not None else None


def current_location(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None if nothing is committed."""
    c = _latest_commit(spark, path)
    return c["location"] if c else None


def current_note(spark: SparkSession, path: str) -> str | None:
    """The note kept with the newest committed version, or None."""
    c = _latest_commit(spark, path)
    return c["note"] if c else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest committed version of the table at ``path``."""
    location = current_location(spark, path)
    if location is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(location)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table and return the table as read back.

    Reading back also cuts the lineage: later steps start from the files,
    not from a recomputation of ``df``.
    """
    location = write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(location)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch table and read back, for rows that later steps read more than once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class OwnTable:
    """A table that one job writes several times, leaving only its last version.

    A version is removed once the next one is committed, so there is always a
    complete table to read.  Versions that other jobs or earlier runs wrote stay.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._version: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the table's rows and return the table read back."""
        earlier, self._version = self._version, write_table(df, self.path)
        if earlier is not None:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(earlier)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.parquet(self._version)
