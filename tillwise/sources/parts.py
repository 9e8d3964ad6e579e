"""Tables kept in parts, such as one per month, that are replaced one by one.

Parts are written to a new folder each time.  One small commit file then names
the new location of every part of every table of the folder, so readers see
all changes of a run together or none.  Each commit carries the number of its
batch: a batch that is repeated after a stop starts from the parts before it.
Replaced parts stay until an operator removes them.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = "table_name string, part string, location string, batch bigint, version string"


def stage_parts(df: DataFrame, folder: str, by: str) -> str:
    """Write ``df`` below ``folder`` with one subfolder per value of ``by``; readers don't see it yet."""
    location = posixpath.join(folder, "data", uuid.uuid4().hex)
    df.withColumn("_part", F.col(by)).hint("rebalance", "_part").write.partitionBy("_part").parquet(location)
    return location


def commit_parts(spark: SparkSession, folder: str, batch: int, staged: dict[str, tuple[str, Iterable[str]]]) -> None:
    """Make staged parts current; ``staged`` maps a table to its staged folder and the parts in it."""
    version = f"{time.time_ns():020d}"
    rows = [(table, part, f"{location}/_part={part}", batch, version)
            for table, (location, parts) in staged.items() for part in parts]
    if rows:
        spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(posixpath.join(folder, "commits"))


def read_parts(spark: SparkSession, folder: str, table: str, schema: str,
               parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
    """The current parts of a table, or those named in ``parts``; ``before`` leaves out that batch and later ones."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(posixpath.join(folder, "commits")).filter(F.col("table_name") == table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        commits = commits.filter(F.col("batch") < before)
    newest = commits.groupBy("part").agg(F.max_by("location", F.struct("batch", "version")).alias("location"))
    # one row per part
    wanted = None if parts is None else set(parts)
    locations = [row.location for row in newest.collect() if wanted is None or row.part in wanted]
    return spark.read.schema(schema).parquet(*locations) if locations else spark.createDataFrame([], schema)
