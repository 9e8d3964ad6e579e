import contextlib
import io
import os

from pyspark.sql import functions as F

from tillwise.sources.sinks import current_location, current_note, read_table, write_table


def test_new_version_replaces_old(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.range(3), path)
    write_table(spark.range(5), path, note="second")
    assert read_table(spark, path).count() == 5
    assert current_note(spark, path) == "second"


def test_uncommitted_version_is_invisible(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.range(3), path)
    # a writer that stopped before its commit row: files exist, no commit
    spark.range(100).write.parquet(os.path.join(path, "data", "99999999999999999999-stopped"))
    assert read_table(spark, path).count() == 3


def test_partitioned_table_prunes(spark, scratch):
    path = os.path.join(scratch, "p")
    df = spark.range(20).select("id", (F.col("id") % 4).alias("k"))
    write_table(df, path, partition_by=("k",))
    one = read_table(spark, path).filter(F.col("k") == 1)
    assert sorted(r.id for r in one.collect()) == [1, 5, 9, 13, 17]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one.explain()
    assert "PartitionFilters: [isnotnull(k" in plan.getvalue()


def test_missing_table(spark, scratch):
    assert current_location(spark, os.path.join(scratch, "none")) is None
