import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators.tiles import add_tiles


def test_distributed_tiles_equal_ntile(spark):
    rng = random.Random(3)
    for n in (1, 2, 3, 4, 5, 7, 13, 60, 301):
        rows = [(i, rng.choice([1, 1, 1, 2, 3, 5, 8]) if i % 3 else rng.randint(0, 9)) for i in range(n)]
        df = spark.createDataFrame(rows, "id long, v int").repartition(5)
        for k in (4, 5):
            order = [F.col("v").desc(), F.col("id").asc()]
            got = {r.id: r.t for r in add_tiles(df, order, k, "t").collect()}
            want = {
                r.id: r.t
                for r in df.select("id", F.ntile(k).over(Window.orderBy(*order)).alias("t")).collect()
            }
            assert got == want, (n, k)


def test_seven_equal_values_split_by_key(spark):
    df = spark.createDataFrame([(i, 1) for i in range(7)], "id long, v int")
    got = [r.t for r in add_tiles(df, [F.col("v"), F.col("id")], 5, "t").orderBy("id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_tiles_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 17).alias("v"))
    order = [F.col("v"), F.col("id")]
    a = sorted(add_tiles(df.repartition(1), order, 5, "t").collect())
    b = sorted(add_tiles(df.repartition(13), order, 5, "t").collect())
    assert a == b
