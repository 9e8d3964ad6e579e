from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import cleaning


def _ages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id long, age int")


def _bounds(spark, values):
    r = cleaning.quartile_bounds(_ages(spark, values)).first()
    return r.q1, r.q3


def test_quartiles_are_tile_boundaries_not_interpolated(spark):
    assert _bounds(spark, list(range(1, 9))) == (2, 6)


def test_quartiles_count_nulls_first(spark):
    assert _bounds(spark, [None, None, 1, 2, 3, 4, 5, 6]) == (None, 4)


def test_quartiles_with_few_rows(spark):
    assert _bounds(spark, [5, 7]) == (5, None)
    assert _bounds(spark, [5, 7, 9]) == (5, 9)
    assert _bounds(spark, []) == (None, None)


def test_upper_fence_is_strict(spark):
    keep = cleaning.remove_iqr_outliers(_ages(spark, [1, 2, 3, 4, 5, 6, 7, 12]))
    assert sorted(r.age for r in keep.collect()) == [1, 2, 3, 4, 5, 6, 7, 12]
    drop = cleaning.remove_iqr_outliers(_ages(spark, [1, 2, 3, 4, 5, 6, 7, 13]))
    assert 13 not in [r.age for r in drop.collect()]


def test_low_values_and_null_quartiles_keep_everything(spark):
    df = _ages(spark, [-100, 2, 3, 4, 5, 6, 7, 8])
    assert cleaning.remove_iqr_outliers(df).count() == 8
    assert cleaning.remove_iqr_outliers(_ages(spark, [1, 500])).count() == 2


def _prices(spark, values):
    rows = [(i, None if v is None else Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "transaction_id long, price decimal(12,2)")


def test_sigma_outliers_use_population_deviation(spark):
    df = _prices(spark, ["10"] * 10 + ["12", "15"])
    out = cleaning.find_sigma_outliers(df)
    assert [r.price for r in out.collect()] == [Decimal("15.00")]
    kept = cleaning.remove_sigma_outliers(df)
    assert kept.count() == 11


@pytest.mark.parametrize("price, lines", [("5", 3), ("0.10", 3), ("4.35", 10), ("19.99", 1000)])
def test_constant_prices_remove_nothing(spark, price, lines):
    df = _prices(spark, [price] * lines + [None]).repartition(3)
    assert cleaning.find_sigma_outliers(df).count() == 0
    assert cleaning.remove_sigma_outliers(df).count() == lines + 1


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_nearly_equal_high_prices_remove_nothing(spark, partitions):
    df = _prices(spark, ["1000000.00", "1000000.01"] * 250).repartition(partitions)
    assert cleaning.find_sigma_outliers(df).count() == 0
    assert cleaning.remove_sigma_outliers(df).count() == 500
    one_off = df.union(_prices(spark, ["1000000.04"]))
    assert [r.price for r in cleaning.find_sigma_outliers(one_off).collect()] == [Decimal("1000000.04")]


def test_a_price_exactly_on_the_bound_stays(spark):
    """Of ten prices, a single different one is exactly three deviations away."""
    for pair in (("10", "11"), ("0.10", "0.20"), ("999999.99", "1000000.00")):
        assert cleaning.find_sigma_outliers(_prices(spark, [pair[0]] * 9 + [pair[1]]).repartition(4)).count() == 0


def test_update_column_rewrites_only_what_exists(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    assert cleaning.update_column(df, "s", F.upper("s")).collect() == [(1, "A")]
    with pytest.raises(ValueError):
        cleaning.update_column(df, "t", F.upper("s"))


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 0), (2, None), (3, 4), (3, 4)], "id int, q int")
    kept = cleaning.delete_where(df, F.col("q") < 1)
    assert sorted((r.id, r.q) for r in kept.collect()) == [(2, None), (3, 4), (3, 4)]
    again = cleaning.delete_where(kept, F.col("q") < 1)
    assert sorted(again.collect()) == sorted(kept.collect())


def test_add_and_drop_columns(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    added = cleaning.add_column(df, "extra", "date")
    assert added.columns == ["id", "s", "extra"] and added.first().extra is None
    assert dict(added.dtypes)["extra"] == "date"
    try:
        cleaning.add_column(df, "s", "int")
        raise AssertionError("adding an existing column must fail")
    except ValueError:
        pass
    assert cleaning.drop_column(df, "s").columns == ["id"]
    assert cleaning.drop_column(df, "missing").columns == ["id", "s"]


def test_label_blank_locations_only_relabels_empty(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " "), (4, "east")], "customer_id long, location string")
    got = {r.customer_id: r.location for r in cleaning.label_blank_locations(df).collect()}
    assert got == {1: "Not Available", 2: None, 3: " ", 4: "east"}
