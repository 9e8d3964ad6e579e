import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.functions.dates import month_name, months_between_starts, parse_day_first, utc_date
from tillwise.functions.numbers import round_ratio
from tillwise.functions.text import label_blank


def test_parse_day_first_strict(spark):
    cases = {
        "31/12/69": dt.date(2069, 12, 31),
        "01/01/70": dt.date(1970, 1, 1),
        "1/2/20": dt.date(2020, 2, 1),
        "14/03/97": dt.date(1997, 3, 14),
        "29/02/20": dt.date(2020, 2, 29),
        "5/2/24": dt.date(2024, 2, 5),
        "31/02/20": None,
        "29/02/23": None,
        "13/13/20": None,
        "00/01/20": None,
        "2020-01-01": None,
        "": None,
        " 1/2/20": None,
        "1/2/20 ": None,
        "1/2/2020": None,
        "1/2/20\n": None,
        "??/??/??": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_day_first("t").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_parse_does_not_depend_on_time_zone(spark):
    df = spark.createDataFrame([("1/2/20",), ("31/12/99",)], "t string")
    before = df.select(parse_day_first("t")).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(parse_day_first("t")).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_round_ratio_half_away_from_zero(spark):
    rows = [(23, 160), (1, 3), (-1, 3), (2, 3), (-5, 1000), (1, 0), (None, 1), (5, 1000), (-25, 10000)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.p for r in df.select(round_ratio("n", "d", times=100).alias("p")).collect()]
    assert got == [14.38, 33.33, -33.33, 66.67, -0.5, None, None, 0.5, -0.25]


def test_round_ratio_money_scales(spark):
    df = spark.createDataFrame([("1.005", "1.00")], "a string, b string").select(
        F.col("a").cast("decimal(12,3)").alias("a"), F.col("b").cast("decimal(12,2)").alias("b")
    )
    r = df.select(round_ratio("a", "b", num_scale=3, den_scale=2).alias("r")).first().r
    assert r == 1.01


def test_round_ratio_beyond_long_range(spark):
    # the scaled quotient (about 3.3e20) does not fit in a long; it must stay exact
    df = spark.createDataFrame([(1_000_000_000_000_007, 3), (-1_000_000_000_000_007, 3)], "n long, d long")
    got = [r.e for r in df.select(round_ratio("n", "d", places=6, as_double=False).alias("e")).collect()]
    assert got == [Decimal("333333333333335.666667"), Decimal("-333333333333335.666667")]


def test_month_helpers_and_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 31), dt.date(2023, 2, 1), "")], "a date, b date, loc string"
    )
    row = df.select(
        month_name("a").alias("m"),
        months_between_starts(F.col("a"), F.col("b")).alias("gap"),
        label_blank("loc").alias("l"),
    ).first()
    assert (row.m, row.gap, row.l) == ("January", 1, "Not Available")


def test_utc_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 02:30:00 UTC' AS t")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
