import datetime as dt

from pyspark.sql import functions as F

from cartsentry.functions import cutoff_midnight, minutes_between, months_before, safe_divide, wallclock_micros

T = dt.datetime


def ntz(spark, rows, names):
    schema = ", ".join(f"{n} timestamp_ntz" for n in names)
    return spark.createDataFrame(rows, schema)


def test_minutes_count_boundaries(spark):
    df = ntz(spark, [(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 0)),
                     (T(2024, 1, 1, 10, 1, 0), T(2024, 1, 1, 10, 0, 59)),
                     (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 0, 59)),
                     (T(2023, 12, 31, 23, 59), T(2024, 1, 2, 0, 1)),
                     (None, T(2024, 1, 1))], ["a", "b"])
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1, -1, 0, 1442, None]


def test_minutes_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = ntz(spark, [(T(2024, 3, 10, 1, 30), T(2024, 3, 10, 3, 30))], ["a", "b"])
        assert df.select(minutes_between("a", "b")).first()[0] == 120
        assert df.select(wallclock_micros("b") - wallclock_micros("a")).first()[0] == 2 * 3600 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wallclock_micros_keeps_fraction(spark):
    df = ntz(spark, [(T(1970, 1, 1, 0, 0, 1, 250),), (T(1969, 12, 31, 23, 59, 59),)], ["a"])
    assert [r[0] for r in df.select(wallclock_micros("a")).collect()] == [1_000_250, -1_000_000]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 4), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None, 0.75, None]


def test_calendar_months_clamp_and_keep_time(spark):
    df = ntz(spark, [(T(2024, 8, 29, 23, 0),), (T(2024, 8, 30, 1, 0),), (T(2024, 3, 31, 12, 0),)], ["t"])
    got = [r[0] for r in df.select(months_before("t", 18)).collect()]
    assert got == [T(2023, 2, 28, 23, 0), T(2023, 2, 28, 1, 0), T(2022, 9, 30, 12, 0)]


def test_cutoff_midnight(spark):
    row = spark.range(1).select(cutoff_midnight(dt.date(2024, 8, 31), 18).alias("c")).first()
    assert row.c == T(2023, 2, 28, 0, 0)
    row = spark.range(1).select(cutoff_midnight("2001-08-01", 18).alias("c")).first()
    assert row.c == T(2000, 2, 1, 0, 0)
