"""The trailing-horizon operator against hand-worked cases and a brute-force self-join."""

import datetime as dt
import random
import re
from math import fsum

from pyspark.sql import functions as F

from cartsentry.operators.trailing import HORIZONS, Horizon, attach_trailing, trailing_aggregates

T = dt.datetime
SCHEMA = "id bigint, k bigint, t timestamp_ntz, v double"


def run(spark, rows, horizons, gap=60):
    df = spark.createDataFrame(rows, SCHEMA)
    feats = trailing_aggregates(df, df, "k", "t", horizons, counts=[("n", F.lit(1))],
                                means=[("avg", F.col("v"))], sums=[("total", F.col("v"))], gap_seconds=gap)
    counts = [f"n_{h.suffix}" for h in horizons]
    out = attach_trailing(df, feats, "k", "t", counts)
    return {r.id: r for r in out.collect()}


def brute(rows, horizons, gap=60):
    def lower(t, h):
        if h.months:
            y, m = divmod(t.year * 12 + t.month - 1 - h.months, 12)
            m += 1
            last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
            return t.replace(year=y, month=m, day=min(t.day, last))
        return t - dt.timedelta(days=h.days)

    out = {}
    for rid, k, t, _ in rows:
        res = {}
        for h in horizons:
            if k is None or t is None:
                hist = []
            else:
                lo, up = lower(t, h), t - dt.timedelta(seconds=gap)
                hist = [r for r in rows if r[1] == k and r[2] is not None and lo <= r[2] <= up]
            vals = [r[3] for r in hist if r[3] is not None]
            res[h.suffix] = (len(hist), sum(vals) / len(vals) if vals else None, sum(vals) if vals else None)
        out[rid] = res
    return out


def check(spark, rows, horizons, gap=60):
    got, want = run(spark, rows, horizons, gap), brute(rows, horizons, gap)
    assert set(got) == set(want)
    for rid, res in want.items():
        for suffix, (n, avg, total) in res.items():
            r = got[rid]
            assert r[f"n_{suffix}"] == n, (rid, suffix)
            for name, value in (("avg", avg), ("total", total)):
                g = r[f"{name}_{suffix}"]
                assert (g is None) == (value is None), (rid, suffix, name)
                if value is not None:
                    assert abs(g - value) <= 1e-9 * max(1.0, abs(value)), (rid, suffix, name, g, value)


def test_bounds_and_ties(spark):
    # Both ends are inclusive; ties and rows under a minute earlier are excluded.
    ts = [T(2024, 1, 1, 11, 59, 59, 999999), T(2024, 1, 1, 12), T(2024, 1, 8, 11, 59),
          T(2024, 1, 8, 11, 59, 0, 1), T(2024, 1, 8, 12), T(2024, 1, 8, 12)]
    rows = [(i, 1, t, 1.0) for i, t in enumerate(ts)]
    got = run(spark, rows, [Horizon("7_days", days=7)])
    assert [got[i].n_7_days for i in range(6)] == [0, 0, 2, 2, 2, 2]


def test_null_keys_and_times_have_no_history(spark):
    rows = [(1, None, T(2024, 1, 1), 1.0), (2, None, T(2024, 1, 2), 1.0),
            (3, 1, None, 1.0), (4, 1, None, 1.0), (5, 1, T(2024, 1, 2), 1.0)]
    got = run(spark, rows, [Horizon("7_days", days=7)])
    assert [got[i].n_7_days for i in range(1, 6)] == [0, 0, 0, 0, 0]
    assert all(got[i].avg_7_days is None for i in range(1, 6))


def test_calendar_month_end(spark):
    # 18 months before 2024-08-29 23:00 is 2023-02-28 23:00 (the 12:00 row is outside); before
    # 2024-08-30 01:00 it is 2023-02-28 01:00 (inside). A month-interval frame loses that row.
    rows = [(1, 1, T(2023, 2, 28, 12), 1.0), (2, 1, T(2024, 8, 29, 23), 2.0), (3, 1, T(2024, 8, 30, 1), 3.0)]
    got = run(spark, rows, [Horizon("18_months", months=18)])
    assert [got[i].n_18_months for i in (1, 2, 3)] == [0, 0, 2]
    assert got[3].avg_18_months == 1.5


def test_random_against_self_join(spark):
    rnd = random.Random(7)
    base = T(2023, 1, 28, 22)
    rows = []
    for i in range(400):
        k = rnd.choice([1, 1, 1, 2, 3, None])
        if rnd.random() < 0.05:
            t = None
        else:
            # Many ties, month ends and spacings around the one-minute gap.
            t = base + dt.timedelta(days=rnd.choice([0, 1, 2, 30, 31, 58, 59, 365, 366, 548, 549, 550]),
                                    minutes=rnd.choice([0, 0, 1, 59, 60, 61, 1439]),
                                    seconds=rnd.choice([0, 0, 30, 59]))
        v = None if rnd.random() < 0.1 else rnd.choice([0.1, 1e9, -3.5, 1e-9, 7.0])
        rows.append((i, k, t, v))
    rows += [(1000 + i, *rows[i][1:]) for i in range(0, 400, 37)]  # exact repeats
    check(spark, rows, list(HORIZONS))


def test_counts_never_fall_as_horizon_grows(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 3), T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 600)), 1.0)
            for i in range(300)]
    got = run(spark, rows, list(HORIZONS))
    for r in got.values():
        seq = [r[f"n_{h.suffix}"] for h in HORIZONS]
        assert seq == sorted(seq)


def test_later_rows_do_not_change_earlier_ones(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(1, 2), T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 2000)), float(i))
            for i in range(200)]
    cut = T(2024, 2, 15)
    early = [r for r in rows if r[2] < cut]
    a = run(spark, early, list(HORIZONS[:3]))
    b = run(spark, rows, list(HORIZONS[:3]))
    for rid in a:
        assert a[rid] == b[rid]


def test_irregular_values_keep_double_meaning(spark):
    rows = [(1, 1, T(2024, 1, 1), float("nan")), (2, 1, T(2024, 1, 5), 2.0), (3, 1, T(2024, 1, 20), 4.0),
            (4, 1, T(2024, 1, 21), float("inf")), (5, 1, T(2024, 1, 22), 1e21), (6, 1, T(2024, 1, 23), 1.0)]
    got = run(spark, rows, [Horizon("7_days", days=7)])
    assert str(got[2].avg_7_days) == "nan"
    assert got[3].avg_7_days is None
    assert got[4].avg_7_days == 4.0
    assert got[5].avg_7_days == float("inf")
    assert got[6].avg_7_days == float("inf")
    rows2 = [(1, 1, T(2024, 1, 1), 1e21), (2, 1, T(2024, 1, 2), 3.0), (3, 1, T(2024, 1, 3), 1.0)]
    got2 = run(spark, rows2, [Horizon("7_days", days=7)])
    assert got2[3].avg_7_days == (1e21 + 3.0) / 2


def test_small_values_keep_relative_precision(spark):
    rows = [(1, 1, T(2024, 1, 1), 1.2345678901234e-7), (2, 1, T(2024, 1, 2), 3.3333333333333e-5),
            (3, 1, T(2024, 1, 3), 0.1), (4, 1, T(2024, 1, 4), 1.0)]
    got = run(spark, rows, [Horizon("7_days", days=7)])
    want = (1.2345678901234e-7 + 3.3333333333333e-5 + 0.1) / 3
    assert abs(got[4].avg_7_days - want) <= 1e-14 * want
    assert abs(got[2].avg_7_days - 1.2345678901234e-7) <= 1e-9 * 1.2345678901234e-7


def test_unbounded_horizon_is_a_running_total(spark):
    rows = [(i, 1, T(2020, 1, 1) + dt.timedelta(days=300 * i), float(i)) for i in range(6)]
    got = run(spark, rows, [Horizon("all", unbounded=True)])
    assert [got[i].n_all for i in range(6)] == [0, 1, 2, 3, 4, 5]
    assert got[5].total_all == 10.0


def test_busy_keys_give_the_same_answer(spark):
    # Key 1 has most rows, many of them within one hour; keys 2 and 3 stay whole.
    rnd = random.Random(11)
    rows = [(i, rnd.choice([1, 1, 1, 1, 2, 3]), T(2024, 1, 1) + dt.timedelta(
        minutes=rnd.choice([rnd.randint(0, 60), rnd.randint(0, 60 * 24 * 500)])), rnd.choice([None, 0.1, -3.7, 1e30, 1e-20]))
        for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = dict(counts=[("n", F.lit(1))], means=[("avg", F.col("v"))], sums=[("total", F.col("v"))])
    hs = [*HORIZONS, Horizon("all", unbounded=True)]
    whole = trailing_aggregates(df, df, "k", "t", hs, **spec)
    for busy_rows in (20, 600):
        split = trailing_aggregates(df, df, "k", "t", hs, busy_rows=busy_rows, **spec)
        assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_means_of_very_large_and_small_values(spark):
    # What lies outside a window never changes its mean, whatever its size.
    rnd = random.Random(13)
    rows = [(i, rnd.choice([1, 2]), T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 300)),
             rnd.choice([-1, 1]) * rnd.random() * 10.0 ** rnd.randint(-20, 30)) for i in range(400)]
    rows += [(1000, 3, T(2024, 1, 1), 1e30), (1001, 3, T(2024, 2, 1), 1e11), (1002, 3, T(2024, 2, 2), 0.0),
             (1003, 4, T(2024, 1, 1), 5e-324), (1004, 4, T(2024, 1, 2), 1.7e308), (1005, 4, T(2024, 1, 9), 1.0)]
    got = run(spark, rows, list(HORIZONS))
    assert got[1002].avg_7_days == 1e11 and got[1004].avg_7_days == 5e-324 and got[1005].avg_7_days == 1.7e308
    for rid, k, t, _ in rows:
        for h in HORIZONS[:3]:
            lo, up = t - dt.timedelta(days=h.days), t - dt.timedelta(minutes=1)
            values = [v for _, other, at, v in rows if other == k and lo <= at <= up]
            mean = got[rid][f"avg_{h.suffix}"]
            assert (mean is None) == (not values)
            if values:
                want = fsum(values) / len(values)
                assert abs(mean - want) <= 1e-15 * max(map(abs, values)), (rid, h.suffix)


def test_heavy_copies_of_one_row(spark):
    # One history row repeated 200,000 times, plus a later probe of the same key.
    copies = spark.range(200_000).select(F.lit(0).cast("bigint").alias("id"), F.lit(1).cast("bigint").alias("k"),
                                         F.lit(T(2024, 1, 1)).cast("timestamp_ntz").alias("t"), F.lit(2.0).alias("v"))
    later = spark.createDataFrame([(1, 1, T(2024, 1, 3), 4.0)], SCHEMA)
    df = copies.unionByName(later)
    feats = trailing_aggregates(df, later, "k", "t", [Horizon("7_days", days=7)],
                                counts=[("n", F.lit(1))], means=[("avg", F.col("v"))])
    r = feats.first()
    assert (r.n_7_days, r.avg_7_days) == (200_000, 2.0)


def test_tasks_grow_with_rows_and_markers(spark):
    df = spark.range(1200).selectExpr("id", "id % 300 AS k", "timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 97)) AS t",
                                      "double(id) AS v")
    spec = dict(counts=[("n", F.lit(1))], means=[("avg", F.col("v"))])
    whole = trailing_aggregates(df, df, "k", "t", HORIZONS[:1], **spec)
    spread = trailing_aggregates(df, df, "k", "t", HORIZONS[:1], rows_per_task=100, **spec)
    # 1,200 rows and two markers for each: 36 tasks sort them, whatever Spark's own number of partitions.
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(_k#\d+L?, 36\)", plan)
    assert sorted(spread.collect()) == sorted(whole.collect())
