from pyspark.sql import functions as F

from cartsentry.operators.sampling import capped_sample, random_rank
from cartsentry.plans.labels import sampled_fraud_labels


def frame(spark, n_rare=5, n_common=40):
    rows = [(i, "O" if i >= n_rare else ("F" if i % 2 else None), float(i)) for i in range(n_rare + n_common)]
    return spark.createDataFrame(rows, "id bigint, status string, v double")


def test_ranks_are_a_permutation_per_group(spark):
    df = frame(spark)
    ranked = random_rank(df, ["status"], 42, ["id", "status", "v"], "r", buckets=7).collect()
    groups = {}
    for r in ranked:
        groups.setdefault(r.status, []).append(r.r)
    for status, ranks in groups.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)), status


def test_ranks_do_not_depend_on_partitioning(spark):
    df = frame(spark)
    a = {r.id: r.r for r in random_rank(df, ["status"], 42, ["id", "status", "v"], "r").collect()}
    b = {r.id: r.r for r in random_rank(df.repartition(5, "v"), ["status"], 42, ["id", "status", "v"], "r").collect()}
    c = {r.id: r.r for r in random_rank(df, ["status"], 43, ["id", "status", "v"], "r").collect()}
    assert a == b
    assert a != c


def test_cap_keeps_exact_size_and_other_classes(spark):
    df = frame(spark)
    for cap, expect in ((3, 3), (100, 40)):
        out = capped_sample(df, "status", {"O": cap}, 42, ["id", "status", "v"]).collect()
        assert sum(r.status == "O" for r in out) == expect
        assert sorted(r.id for r in out if r.status != "O") == [0, 1, 2, 3, 4]
        assert len({r.id for r in out}) == len(out)


def test_label_cap_counts_rows_before_other_filters(spark):
    # Made-up label rows: 5 fraud and 10 non-fraud rows, two of them exact repeats.
    rows = [(i, 1, "sizing_hist", "overspend", None) for i in range(5)]
    rows += [(100 + i % 8, 0, "sizing_hist", None if i % 3 else "non-fraud", None) for i in range(10)]
    rows += [(7, 0, "other_source", "non-fraud", None), (8, 2, "sizing_hist", "overspend", None)]
    labels = spark.createDataFrame(rows, "order_delivery_id bigint, is_fraud int, data_source string, "
                                         "fraud_vector string, label_created_at_datetime_pt timestamp_ntz")
    capped = sampled_fraud_labels(labels, 3, 42).collect()
    assert len(capped) == 8 and sum(r.is_fraud == 1 for r in capped) == 5
    assert len(sampled_fraud_labels(labels, 20, 42).collect()) == 15
    again = sampled_fraud_labels(labels.repartition(3), 3, 42).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, capped), key=repr)


def test_rank_is_close_to_uniform(spark):
    # 400 independent draws of 3 out of 12 rows: each draw is a group whose id feeds the hash.
    draws = spark.range(400).withColumnRenamed("id", "draw")
    items = draws.select("draw", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("item"))
    ranked = random_rank(items, ["draw"], 42, ["draw", "item"], "r", buckets=4)
    picked = {r.item: r.n for r in ranked.where("r <= 3").groupBy("item").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(picked.values()) == 1200
    # Expected 100 picks per item; a 5-sigma band is about +-43.
    assert all(57 <= picked.get(i, 0) <= 143 for i in range(12)), picked


def test_heavy_copies_are_ranked_and_survive_caps(spark):
    # One row repeated 250,000 times next to 50 distinct rows, all in one class.
    heavy = spark.range(250_000).select(F.lit(7).cast("bigint").alias("id"), F.lit("O").alias("status"),
                                        F.lit(7.0).alias("v"))
    df = heavy.unionByName(frame(spark, 0, 50).where("id != 7"))
    ranked = random_rank(df, ["status"], 42, ["id", "status", "v"], "r")
    stats = ranked.groupBy("status").agg(F.count("*").alias("n"), F.count_distinct("r").alias("d"),
                                         F.min("r").alias("lo"), F.max("r").alias("hi")).first()
    assert (stats.n, stats.d, stats.lo, stats.hi) == (250_049, 250_049, 1, 250_049)
    capped = capped_sample(df, "status", {"O": 1000}, 42, ["id", "status", "v"])
    assert capped.count() == 1000


def test_copies_are_drawn_as_often_as_other_rows(spark):
    # 600 draws of 2 out of 10 rows, two of which are equal.
    items = spark.range(600).select(F.col("id").alias("draw"), F.explode(F.array(*map(F.lit, [0, 0, *range(1, 9)]))).alias("item"))
    picked = random_rank(items, ["draw"], 42, ["draw", "item"], "r", buckets=4).where("r <= 2")
    copies = picked.where("item = 0").groupBy("draw").count()
    # Either copy is in a fifth of the draws; both are in one of 45.
    assert 180 <= picked.where("item = 0").count() <= 300
    assert copies.where("count = 2").count() <= 35
