"""Approximate reports meet their stated error bounds against exact answers."""

import bisect
import math

from pyspark.sql import functions as F

from cartsentry import jobs
from cartsentry.plans.config import HISTORY_MEASURES
from cartsentry.plans.reports import approx_distinct_shoppers_by_region_month


def test_quantile_ranks_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = jobs.fraud_training_table_full(spark, root, as_of="2025-01-01").toPandas()
    got = jobs.approx_feature_quantiles_by_class(spark, root, as_of="2025-01-01").collect()
    assert len(got) == table["fraud_vector"].nunique(dropna=False) * len(HISTORY_MEASURES)
    for r in got:
        rows = table[table["fraud_vector"].isna()] if r.fraud_vector is None else table[table["fraud_vector"] == r.fraud_vector]
        values = sorted(float(v) for v in rows[r.feature] if v is not None and not math.isnan(float(v)))
        assert r.n == len(values)
        if not values:
            assert r.q50 is None
            continue
        for p, q in ((0.05, r.q05), (0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            target = p * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (r.feature, p)


def test_distinct_shoppers_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    deliveries = spark.read.parquet(f"{root}/deliveries.parquet")
    swipes = spark.read.parquet(f"{root}/pos_swipes.parquet")
    exact = (deliveries.select("order_delivery_id", "region_id", F.trunc(F.to_date("delivery_created_date_time_utc"), "month").alias("month"))
             .join(swipes.select("order_delivery_id", "shopper_id"), "order_delivery_id")
             .groupBy("region_id", "month").agg(F.count_distinct("shopper_id").alias("exact")))
    got = jobs.approx_distinct_shoppers_by_region_month(spark, root)
    joined = got.join(exact, [got.region_id.eqNullSafe(exact.region_id), got.month == exact.month]).collect()
    assert len(joined) == got.count()
    for r in joined:
        assert abs(r.shoppers - r.exact) <= 0.05 * r.exact


def test_no_sketch_of_shoppers_is_kept_per_delivery(spark):
    created = F.lit("2024-03-05").cast("timestamp_ntz").alias("delivery_created_date_time_utc")
    deliveries = spark.range(40).select(F.col("id").alias("order_delivery_id"), F.expr("IF(id < 30, 1L, NULL)").alias("region_id"), created)
    swipes = spark.range(80).selectExpr("id % 40 AS order_delivery_id", "id % 5 AS shopper_id")
    got = approx_distinct_shoppers_by_region_month(deliveries, swipes)
    assert {(r.region_id, r.deliveries, r.shoppers) for r in got.collect()} == {(1, 30, 5), (None, 10, 5)}
    sketches = [x for x in got._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in x]
    assert sketches and not any("order_delivery_id" in x.split("functions=")[0] for x in sketches)


def test_heavy_hitters_are_complete(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = spark.read.parquet(f"{root}/order_items.parquet")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in jobs.approx_heavy_hitter_products(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(counts[p] - c) <= 0.001 * n for p, c in got.items())
