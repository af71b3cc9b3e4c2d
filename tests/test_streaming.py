"""Streaming jobs fed by files that arrive in several batches, out of order, with repeats."""

import os

from pyspark.sql import functions as F

from cartsentry import jobs
from cartsentry.plans.reports import shopper_daily_swipe_activity
from cartsentry.plans.labels import fraud_label_classes
from cartsentry.streaming.labels import ingest_labels
from cartsentry.streaming.swipes import stream_swipe_totals


def split_into_files(df, folder, parts=4):
    sliced = df.withColumn("_s", F.pmod(F.xxhash64(*df.columns, F.lit(3)), F.lit(parts)))
    for i in range(parts):
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(f"{folder}/part-{i}")
    # A late file repeating rows already seen.
    df.limit(20).coalesce(1).write.parquet(f"{folder}/part-{parts}")
    return f"{folder}/*"


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_label_ingest_matches_batch_classes(spark, data_dir, tmp_path):
    labels = spark.read.parquet(f"{data_dir}/odd/fraud_labels.parquet")
    source = split_into_files(labels, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    admitted = ingest_labels(spark, source, f"{out}/t", f"{out}/c", max_files=1)
    assert same_rows(admitted, fraud_label_classes(labels))
    quarantine = spark.read.parquet(f"{out}/t/quarantine")
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "wrong_source", "bad_is_fraud", "vector_not_admitted"}
    # A rerun resumes from its checkpoint and adds nothing.
    again = ingest_labels(spark, source, f"{out}/t", f"{out}/c", max_files=1)
    assert again.count() == admitted.count()


def test_swipe_totals_match_batch_report(spark, data_dir, tmp_path):
    swipes = spark.read.parquet(f"{data_dir}/odd/pos_swipes.parquet")
    source = split_into_files(swipes, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    got = stream_swipe_totals(spark, source, f"{out}/t", f"{out}/c", max_files=1)
    want = shopper_daily_swipe_activity(swipes)
    j = got.alias("a").join(want.alias("b"), ["shopper_id", "day"], "full")
    assert j.where(F.col("a.deliveries").isNull() | F.col("b.deliveries").isNull()).count() == 0
    for c in ["deliveries", "swipes", "successful_swipes", "declined_swipes"]:
        assert j.where(F.col(f"a.{c}") != F.col(f"b.{c}")).count() == 0
    for c in ["successful_amount", "declined_amount"]:
        diff = F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))
        assert j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) & ~(diff <= 1e-9)).count() == 0


def test_history_counts_of_an_empty_stream(spark, tmp_path):
    rows = "order_delivery_id bigint, shopper_id bigint, delivery_created_date_time_utc timestamp_ntz"
    spark.createDataFrame([], rows).write.parquet(str(tmp_path / "in"))
    counts = jobs.streaming_shopper_history_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert counts.collect() == [] and "num_orders_18_months" in counts.columns


def test_history_log_keeps_only_what_counts_need(spark, tmp_path):
    rows = spark.range(6).selectExpr("id AS order_delivery_id", "7L AS shopper_id",
                                     "timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(int(id)) AS delivery_created_date_time_utc",
                                     "'wide' AS batch_type")
    rows.repartition(3).write.parquet(str(tmp_path / "in"))
    counts = jobs.streaming_shopper_history_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r["order_delivery_id"]: r["num_orders_28_days"] for r in counts.collect()} == {i: i for i in range(6)}
    log = spark.read.parquet(str(tmp_path / "out" / "tables" / "input"))
    assert "batch_type" not in log.columns and len(log.inputFiles()) == 1
