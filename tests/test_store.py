"""Stored tables: commits, bucketed merges that equal a rebuild, and the refresh job."""

import datetime as dt

from pyspark.sql import functions as F

from cartsentry import jobs
from cartsentry.plans.config import FeatureConfig
from cartsentry.plans.history import shopper_history_table
from cartsentry.plans.refresh import merge_feature_table, merge_history_table
from cartsentry.plans.training import fraud_training_table_full
from cartsentry.sources import BucketedTable, Sources, TableStore


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_store_commits_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None
    store.write(spark.range(3), "t", "a")
    store.write(spark.range(5), "t", "b")
    assert store.read("t").count() == 5 and store.current("t").row_count == 5


def test_replacing_keys_leaves_other_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "k", buckets=8)
    first = spark.range(100).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    path = table.stage_index(first.limit(1))
    assert table.index() is None
    assert table.replace(first.select("k"), first, path) == 100 and table.index().count() == 1
    before = table.current()
    # One key changes, one gets a second row, one goes.
    keys = spark.createDataFrame([(5,), (6,), (7,)], "k bigint")
    new = spark.createDataFrame([(5, 99), (6, 6), (6, 7)], "k bigint, v bigint")
    assert table.replace(keys, new, path) == 100
    assert same_rows(table.read(), first.where("k NOT IN (5, 6, 7)").unionByName(new))
    after = table.current()
    assert 0 < sum(before[b] != after[b] for b in before) <= 3
    assert table.replace(first.select("k"), new.limit(0), path) == 0 and table.read() is None
    table.clear()
    assert table.index() is None and table.row_count() == 0


AS_OF = "2025-01-01"


def merge(spark, folder, src, as_of=AS_OF):
    """Merges both tables; returns them, their row counts and how many deliveries each merge found outdated."""
    tables = [BucketedTable(spark, f"{folder}/{name}", "order_delivery_id") for name in ("full", "history")]
    found = []
    for table in tables:
        replace = table.replace
        table.replace = lambda ids, rows, path, replace=replace: (found.append(ids.count()), replace(ids, rows, path))[1]
    cfg = FeatureConfig(as_of=dt.date.fromisoformat(as_of))
    counts = [merge_feature_table(spark, src, tables[0], cfg).first().row_count, merge_history_table(spark, *tables).first().row_count]
    return tables, counts, found


def test_merges_equal_a_rebuild_and_touch_only_what_changed(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    merge(spark, str(tmp_path), src, as_of="2024-09-01")
    (full, history), _, _ = merge(spark, str(tmp_path), src)
    assert merge(spark, str(tmp_path), src)[2] == [0, 0]

    # Changes made up for this test: one wage line, one batch, one shopper, and a delivery without its labels.
    stored = full.read()
    a, b, c, d = stored.where("shopper_id IS NOT NULL AND batch_id IS NOT NULL").orderBy("order_delivery_id").dropDuplicates(["order_delivery_id"]).limit(4).collect()
    changes = {
        "wages": F.when(F.col("order_delivery_id") == a.order_delivery_id, F.col("amt_wages_total") + 1000),
        "batches": F.when(F.col("batch_id") == b.batch_id, F.lit(123.0)),
        "drivers": F.when(F.col("id") == c.shopper_id, F.lit(0.123)),
    }
    columns = {"wages": "amt_wages_total", "batches": "picking_time_buffer", "drivers": "reliability_score"}
    new = {t: src.table(t).withColumn(columns[t], F.coalesce(change, columns[t])) for t, change in changes.items()}
    new["fraud_labels"] = src.fraud_labels.where(F.col("order_delivery_id") != d.order_delivery_id)
    src = Sources(spark, src.root, new)
    _, counts, found = merge(spark, str(tmp_path), src)
    expected = stored.where((F.col("order_delivery_id").isin(a.order_delivery_id, d.order_delivery_id))
                            | (F.col("batch_id") == b.batch_id) | (F.col("shopper_id") == c.shopper_id))
    assert found[0] == expected.select("order_delivery_id").distinct().count()
    assert found[0] <= found[1] < full.read().select("order_delivery_id").distinct().count()
    rebuilt = fraud_training_table_full(src, FeatureConfig(as_of=dt.date.fromisoformat(AS_OF)))
    assert same_rows(full.read(), rebuilt) and same_rows(history.read(), shopper_history_table(rebuilt))
    assert counts == [full.read().count(), history.read().count()]

    nothing = Sources(spark, src.root, {"fraud_labels": src.fraud_labels.limit(0)})
    cfg = FeatureConfig(as_of=dt.date.fromisoformat(AS_OF))
    assert merge_feature_table(spark, nothing, full, cfg).first().row_count == 0 and full.read() is None


def test_refresh_writes_three_committed_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = {r.table_name: r.row_count for r in jobs.fraud_feature_refresh(spark, root, str(tmp_path), as_of="2025-01-01", negative_cap=50).collect()}
    store = TableStore(spark, str(tmp_path))
    assert out["fraud_training_table_full"] == jobs.fraud_training_table_full(spark, root, as_of="2025-01-01").count()
    assert out["fraud_training_table"] == store.read("fraud_training_table").count()
    assert out["shopper_history_table"] == store.read("shopper_history_table").count()
    # A rerun with the same parameters ends with the same tables.
    again = {r.table_name: r.row_count for r in jobs.fraud_feature_refresh(spark, root, str(tmp_path), as_of="2025-01-01", negative_cap=50).collect()}
    assert again == out
