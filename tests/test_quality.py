"""Schema checks fail on missing or mistyped columns; quarantine splits labels into two tables."""

import pytest
from pyspark.sql import functions as F

from cartsentry import jobs
from cartsentry.sources import SchemaError, Sources, TableStore, check_sources, schema_report


def test_schema_report_flags_missing_wrong_and_extra(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    frames = src.frames()
    frames["drivers"] = frames["drivers"].drop("percentile_rank").withColumn("extra", F.lit(1))
    frames["wages"] = frames["wages"].withColumn("has_return_bump", F.col("has_return_bump").cast("string"))
    report = {(r.table_name, r.column_name): r.status for r in schema_report(spark, frames).collect()}
    assert report[("drivers", "percentile_rank")] == "missing"
    assert report[("drivers", "extra")] == "extra"
    assert report[("wages", "has_return_bump")] == "wrong_type"
    assert report[("deliveries", "order_delivery_id")] == "ok"
    with pytest.raises(SchemaError):
        check_sources(frames)
    check_sources(src.frames())


def test_quarantine_writes_admitted_and_rejected_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    rows = jobs.store_label_quarantine(spark, root, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    admitted, rejected = store.read("admitted_labels"), store.read("quarantined_labels")
    total = spark.read.parquet(f"{root}/fraud_labels.parquet").count()
    assert rows.count() == total == admitted.count() + rejected.count()
    assert "reason" not in admitted.columns
    assert rejected.where(F.col("reason") == "admitted").count() == 0
