"""Physical plans of the main jobs stay JVM-side and fully partitioned."""

import contextlib
import io

import pytest

from cartsentry import jobs

MAIN_JOBS = [
    "fraud_training_table_full", "fraud_training_table", "delivery_scoring_features",
    "shopper_history_table", "shopper_label_history", "history_label_leakage_audit",
    "customer_orders_calendar_horizons", "user_events_multi_horizon", "random_rank_per_status",
    "order_status_capped_sample", "batch_features", "labelled_deliveries",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition", "TakeOrderedAndProject"]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_plan_has_no_single_task_or_python_step(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_recency_and_label_filters_reach_the_scan(spark, data_dir):
    plan = physical_plan(jobs.labelled_deliveries(spark, f"{data_dir}/sf0.001", as_of="2025-01-01"))
    assert "GreaterThanOrEqual(delivery_created_date_time_utc" in plan
    assert "EqualTo(whitelabel_id,1)" in plan
    assert "EqualTo(data_source,sizing_hist)" in plan


def test_item_scan_reads_two_columns(spark, data_dir):
    plan = physical_plan(jobs.order_item_totals(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_delivery_id:bigint,price:double>" in plan
