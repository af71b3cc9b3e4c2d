"""The feature tables, the shopper history and their reports over one small hand-worked marketplace.

All rows are made up for these tests. Shopper 7 makes deliveries 1 to 3 and 7, shopper 8 takes over
delivery 2, and nobody paid for delivery 4. Delivery 3 was relabelled, 7 has no label that counts, 5
belongs to another tenant and 6 is too old. Some rows are repeated.
"""

import datetime as dt

import pytest
from rows import source

from cartsentry.plans import history, labels, reports, training
from cartsentry.plans.config import FeatureConfig
from cartsentry.plans.deliveries import labelled_deliveries
from cartsentry.sources import Sources

T = dt.datetime
CONFIG = FeatureConfig(as_of=dt.date(2024, 6, 1))


@pytest.fixture(scope="module")
def src(spark):
    def delivery(i, created, region, tenant=1, **more):
        return dict(order_delivery_id=i, delivery_created_date_time_utc=created, region_id=region, whitelabel_id=tenant, **more)

    def label(i, fraud, vector, at=T(2024, 3, 1), by="sizing_hist"):
        return dict(order_delivery_id=i, is_fraud=fraud, fraud_vector=vector, data_source=by, label_created_at_datetime_pt=at)

    first = delivery(1, T(2024, 1, 1, 10), 101, batch_id=10, num_items=4, num_refunded_items=1)
    tables = {
        "deliveries": [first, first, delivery(2, T(2024, 1, 5, 10), 101, batch_id=10, num_items=6, num_refunded_items=3),
                       delivery(3, T(2024, 2, 10, 10), 102, num_items=0), delivery(4, T(2024, 2, 11), 102),
                       delivery(5, T(2024, 2, 11), 102, tenant=2), delivery(6, T(2022, 11, 30, 23), 102), delivery(7, T(2024, 2, 20), 102)],
        "fraud_labels": [label(1, 1, "overspend", T(2024, 1, 6, 10)), label(1, 1, "overspend", T(2024, 1, 6, 10)),
                         label(2, 0, "non-fraud"), label(3, 1, "oos_full"), label(3, 0, "non-fraud"), label(4, 0, "overspend"),
                         label(5, 1, "overspend"), label(6, 1, "overspend"), label(7, 1, "overspend", by="elsewhere")],
        "batches": [dict(batch_id=10, picking_time_buffer=3.0)],
        "picking_sets": [dict(id=10, created_at=T(2024, 1, 1), picking_started_at=T(2024, 1, 1, 9), picking_completed_at=T(2024, 1, 1, 9, 28))],
        "order_items": [dict(order_item_id=i, order_delivery_id=1, product_id=1, price=p) for i, p in enumerate((1.5, 2.5, None))],
        "anomaly_features": [dict(order_delivery_id=1, picking_time_per_item_seconds=120.0)] * 2,
        "pos_swipes": [dict(order_delivery_id=i, shopper_id=s, num_swipes=n, num_successful_swipes=1, num_declined_swipes=n - 1)
                       for i, s, n in ((1, 7, 2), (1, 7, 2), (2, 7, 1), (2, 8, 1), (3, 7, 1), (7, 7, 1))],
        "drivers": [dict(id=7, experienced_shopper=True, has_vehicle=True, has_active_card=False)],
        "wages": [dict(wage_line_id=i, order_delivery_id=1, wage_type="base", amt_wages_total=t, amt_delivered_wages_total=d)
                  for i, (t, d) in enumerate(((2.0, 1.0), (10.0, 9.0)))],
    }
    return Sources(spark, "none", {name: source(spark, name, rows) for name, rows in tables.items()})


@pytest.fixture(scope="module")
def table(src):
    return training.fraud_training_table_full(src, CONFIG).cache()


def keyed(rows, *keys):
    out = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows.collect()}
    assert len(out) == rows.count()
    return out


ROWS = [(1, 7, "overspend"), (2, 7, "non-fraud"), (2, 8, "non-fraud"), (3, 7, "non-fraud"), (3, 7, "oos"), (4, None, "non-fraud")]


def test_full_table(table):
    rows = keyed(table, "order_delivery_id", "shopper_id", "fraud_vector")
    assert sorted(rows, key=str) == sorted(ROWS, key=str) and len(table.columns) == 79
    r = rows[ROWS[0]]
    assert (r.refunded_item_ratio, r.total_price, r.picking_time_per_item_minutes, r.picking_time_buffer) == (0.25, 4.0, 2.0, 3.0)
    assert r.delivered_to_total_wages_ratio == 10 / 12 and r.successful_swipe_ratio == 0.5 and r.has_active_card is False
    # The repeated delivery row counts twice among the batch's items.
    assert r.batch_avg_picking_time_per_item == 28 / 14
    r = rows[ROWS[-1]]
    assert r.total_price is r.picking_time_buffer is r.has_vehicle is None


def test_capped_table_keeps_fraud_and_few_others(src, table):
    capped = training.fraud_training_table(src, FeatureConfig(as_of=CONFIG.as_of, negative_cap=1))
    fraud = "fraud_vector != 'non-fraud'"
    assert sorted(capped.where(fraud).collect()) == sorted(table.where(fraud).collect())
    others = capped.where("fraud_vector = 'non-fraud'")
    assert others.select("order_delivery_id").distinct().count() == 1 and others.exceptAll(table).count() == 0


def test_labelled_and_scored_deliveries(src):
    paired = labelled_deliveries(src.deliveries, src.fraud_labels.where(labels.is_candidate()), CONFIG.as_of)
    assert sorted((r.order_delivery_id, r.fraud_vector) for r in paired.collect()) == [
        (1, "overspend"), (2, "non-fraud"), (3, "non-fraud"), (3, "oos"), (4, "non-fraud")]
    scored = training.delivery_scoring_features(src, CONFIG)
    assert len(scored.columns) == 77
    assert sorted(((r.order_delivery_id, r.shopper_id) for r in scored.collect()), key=str) == [
        (1, 7), (2, 7), (2, 8), (3, 7), (4, None), (7, 7)]


def test_shopper_history(table):
    behaviour = keyed(history.shopper_behaviour_history(table), "order_delivery_id", "shopper_id")
    cases = keyed(history.shopper_label_history(table), "order_delivery_id", "shopper_id")
    assert len(behaviour) == len(cases) == 5
    assert (behaviour[2, 7].num_orders_7_days, behaviour[2, 7].avg_refund_ratio_7_days, cases[2, 7].num_overspend_cases_7_days) == (1, 0.25, 1)
    # Delivery 3 has two rows, and each of them pairs with every earlier row.
    assert (behaviour[3, 7].num_orders_28_days, behaviour[3, 7].num_orders_84_days) == (0, 4)
    assert behaviour[3, 7].avg_refund_ratio_84_days == 0.375 and behaviour[3, 7].avg_refund_ratio_28_days is None
    assert (cases[3, 7].num_fraud_cases_84_days, cases[3, 7].num_oos_cases_84_days) == (2, 0)
    for group in ((1, 7), (2, 8), (4, None)):
        assert behaviour[group].num_orders_18_months == cases[group].num_fraud_cases_18_months == 0

    # History is attached by delivery, so both rows of delivery 2 get that of either shopper. Each row is given
    # twice here: the result holds it once, but counts every pair of copies.
    whole = history.shopper_history_table(table.unionByName(table))
    assert len(whole.columns) == 79 + 115
    found = sorted((r.order_delivery_id, r.shopper_id or 0, r.num_orders_84_days) for r in whole.collect())
    assert [f for f in found if f[0] != 3] == [(1, 7, 0), (2, 7, 0), (2, 7, 2 * 2), (2, 8, 0), (2, 8, 2 * 2), (4, 0, 0)]


def test_history_for_scoring_and_audits(src, table):
    scored = keyed(history.scoring_history(table, training.delivery_scoring_features(src, CONFIG)), "order_delivery_id", "shopper_id")
    assert (scored[7, 7].num_orders_28_days, scored[7, 7].num_oos_cases_28_days, scored[7, 7].num_orders_84_days) == (2, 1, 4)
    audit = keyed(history.history_label_leakage_audit(table), "order_delivery_id", "shopper_id")
    late = {g: (r.num_fraud_cases_18_months, r.num_late_labelled_fraud_cases, r.late_share) for g, r in audit.items()}
    assert late == {(1, 7): (0, 0, None), (2, 7): (1, 1, 1.0), (2, 8): (0, 0, None), (3, 7): (2, 0, 0.0), (4, None): (0, 0, None)}
    cover = keyed(history.history_coverage_by_horizon(table), "horizon")
    assert tuple(cover["7_days"])[1:] == (6, 1, 1 / 6, 1 / 6) and tuple(cover["84_days"])[1:] == (6, 3, 0.5, 5 / 6)


def test_label_reports(src):
    classes = labels.fraud_label_classes(src.fraud_labels)
    conflict, = labels.label_conflicts(classes).collect()
    assert (conflict.order_delivery_id, conflict.label_rows, conflict.classes) == (3, 2, ["non-fraud", "oos"])
    # 10:00 Pacific is 18:00 UTC: five days and eight hours after the delivery. Two more deliveries were overspent.
    latency = keyed(labels.label_latency_by_class(classes, src.deliveries), "fraud_class")["overspend"]
    assert latency.pairs == 3 and abs(latency.min_days - (5 + 8 / 24)) < 1e-9 and latency.share_over_30_days == 1 / 3


def test_reports_over_the_full_table(src, table):
    balance = {r.fraud_vector: tuple(r)[1:] for r in reports.fraud_class_balance(table).collect()}
    assert balance == {"overspend": (1, 1, 1, 1 / 6), "oos": (1, 1, 1, 1 / 6), "non-fraud": (4, 3, 2, 4 / 6)}
    rates = {tuple(r) for r in reports.region_month_fraud_rates(table).collect()}
    assert rates == {(101, dt.date(2024, 1, 1), 2, 1, 0.5), (102, dt.date(2024, 2, 1), 2, 1, 0.5)}
    shoppers = {r.shopper_id: tuple(r)[1:] for r in reports.shopper_fraud_case_summary(table).collect()}
    assert shoppers == {7: (3, 2, T(2024, 1, 1, 10), T(2024, 2, 10, 10), T(2024, 1, 1, 10), ["oos", "overspend"]),
                        8: (1, 0, T(2024, 1, 5, 10), T(2024, 1, 5, 10), None, [])}
    nulls = keyed(reports.feature_null_rates(table), "column_name", "fraud_vector")
    assert tuple(nulls["shopper_id", "ALL"])[2:] == (6, 1, 1 / 6) and tuple(nulls["shopper_id", "non-fraud"])[2:] == (4, 1, 0.25)
    repeats = {tuple(r) for r in reports.duplicate_delivery_audit(table).collect()}
    assert repeats == {(2, 2, 1, 1, 1, 1, 2), (3, 2, 2, 1, 1, 1, 1)}
    means = keyed(reports.monthly_feature_means(table), "month", "feature")
    assert tuple(means[dt.date(2024, 1, 1), "refunded_item_ratio"])[2:] == (3, 1.25 / 3)
    assert tuple(means[dt.date(2024, 2, 1), "refunded_item_ratio"])[2:] == (0, None)
    drivers = {tuple(r) for r in reports.driver_attribute_fraud_rates(table).collect()}
    assert drivers == {(True, True, False, 4, 2, 0.5, 1), (None, None, None, 2, 0, 0.0, 1)}


def test_tasks_that_join_side_rows_grow_with_the_deliveries(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    usual = training.fraud_training_table_full(Sources(spark, root), FeatureConfig(as_of=dt.date(2025, 1, 1)))
    monkeypatch.setattr(training, "DELIVERIES_PER_TASK", 10)
    spread = training.fraud_training_table_full(Sources(spark, root), FeatureConfig(as_of=dt.date(2025, 1, 1)))
    tasks = spark.read.parquet(f"{root}/deliveries.parquet").count() // 10
    assert f", {tasks}), REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, usual.collect()))


def test_blocks_of_large_tables_are_reduced_before_the_task_that_joins_them(spark, data_dir, monkeypatch):
    src, cfg = Sources(spark, f"{data_dir}/sf0.001"), FeatureConfig(as_of=dt.date(2025, 1, 1))
    monkeypatch.setattr(training, "DELIVERIES_PER_TASK", 10)
    for base in (training.labelled_base(src, cfg), None):
        for name, (rows, _) in training.side_blocks(src, base).items():
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert name == "drivers" or not any(step in plan for step in ("Aggregate", "Join", "Sort")), name
