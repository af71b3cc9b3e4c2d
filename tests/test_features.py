"""Hand-worked feature cases. All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cartsentry.plans.deliveries import (delivery_charge_features, delivery_item_features, delivery_time_features,
                                         delivery_tip_features, recent_whitelabel_deliveries)
from cartsentry.plans.labels import fraud_label_classes
from cartsentry.plans.side_tables import anomaly_signal_features, batch_features, swipe_features, wage_features
from rows import source

T = dt.datetime


def test_charge_and_tip_ratios(spark):
    d = source(spark, "deliveries", [
        dict(order_delivery_id=1, initial_charge_amt=0.0, final_charge_amt=0.0, initial_tip_amt=0.0, tip_amt=0.0),
        dict(order_delivery_id=2, initial_charge_amt=0.0, final_charge_amt=5.0, initial_tip_amt=4.0, tip_amt=2.0),
        dict(order_delivery_id=3, initial_charge_amt=100.0, final_charge_amt=120.0),
        dict(order_delivery_id=4, initial_charge_amt=100.0, final_charge_amt=112.0,
             cpg_delivery_promotion_discount_amt=-2.0, delivery_promotion_discount_amt=3.0, deal_discount_amt=1.0),
    ])
    c = {r.order_delivery_id: r for r in delivery_charge_features(d).collect()}
    assert c[1].overspend_ratio == 0.0 and c[2].overspend_ratio is None and abs(c[3].overspend_ratio - 0.2) < 1e-12
    assert c[1].discount_effectiveness_ratio == 0.0
    assert (c[4].cpg_delivery_promotion_discount_amt, c[4].total_discount_amt, c[4].discount_effectiveness_ratio) == (2.0, 6.0, 0.5)
    t = {r.order_delivery_id: r for r in delivery_tip_features(d).collect()}
    assert t[1].tip_change_ratio is None and t[2].tip_change_ratio == -0.5


def test_item_ratio_is_fractional(spark):
    d = source(spark, "deliveries", [dict(order_delivery_id=1, num_items=4, num_refunded_items=1, final_charge_amt=80.0),
                                     dict(order_delivery_id=2, num_items=0, num_refunded_items=0, final_charge_amt=8.0)])
    r = {x.order_delivery_id: x for x in delivery_item_features(d).collect()}
    assert (r[1].refunded_item_ratio, r[1].refund_impact) == (0.25, 5.0)
    assert r[2].refunded_item_ratio is None and r[2].refund_impact is None


def test_cancellation_time(spark):
    d = source(spark, "deliveries", [
        dict(order_delivery_id=1, delivery_created_date_time_utc=T(2024, 1, 1)),
        dict(order_delivery_id=2, delivery_created_date_time_utc=T(2024, 1, 1), delivery_canceled_date_time_utc=T(2024, 1, 1, 1)),
        dict(order_delivery_id=3, delivery_created_date_time_utc=T(2024, 1, 1), delivery_started_date_time_utc=T(2024, 1, 1, 0, 30),
             delivery_canceled_date_time_utc=T(2024, 1, 1, 0, 10)),
    ])
    r = {x.order_delivery_id: x.delivery_canceled_time for x in delivery_time_features(d).collect()}
    assert r == {1: 0, 2: None, 3: -20}


def test_label_classes(spark):
    rows = [(1, 0, "sizing_hist", None, None), (2, 0, "sizing_hist", "overspend", None),
            (3, 1, "sizing_hist", "non-fraud", None), (4, 1, "sizing_hist", "oos_full", None),
            (5, 1, "sizing_hist", "other", None), (6, 2, "sizing_hist", "overspend", None),
            (7, 1, "sizing_hist", "OVERSPEND", None), (8, 1, "sizing_hist", "overspend ", None),
            (4, 1, "sizing_hist", "oos_full", None)]
    labels = spark.createDataFrame(rows, "order_delivery_id bigint, is_fraud int, data_source string, "
                                         "fraud_vector string, label_created_at_datetime_pt timestamp_ntz")
    got = {r.order_delivery_id: r.fraud_class for r in fraud_label_classes(labels).collect()}
    assert got == {2: "non-fraud", 3: None, 4: "oos"}
    assert fraud_label_classes(labels).count() == 3


def test_recency_cutoff(spark):
    d = source(spark, "deliveries", [
        dict(order_delivery_id=1, whitelabel_id=1, delivery_created_date_time_utc=T(2023, 2, 27, 23, 59, 59)),
        dict(order_delivery_id=2, whitelabel_id=1, delivery_created_date_time_utc=T(2023, 2, 28)),
        dict(order_delivery_id=3, whitelabel_id=1, delivery_created_date_time_utc=T(2024, 9, 1)),
        dict(order_delivery_id=4, whitelabel_id=2, delivery_created_date_time_utc=T(2024, 9, 1)),
        dict(order_delivery_id=3, whitelabel_id=1, delivery_created_date_time_utc=T(2024, 9, 1)),
    ])
    kept = [r.order_delivery_id for r in recent_whitelabel_deliveries(d, dt.date(2024, 8, 31)).collect()]
    assert sorted(kept) == [2, 3, 3]


def test_batch_item_total_counts_repeated_rows(spark):
    b = source(spark, "batches", [dict(batch_id=10, batch_type="single"), dict(batch_id=11)])
    p = source(spark, "picking_sets", [dict(id=10, created_at=T(2024, 1, 1), picking_started_at=T(2024, 1, 1, 10),
                                            picking_completed_at=T(2024, 1, 1, 10, 30))])
    d = source(spark, "deliveries", [dict(order_delivery_id=1, batch_id=10, num_items=4),
                                     dict(order_delivery_id=2, batch_id=10, num_items=6)])
    r = {x.batch_id: x for x in batch_features(b, p, d).collect()}
    assert r[10].batch_avg_picking_time_per_item == 3.0
    assert r[11].batch_average_delivery_speed == 0.0 and r[11].is_warehouse_location_similar == 0
    assert r[11].batch_actual_delivery_time is None
    doubled = batch_features(b.unionByName(b.where("batch_id = 10")), p, d).collect()
    assert [x.batch_avg_picking_time_per_item for x in doubled if x.batch_id == 10] == [1.5]


def test_wage_shares(spark):
    w = source(spark, "wages", [dict(wage_line_id=1, order_delivery_id=1, wage_type="base",
                                     amt_delivered_wages_total=1.0, amt_wages_total=2.0),
                                dict(wage_line_id=2, order_delivery_id=1, wage_type="base",
                                     amt_delivered_wages_total=9.0, amt_wages_total=10.0)])
    r = wage_features(w).first()
    assert abs(r.delivered_to_total_wages_ratio - 10 / 12) < 1e-12
    assert r.cancellation_to_completion_ratio is None and r.total_amt_deactivated_wages_total is None


def test_swipe_ratios_and_gaps(spark):
    first = T(2024, 1, 1, 23, 59, 59)
    rows = [dict(order_delivery_id=1, shopper_id=7, batch_id=3, num_swipes=4, num_successful_swipes=3, num_declined_swipes=1,
                 latest_swipe_amount=10.0, amt_successful_swipe_total=40.0, amt_declined_swipe_total=10.0,
                 first_swipe_datetime_pt=first, latest_swipe_datetime_pt=T(2024, 1, 2, 0, 1)),
            dict(order_delivery_id=2, num_swipes=0, num_successful_swipes=0, num_declined_swipes=0, amt_successful_swipe_total=0.0,
                 amt_declined_swipe_total=5.0)]
    got = sorted(tuple(r) for r in swipe_features(source(spark, "pos_swipes", rows + rows[:1])).collect())
    assert got == [(1, 7, 3, 0.75, 0.25, -30.0, 0.25, 2), (2, None, None, None, None, None, None, None)]


def test_anomaly_signals_in_minutes(spark):
    rows = [dict(order_delivery_id=1, shopper_id=7, picking_time_per_item_seconds=90.0, delivery_time_seconds=1800.0, tip_delta=-1.0),
            dict(order_delivery_id=1, shopper_id=None, found_item_ratio=0.5)]
    got = {r.shopper_id: r for r in anomaly_signal_features(source(spark, "anomaly_features", rows + rows)).collect()}
    assert len(got) == 2 and got[None].found_item_ratio == 0.5 and got[None].delivery_time_minutes is None
    assert (got[7].picking_time_per_item_minutes, got[7].delivery_time_minutes, got[7].tip_delta) == (1.5, 30.0, -1.0)
