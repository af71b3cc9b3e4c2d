"""Column layouts of the nine operational sources the fraud feature jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected columns and Spark types of each source, in the order the exports deliver them.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "deliveries": [
        ("order_delivery_id", "bigint"), ("batch_id", "bigint"), ("region_id", "bigint"),
        ("whitelabel_id", "bigint"),
        ("delivery_created_date_time_utc", "timestamp_ntz"),
        ("order_placed_date_time_utc", "timestamp_ntz"),
        ("planned_delivery_start_date_time_utc", "timestamp_ntz"),
        ("planned_delivery_end_date_time_utc", "timestamp_ntz"),
        ("delivery_started_date_time_utc", "timestamp_ntz"),
        ("delivered_date_time_utc", "timestamp_ntz"),
        ("delivery_canceled_date_time_utc", "timestamp_ntz"),
        ("window_starts_date_time_utc", "timestamp_ntz"),
        ("window_ends_date_time_utc", "timestamp_ntz"),
        ("distance_from_home", "double"), ("initial_charge_amt", "double"),
        ("final_charge_amt", "double"), ("total_charged_amt", "double"),
        ("final_retailer_total_amt", "double"), ("admin_refund_amt", "double"),
        ("cpg_delivery_promotion_discount_amt", "double"),
        ("delivery_promotion_discount_amt", "double"), ("deal_discount_amt", "double"),
        ("initial_tip_amt", "double"), ("tip_amt", "double"),
        ("num_items", "bigint"), ("num_refunded_items", "bigint"), ("num_delivered_items", "bigint"),
        ("delivery_type", "string"), ("delivery_state", "string"), ("fulfillment_method", "string"),
        ("is_unattended", "boolean"),
    ],
    "fraud_labels": [
        ("order_delivery_id", "bigint"), ("is_fraud", "int"), ("data_source", "string"),
        ("fraud_vector", "string"), ("label_created_at_datetime_pt", "timestamp_ntz"),
    ],
    "batches": [
        ("batch_id", "bigint"), ("batch_type", "string"), ("estimated_wage_cents", "bigint"),
        ("delivery_actual_distance", "double"), ("delivery_offered_distance_miles", "double"),
        ("driving_actual_distance", "double"), ("driving_offered_distance_miles", "double"),
        ("picking_time_buffer", "double"), ("picking_effort_mpi", "double"),
    ],
    "picking_sets": [
        ("id", "bigint"), ("warehouse_location_id", "bigint"),
        ("suggested_warehouse_location_id", "bigint"),
        ("created_at", "timestamp_ntz"), ("delivery_acknowledged_at", "timestamp_ntz"),
        ("planned_picking_started_at", "timestamp_ntz"), ("picking_started_at", "timestamp_ntz"),
        ("picking_completed_at", "timestamp_ntz"), ("planned_delivery_started_at", "timestamp_ntz"),
        ("planned_delivery_completed_at", "timestamp_ntz"), ("delivery_started_at", "timestamp_ntz"),
        ("delivery_completed_at", "timestamp_ntz"),
    ],
    "order_items": [
        ("order_item_id", "bigint"), ("order_delivery_id", "bigint"), ("product_id", "bigint"),
        ("quantity", "double"), ("price", "double"), ("item_status", "string"),
        ("shopper_note", "string"),
    ],
    "anomaly_features": [
        ("order_delivery_id", "bigint"), ("shopper_id", "bigint"),
        ("delta_actual_vs_predicted_mileage", "double"), ("picking_time_per_item_seconds", "double"),
        ("tip_delta", "double"), ("delivery_time_seconds", "double"), ("found_item_ratio", "double"),
        ("replaced_item_ratio", "double"), ("driving_distance_miles", "double"),
        ("batch_actual_mileage", "double"),
    ],
    "pos_swipes": [
        ("order_delivery_id", "bigint"), ("shopper_id", "bigint"), ("batch_id", "bigint"),
        ("num_swipes", "bigint"), ("num_successful_swipes", "bigint"),
        ("num_declined_swipes", "bigint"), ("latest_swipe_amount", "double"),
        ("amt_successful_swipe_total", "double"), ("amt_declined_swipe_total", "double"),
        ("first_swipe_datetime_pt", "timestamp_ntz"), ("latest_swipe_datetime_pt", "timestamp_ntz"),
    ],
    "drivers": [
        ("id", "bigint"), ("reliability_score", "double"), ("experienced_shopper", "boolean"),
        ("driver_delivery_multiple", "double"), ("has_vehicle", "boolean"),
        ("has_active_card", "boolean"), ("percentile_rank", "double"),
    ],
    "wages": [
        ("wage_line_id", "bigint"), ("order_delivery_id", "bigint"), ("wage_type", "string"),
        ("amt_wages_total", "double"), ("amt_delivered_wages_total", "double"),
        ("amt_deactivated_wages_total", "double"), ("amt_wages_shopper_bump", "double"),
        ("amt_wages_tip", "double"), ("amt_wages_other", "double"), ("has_return_bump", "int"),
    ],
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


class SchemaError(ValueError):
    """A source lacks a required column or delivers it with another type."""


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) in the union of expected and found columns.

    ``status`` is ``ok``, ``missing``, ``wrong_type`` or ``extra``. Only schemas are read (file
    footers), never rows, so the report is cheap at any data size.
    """
    rows = []
    for table in SOURCE_TABLES:
        expected = dict(SOURCE_SCHEMAS[table])
        found = {f.name: _type_name(f.dataType) for f in frames[table].schema.fields} if table in frames else {}
        for name in list(expected) + [c for c in found if c not in expected]:
            exp, got = expected.get(name), found.get(name)
            if exp is None:
                status = "extra"
            elif got is None:
                status = "missing"
            elif got != exp:
                status = "wrong_type"
            else:
                status = "ok"
            rows.append((table, name, exp, got, status))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def check_sources(frames: dict[str, DataFrame], tables=SOURCE_TABLES) -> None:
    """Raises :class:`SchemaError` listing every missing or mistyped column of ``tables``."""
    problems = []
    for table in tables:
        if table not in frames:
            problems.append(f"{table}: table missing")
            continue
        found = {f.name: _type_name(f.dataType) for f in frames[table].schema.fields}
        for name, exp in SOURCE_SCHEMAS[table]:
            if name not in found:
                problems.append(f"{table}.{name}: missing")
            elif found[name] != exp:
                problems.append(f"{table}.{name}: expected {exp}, found {found[name]}")
    if problems:
        raise SchemaError("; ".join(problems))
