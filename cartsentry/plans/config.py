"""Parameters of the fraud feature jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Raw fraud vectors admitted into training, and the training class each one maps to when the
# label says fraud (is_fraud = 1). A non-fraud label (is_fraud = 0) is always class 'non-fraud';
# a fraud label whose raw vector is 'non-fraud' has no class (NULL).
FRAUD_VECTOR_CLASSES: dict[str, str | None] = {
    "time_and_distance": "time_and_distance",
    "distance_abuse": "time_and_distance",
    "pre_checkout_unassign_full": "pre_checkout_unassign",
    "pre_checkout_unassign_partial": "pre_checkout_unassign",
    "post_checkout_unassign_full": "post_checkout_unassign",
    "post_checkout_unassign_partial": "post_checkout_unassign",
    "overspend": "overspend",
    "oos_partial": "oos",
    "oos_full": "oos",
    "oos_cancellation_abuse": "oos",
    "earnings_abuse_bumps": "earnings_abuse_bumps",
    "non-fraud": None,
}
NON_FRAUD = "non-fraud"
SIZING_SOURCE = "sizing_hist"

# Fraud classes counted in a shopper's history, in output order.
HISTORY_FRAUD_CLASSES = (
    "pre_checkout_unassign", "time_and_distance", "post_checkout_unassign", "overspend",
    "earnings_abuse_bumps", "oos",
)

# Per-delivery measures whose trailing means form a shopper's behaviour history:
# (output stem, input column), in output order.
HISTORY_MEANS = (
    ("avg_refund_ratio", "refunded_item_ratio"),
    ("avg_picking_time_per_item", "picking_time_per_item_minutes"),
    ("avg_overspend_ratio", "overspend_ratio"),
    ("avg_refund_impact", "refund_impact"),
    ("avg_batch_picking_to_delivery_ratio", "batch_picking_to_delivery_ratio"),
    ("avg_tip_change_ratio", "tip_change_ratio"),
    ("avg_batch_avg_picking_time_per_item", "batch_avg_picking_time_per_item"),
    ("avg_delivery_time_deviation", "delivery_time_deviation"),
    ("avg_delivery_time_ratio", "delivery_time_ratio"),
    ("avg_successful_swipe_ratio", "successful_swipe_ratio"),
    ("avg_declined_swipe_ratio", "declined_swipe_ratio"),
    ("avg_found_item_ratio", "found_item_ratio"),
    ("avg_replaced_item_ratio", "replaced_item_ratio"),
    ("avg_driving_distance_miles", "driving_distance_miles"),
    ("avg_delta_actual_vs_predicted_mileage", "delta_actual_vs_predicted_mileage"),
)
HISTORY_MEASURES = tuple(c for _, c in HISTORY_MEANS)


@dataclass(frozen=True)
class FeatureConfig:
    """Run parameters. ``as_of`` fixes the recency window so that a rerun is repeatable."""

    as_of: dt.date = field(default_factory=dt.date.today)
    months: int = 18
    whitelabel_id: int = 1
    data_source: str = SIZING_SOURCE
    negative_cap: int | None = 20000
    seed: int = 42

    def uncapped(self) -> "FeatureConfig":
        return FeatureConfig(self.as_of, self.months, self.whitelabel_id, self.data_source, None, self.seed)
