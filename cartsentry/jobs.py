"""Runnable jobs: one function per published query, each reading sources from a folder.

Every function takes ``(spark, root, **parameters)`` where ``root`` holds one Parquet file per
source table (``{root}/deliveries.parquet`` and so on) and returns a lazy DataFrame. Jobs that
store tables take an output folder as well.

``as_of`` (the run date of the 18-month recency window) may be given as a date or an ISO
string and defaults to today. Pass the same date to repeat an earlier run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.plans import history as hist
from cartsentry.plans import labels as lab
from cartsentry.plans import orders as ords
from cartsentry.plans import models, quality, reports, side_tables, signals, training
from cartsentry.plans import deliveries as dlv
from cartsentry.plans.config import FeatureConfig
from cartsentry.session import cut_lineage
from cartsentry.sources import Sources, SchemaError, schema_report


def resolve_as_of(as_of=None) -> dt.date:
    if as_of is None:
        return dt.date.today()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def _config(as_of=None, negative_cap: int | None = 20000, seed: int = 42) -> FeatureConfig:
    return FeatureConfig(as_of=resolve_as_of(as_of), negative_cap=negative_cap, seed=seed)


# Labels -----------------------------------------------------------------------------------

def fraud_label_classes(spark: SparkSession, root: str) -> DataFrame:
    return lab.fraud_label_classes(Sources(spark, root).fraud_labels)


def sampled_fraud_labels(spark: SparkSession, root: str, negative_cap: int = 20000, seed: int = 42) -> DataFrame:
    return lab.sampled_fraud_labels(Sources(spark, root).fraud_labels, negative_cap, seed)


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return lab.label_quarantine(src.fraud_labels, src.deliveries)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return lab.label_conflicts(lab.fraud_label_classes(Sources(spark, root).fraud_labels))


def label_latency_by_class(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return lab.label_latency_by_class(lab.fraud_label_classes(src.fraud_labels), src.deliveries)


def label_filter_funnel(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    return lab.label_filter_funnel(src.fraud_labels, src.deliveries, resolve_as_of(as_of))


# Delivery features --------------------------------------------------------------------------

def recent_whitelabel_deliveries(spark: SparkSession, root: str, as_of=None, months: int = 18,
                                 whitelabel_id: int = 1) -> DataFrame:
    src = Sources(spark, root)
    return dlv.recent_whitelabel_deliveries(src.deliveries, resolve_as_of(as_of), months, whitelabel_id)


def delivery_time_features(spark: SparkSession, root: str) -> DataFrame:
    return dlv.delivery_time_features(Sources(spark, root).deliveries)


def delivery_charge_features(spark: SparkSession, root: str) -> DataFrame:
    return dlv.delivery_charge_features(Sources(spark, root).deliveries)


def delivery_tip_features(spark: SparkSession, root: str) -> DataFrame:
    return dlv.delivery_tip_features(Sources(spark, root).deliveries)


def delivery_item_features(spark: SparkSession, root: str) -> DataFrame:
    return dlv.delivery_item_features(Sources(spark, root).deliveries)


def labelled_deliveries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    return dlv.labelled_deliveries(src.deliveries, src.fraud_labels.where(lab.is_candidate()),
                                   resolve_as_of(as_of))


# Side tables ------------------------------------------------------------------------------

def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return side_tables.order_item_totals(Sources(spark, root).order_items)


def wage_features(spark: SparkSession, root: str) -> DataFrame:
    return side_tables.wage_features(Sources(spark, root).wages)


def batch_features(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return side_tables.batch_features(src.batches, src.picking_sets, src.deliveries)


def anomaly_signal_features(spark: SparkSession, root: str) -> DataFrame:
    return side_tables.anomaly_signal_features(Sources(spark, root).anomaly_features)


def swipe_features(spark: SparkSession, root: str) -> DataFrame:
    return side_tables.swipe_features(Sources(spark, root).pos_swipes)


def driver_attributes(spark: SparkSession, root: str) -> DataFrame:
    return side_tables.driver_attributes(Sources(spark, root).drivers)


# Feature tables -----------------------------------------------------------------------------

def fraud_training_table_full(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    return training.fraud_training_table_full(src, _config(as_of))


def fraud_training_table(spark: SparkSession, root: str, as_of=None, negative_cap: int = 20000,
                         seed: int = 42) -> DataFrame:
    src = Sources(spark, root)
    return training.fraud_training_table(src, _config(as_of, negative_cap, seed))


def delivery_scoring_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    return training.delivery_scoring_features(src, _config(as_of))


def _full_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The uncapped feature table, materialized once because history reads it several times."""
    return cut_lineage(fraud_training_table_full(spark, root, as_of))


# History ------------------------------------------------------------------------------------

def shopper_behaviour_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.shopper_behaviour_history(_full_table(spark, root, as_of))


def shopper_label_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.shopper_label_history(_full_table(spark, root, as_of))


def shopper_history_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.shopper_history_table(_full_table(spark, root, as_of))


def history_label_leakage_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.history_label_leakage_audit(_full_table(spark, root, as_of))


def delivery_scoring_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    cfg = _config(as_of)
    labelled = cut_lineage(training.fraud_training_table_full(src, cfg))
    scoring = training.delivery_scoring_features(src, cfg)
    return hist.scoring_history(labelled, scoring)


# Reports over the feature tables ------------------------------------------------------------

def fraud_class_balance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.fraud_class_balance(_full_table(spark, root, as_of))


def region_month_fraud_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.region_month_fraud_rates(labelled_deliveries(spark, root, as_of))


def shopper_fraud_case_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.shopper_fraud_case_summary(fraud_training_table_full(spark, root, as_of))


def feature_null_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.feature_null_rates(fraud_training_table_full(spark, root, as_of))


def duplicate_delivery_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.duplicate_delivery_audit(_full_table(spark, root, as_of))


def monthly_feature_means(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.monthly_feature_means(fraud_training_table_full(spark, root, as_of))


def driver_attribute_fraud_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.driver_attribute_fraud_rates(fraud_training_table_full(spark, root, as_of))


def approx_feature_quantiles_by_class(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.approx_feature_quantiles_by_class(fraud_training_table_full(spark, root, as_of))


# Models -----------------------------------------------------------------------------------------
# ``output`` is the folder for the trained models, by default a fresh one under the checkpoint folder.

def fraud_risk_scoring_model(spark: SparkSession, root: str, as_of=None, output: str | None = None,
                             seed: int = 42) -> DataFrame:
    return models.fraud_risk_scores(_full_table(spark, root, as_of), f"{output or _run_folder(spark, 'model')}/risk", seed)


def fraud_class_classifier(spark: SparkSession, root: str, as_of=None, output: str | None = None,
                           seed: int = 42) -> DataFrame:
    """Predicted classes of held-out deliveries; ``{output}/quality`` holds how many of each class were found."""
    folder = output or _run_folder(spark, "model")
    predictions = cut_lineage(models.fraud_class_predictions(_full_table(spark, root, as_of), f"{folder}/class", seed))
    models.quality_by_class(predictions).write.parquet(f"{folder}/quality")
    return predictions


def unlabelled_delivery_scoring(spark: SparkSession, root: str, as_of=None, output: str | None = None,
                                seed: int = 42) -> DataFrame:
    """Risk scores of recent deliveries without a training label, stored as ``{output}/scores``."""
    folder = output or _run_folder(spark, "scoring")
    scores = models.unlabelled_scores(_full_table(spark, root, as_of), delivery_scoring_features(spark, root, as_of),
                                      f"{folder}/model", seed)
    scores.write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def monthly_fraud_model_backtest(spark: SparkSession, root: str, as_of=None, output: str | None = None,
                                 seed: int = 42) -> DataFrame:
    """Scores of six past months, each by a model of what was known before it; ``{output}/auc`` holds
    the area under the ROC curve of each month."""
    folder = output or _run_folder(spark, "backtest")
    scored = cut_lineage(models.monthly_backtest(_full_table(spark, root, as_of), resolve_as_of(as_of), folder, seed))
    models.auc_by_month(scored).write.parquet(f"{folder}/auc")
    return scored


def shopper_behaviour_clusters(spark: SparkSession, root: str, as_of=None, clusters: int = 8, seed: int = 42) -> DataFrame:
    return models.shopper_clusters(fraud_training_table_full(spark, root, as_of), clusters, seed)


def feature_fraud_separation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return models.fraud_separation(shopper_history_table(spark, root, as_of))


# Reports over sources -------------------------------------------------------------------------

def shopper_daily_swipe_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.shopper_daily_swipe_activity(Sources(spark, root).pos_swipes)


def swipe_shopper_mismatch(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reports.swipe_shopper_mismatch(src.anomaly_features, src.pos_swipes)


def fraud_rate_projection(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    return signals.fraud_rate_projection(src.deliveries, src.fraud_labels, resolve_as_of(as_of))


def false_out_of_stock_claims(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    src = Sources(spark, root)
    return signals.false_out_of_stock_claims(src.order_items, src.deliveries, src.picking_sets, src.pos_swipes, hours)


def shopper_concurrent_batches(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return signals.shopper_concurrent_batches(src.pos_swipes, src.picking_sets)


def shopper_behaviour_change_points(spark: SparkSession, root: str, as_of=None, min_side: int = 10) -> DataFrame:
    return signals.shopper_behaviour_change_points(cut_lineage(delivery_scoring_features(spark, root, as_of)), min_side)


def product_refund_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_refund_rates(Sources(spark, root).order_items)


def approx_distinct_shoppers_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reports.approx_distinct_shoppers_by_region_month(src.deliveries, src.pos_swipes)


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_heavy_hitter_products(Sources(spark, root).order_items)


def timestamp_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.timestamp_sanity_report(Sources(spark, root).frames(("deliveries", "picking_sets", "pos_swipes")))


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """The schema report; raises :class:`SchemaError` when a required column is missing or mistyped."""
    src = Sources(spark, root)
    report = schema_report(spark, src.frames())
    bad = [r for r in report.collect() if r.status in ("missing", "wrong_type")]
    if bad:
        raise SchemaError("; ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad))
    return report


def source_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_null_profile(Sources(spark, root).frames())


def source_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_duplicate_report(Sources(spark, root).frames())


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_key_report(Sources(spark, root).frames())


# Generic keyed-event tables ---------------------------------------------------------------------

def customer_orders_trailing_28_days(spark: SparkSession, root: str) -> DataFrame:
    return ords.customer_orders_trailing_28_days(Sources(spark, root).orders)


def customer_orders_calendar_horizons(spark: SparkSession, root: str) -> DataFrame:
    return ords.customer_orders_calendar_horizons(Sources(spark, root).orders)


def user_events_multi_horizon(spark: SparkSession, root: str) -> DataFrame:
    return ords.user_events_multi_horizon(Sources(spark, root).events)


def orders_recent_18_months(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src = Sources(spark, root)
    if as_of is None:
        newest = src.orders.agg(F.max("o_orderdate")).first()[0]
        as_of = newest.date() if newest is not None else dt.date.today()
    return ords.orders_recent(src.orders, as_of, 18)


def order_status_capped_sample(spark: SparkSession, root: str, capped_status: str = "O", cap: int = 500,
                               seed: int = 42) -> DataFrame:
    return ords.order_status_capped_sample(Sources(spark, root).orders, capped_status, cap, seed)


def random_rank_per_status(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ords.random_rank_per_status(Sources(spark, root).orders, seed)


# Streaming ----------------------------------------------------------------------------------------

def _run_folder(spark: SparkSession, kind: str) -> str:
    from cartsentry.session import checkpoint_dir
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/cartsentry-{kind}-{uuid.uuid4().hex}"


def streaming_label_ingest(spark: SparkSession, root: str, output: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Streams label files ``{root}/fraud_labels*.parquet`` into admitted and quarantine tables.

    Returns the admitted table after every available file has been processed. ``output`` keeps
    the tables and checkpoints between runs; by default a fresh folder under the session's
    checkpoint folder is used.
    """
    from cartsentry.streaming.labels import ingest_labels

    out = output or _run_folder(spark, "labels")
    return ingest_labels(spark, f"{root}/fraud_labels*.parquet", f"{out}/tables", f"{out}/checkpoints", max_files)


def streaming_swipe_daily_totals(spark: SparkSession, root: str, output: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Streams payment files ``{root}/pos_swipes*.parquet`` into per-shopper daily totals."""
    from cartsentry.streaming.swipes import stream_swipe_totals

    out = output or _run_folder(spark, "swipes")
    return stream_swipe_totals(spark, f"{root}/pos_swipes*.parquet", f"{out}/tables", f"{out}/checkpoints", max_files)


def streaming_shopper_history_counts(spark: SparkSession, feature_rows: str, output: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Streams feature-table files (a folder of Parquet parts) into trailing order counts."""
    from cartsentry.streaming.history import stream_history_counts

    schema = spark.read.parquet(feature_rows).schema
    out = output or _run_folder(spark, "history")
    return stream_history_counts(spark, feature_rows, schema, f"{out}/tables", f"{out}/checkpoints", max_files)


# Stored tables ------------------------------------------------------------------------------------

def fraud_feature_refresh(spark: SparkSession, root: str, output: str | None = None, as_of=None,
                          negative_cap: int = 20000, seed: int = 42) -> DataFrame:
    """Builds and stores the uncapped, capped and history tables; returns their row counts.

    ``output`` is the store folder (by default a fresh folder under the checkpoint folder).
    """
    from cartsentry.plans.refresh import refresh_feature_tables
    from cartsentry.sources import TableStore

    src = Sources(spark, root)
    store = TableStore(spark, output or _run_folder(spark, "store"))
    return refresh_feature_tables(spark, src, store, _config(as_of, negative_cap, seed))


def store_label_quarantine(spark: SparkSession, root: str, output: str | None = None,
                           version: str = "current") -> DataFrame:
    """Writes admitted and quarantined labels as separate tables; returns all rows with reasons."""
    from cartsentry.plans.refresh import write_label_quarantine
    from cartsentry.sources import TableStore

    store = TableStore(spark, output or _run_folder(spark, "store"))
    return write_label_quarantine(spark, Sources(spark, root), store, version)


# Graph ----------------------------------------------------------------------------------------------

def shopper_handoff_components(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reports.shopper_handoff_components(src.anomaly_features, src.pos_swipes)


def fraud_ring_risk_propagation(spark: SparkSession, root: str, alpha: float = 0.5, rounds: int = 10) -> DataFrame:
    src = Sources(spark, root)
    return reports.fraud_ring_risk(src.anomaly_features, src.pos_swipes, src.fraud_labels, src.deliveries,
                                   alpha, rounds)


def training_table_incremental_merge(spark: SparkSession, root: str, store: str | None = None,
                                     as_of=None) -> DataFrame:
    """Merges the current sources into the stored uncapped feature table at ``{store}/full``."""
    from cartsentry.plans.refresh import merge_feature_table
    from cartsentry.sources import BucketedTable

    src = Sources(spark, root)
    folder = store or _run_folder(spark, "merge")
    table = BucketedTable(spark, f"{folder}/full", "order_delivery_id")
    return merge_feature_table(spark, src, table, _config(as_of))


def history_table_incremental_merge(spark: SparkSession, root: str, store: str | None = None,
                                    as_of=None) -> DataFrame:
    """Brings ``{store}/history`` up to date with the stored ``{store}/full`` table.

    When the store holds no feature table yet, it is first merged from the sources.
    """
    from cartsentry.plans.refresh import merge_history_table
    from cartsentry.sources import BucketedTable

    folder = store or _run_folder(spark, "merge")
    full = BucketedTable(spark, f"{folder}/full", "order_delivery_id")
    if full.read() is None:
        training_table_incremental_merge(spark, root, folder, as_of)
    hist_table = BucketedTable(spark, f"{folder}/history", "order_delivery_id")
    return merge_history_table(spark, full, hist_table)


def history_coverage_by_horizon(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per horizon, how many feature rows have any earlier order of their shopper."""
    return hist.history_coverage_by_horizon(_full_table(spark, root, as_of))
