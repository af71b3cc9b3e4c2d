"""The scheduled end-to-end run and the label quarantine writer.

Tables are written through :class:`TableStore`: each one goes to a version folder named by the
run parameters and becomes visible only when its commit record is appended. A stopped run
leaves no committed partial table, and a rerun writes new folders before committing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.plans import history, training
from cartsentry.plans.config import FeatureConfig
from cartsentry.plans.labels import label_quarantine
from cartsentry.session import cut_lineage
from cartsentry.sources import BucketedTable, Sources, TableStore

FULL, CAPPED, HISTORY = "fraud_training_table_full", "fraud_training_table", "shopper_history_table"


def run_version(cfg: FeatureConfig) -> str:
    cap = "none" if cfg.negative_cap is None else cfg.negative_cap
    return f"as_of={cfg.as_of.isoformat()}_cap={cap}_seed={cfg.seed}"


def refresh_feature_tables(spark: SparkSession, src: Sources, store: TableStore, cfg: FeatureConfig) -> DataFrame:
    """Validates the sources, then stores the uncapped table, the capped table and the history
    table built from the stored uncapped table. Returns (table_name, row_count) per table."""
    src.validate()
    version = run_version(cfg)
    full_path = store.write(training.fraud_training_table_full(src, cfg), FULL, version,
                            "Labelled deliveries with 79 features, all non-fraud labels kept")
    store.write(training.fraud_training_table(src, cfg), CAPPED, version,
                "Table for multi-class shopper fraud classification: all fraud labels, capped non-fraud sample")
    # History reads the committed uncapped table, never a recomputation or an older copy.
    stored_full = spark.read.parquet(full_path)
    store.write(history.shopper_history_table(stored_full), HISTORY, version,
                "Uncapped feature table with 115 trailing shopper-history features")
    rows = [(name, store.current(name).row_count) for name in (FULL, CAPPED, HISTORY)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_label_quarantine(spark: SparkSession, src: Sources, store: TableStore, version: str) -> DataFrame:
    """Stores admitted labels and quarantined labels (with their reason) as two tables."""
    labels = label_quarantine(src.fraud_labels, src.deliveries)
    stored = spark.read.parquet(store.write(labels, "label_quarantine_all", version))
    store.write(stored.where(F.col("reason") == "admitted").drop("reason"), "admitted_labels", version)
    store.write(stored.where(F.col("reason") != "admitted"), "quarantined_labels", version)
    return stored


def _merged(spark: SparkSession, name: str, rows: int) -> DataFrame:
    return spark.createDataFrame([(name, rows)], "table_name string, row_count bigint")


def merge_feature_table(spark: SparkSession, src: Sources, table: BucketedTable, cfg: FeatureConfig) -> DataFrame:
    """Brings a stored uncapped feature table, keyed by delivery id, up to date with the sources and ``as_of``.

    Fingerprints of the labelled deliveries and of each side block, per key, are compared with those of the
    last merge. Only deliveries that a difference leads to are built anew, whether they changed, are new, or no
    longer qualify. The result equals a full rebuild whatever merges came before.
    """
    src.validate()
    base = training.labelled_base(src, cfg.uncapped())
    blocks = training.side_blocks(src, base)
    path = table.stage_index(training.feature_index(base, blocks))
    ids = cut_lineage(training.outdated_deliveries(spark.read.parquet(path), table.index(), base, blocks["swipes"][0]))
    changed = base.join(ids, training.ODID, "left_semi").select(*base.columns)
    return _merged(spark, FULL, table.replace(ids, training.enrich(changed, training.side_blocks(src, changed)), path))


def merge_history_table(spark: SparkSession, full_table: BucketedTable, history_table: BucketedTable) -> DataFrame:
    """Brings a stored history table up to date with the stored uncapped feature table.

    Only changed deliveries, and those of the same shopper up to 18 months later, are computed anew.
    """
    full = full_table.read()
    if full is None:  # no feature rows are left, so no history row may stay
        history_table.clear()
        return _merged(spark, HISTORY, 0)
    path = history_table.stage_index(history.history_index(full))
    ids = cut_lineage(history.outdated_deliveries(spark.read.parquet(path), history_table.index()))
    return _merged(spark, HISTORY, history_table.replace(ids, history.shopper_history_table(full, only=ids), path))
