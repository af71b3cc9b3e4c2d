"""Trailing shopper history over the labelled feature table.

The input is the labelled feature table. A group is a distinct (order_delivery_id, shopper_id,
delivery_created_date_time_utc) with its number of rows k. For each group and horizon the
history is the multiset of feature rows of the same shopper created in [t - horizon, t - 1
minute]. Counts are multiplied by k because every one of the group's rows pairs with every
history row; means are not. Label creation time is ignored here, so counts can include fraud
discovered after t (see :func:`history_label_leakage_audit`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import fingerprint, pacific_to_utc
from cartsentry.operators.trailing import HORIZONS, Horizon, attach_trailing, trailing_aggregates
from cartsentry.plans.config import HISTORY_FRAUD_CLASSES, HISTORY_MEANS, NON_FRAUD
from cartsentry.session import cut_lineage

KEY = "shopper_id"
TS = "delivery_created_date_time_utc"
GROUP = ["order_delivery_id", KEY, TS]


def is_fraud_class(vector: str = "fraud_vector") -> Column:
    """A row is a fraud case when its class is known and is not 'non-fraud'."""
    return F.col(vector).isNotNull() & (F.col(vector) != NON_FRAUD)


def history_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("order_delivery_id").isNotNull())


def history_groups(base: DataFrame) -> DataFrame:
    return base.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_k"))


def order_count_spec() -> list[tuple[str, Column]]:
    return [("num_orders", F.when(F.col("order_delivery_id").isNotNull(), 1).otherwise(0))]


def class_count_spec() -> list[tuple[str, Column]]:
    spec = [(f"num_{cls}_cases", F.when(F.col("fraud_vector") == cls, 1).otherwise(0))
            for cls in HISTORY_FRAUD_CLASSES]
    spec.append(("num_fraud_cases", F.when(is_fraud_class(), 1).otherwise(0)))
    return spec


def mean_spec() -> list[tuple[str, Column]]:
    return [(stem, F.col(c)) for stem, c in HISTORY_MEANS]


def _history(base: DataFrame, counts, means, horizons, only: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """``only`` limits the groups to some delivery ids; their shoppers' whole history still counts."""
    groups = history_groups(base)
    if only is not None:
        groups = cut_lineage(groups.join(only, "order_delivery_id", "left_semi"))
        base = base.join(groups.select(KEY).distinct(), KEY, "left_semi")
    feats = trailing_aggregates(base, groups, KEY, TS, horizons, counts=counts, means=means)
    count_cols = [f"{n}_{h.suffix}" for h in horizons for n, _ in counts]
    out = attach_trailing(groups, feats, KEY, TS, count_cols, multiplier=F.col("_k"))
    return out, count_cols


def _ordered(horizons, counts_first, means, counts_last) -> list[str]:
    cols = []
    for h in horizons:
        cols += [f"{n}_{h.suffix}" for n, _ in counts_first]
        cols += [f"{n}_{h.suffix}" for n, _ in means]
        cols += [f"{n}_{h.suffix}" for n, _ in counts_last]
    return cols


def shopper_history_features(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS,
                             only: DataFrame | None = None) -> DataFrame:
    """Per group: 23 history columns per horizon (order count, 15 means, 7 fraud counts)."""
    base = history_rows(table)
    orders, classes, means = order_count_spec(), class_count_spec(), mean_spec()
    out, _ = _history(base, orders + classes, means, horizons, only)
    return out.select(*GROUP, *_ordered(horizons, orders, means, classes))


def shopper_behaviour_history(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS) -> DataFrame:
    """Per group: earlier order count and fifteen behaviour means per horizon."""
    base = history_rows(table)
    orders, means = order_count_spec(), mean_spec()
    out, _ = _history(base, orders, means, horizons)
    return out.select(*GROUP, *_ordered(horizons, orders, means, []))


def shopper_label_history(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS) -> DataFrame:
    """Per group: counts of earlier fraud cases by class, and in total, per horizon."""
    base = history_rows(table)
    classes = class_count_spec()
    out, _ = _history(base, classes, [], horizons)
    return out.select(*GROUP, *_ordered(horizons, [], [], classes))


def shopper_order_counts(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS) -> DataFrame:
    """Per group: the earlier order count per horizon."""
    base = history_rows(table)
    orders = order_count_spec()
    out, _ = _history(base, orders, [], horizons)
    return out.select(*GROUP, *_ordered(horizons, orders, [], []))


def shopper_history_table(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS,
                          only: DataFrame | None = None) -> DataFrame:
    """The feature table's distinct rows plus 23 history columns per horizon.

    History is computed per (delivery, shopper, time) but attached by delivery id alone, so a
    delivery paid by two shoppers carries both shoppers' history on each of its rows. Both sides are
    made distinct in the partitioning that the join needs anyway; as the result has all columns of both, it
    is distinct as well. ``only`` limits the result to the deliveries whose ids it holds.
    """
    odid = "order_delivery_id"
    base = history_rows(table)
    feats = shopper_history_features(base, horizons, only).drop(KEY, TS).repartition(odid).distinct()
    rows = base if only is None else base.join(only, odid, "left_semi")
    return rows.repartition(odid).distinct().join(feats, odid, "left").select(
        *base.columns, *[c for c in feats.columns if c != odid])


def history_index(table: DataFrame) -> DataFrame:
    """Per group, a fingerprint of its feature rows: what a stored history table was built from."""
    rows = history_rows(table)
    return rows.groupBy(*GROUP).agg(fingerprint(rows.columns).alias("fingerprint"))


def outdated_deliveries(index: DataFrame, before: DataFrame | None) -> DataFrame:
    """Ids of the deliveries whose history rows differ from those built when the index was ``before``.

    A changed, new or removed group changes its own delivery and every later one of its shopper within the
    longest horizon. The latter are found like any history: by counting changed groups in that window.
    """
    if before is None:
        return index.select("order_delivery_id").distinct()
    state = index.withColumn("_w", F.lit(1)).unionByName(before.withColumn("_w", F.lit(-1)))
    changed = cut_lineage(state.groupBy(*GROUP, "fingerprint").agg(F.sum("_w").alias("_w")).where("_w != 0").select(*GROUP))
    longest = Horizon("window", months=max(h.months for h in HORIZONS))
    later = trailing_aggregates(changed, index, KEY, TS, [longest], counts=[("changed", F.lit(1))]).where("changed_window > 0")
    reached = index.join(later, [KEY, TS], "left_semi")
    return changed.select("order_delivery_id").unionByName(reached.select("order_delivery_id")).distinct()


def history_label_leakage_audit(table: DataFrame, months: int = 18) -> DataFrame:
    """Per group: fraud cases in the 18-month history and those labelled after the delivery.

    A history row r is "late" for a probe at t when its label time (Pacific, read as a UTC
    instant) is after t. Write c = r's creation time and l = its label time. r counts for t
    when lo(t) <= c <= t - 1 minute and l > t. When l - c is at most 546 days (the shortest
    18 calendar months), lo(t) <= c holds for every t < l, so the condition reduces to
    t in [c + 1 minute, l): an interval. Each such row adds +1 at c + 1 minute and -1 at l,
    and a probe reads the running total at t - a trailing count with an unbounded horizon. The
    rare rows labelled more than 546 days after creation are counted exactly by a range join
    joined to probes on (shopper, day) over the ~550 days in which they can count.
    """
    horizon = Horizon(f"{months}_months", months=months)
    base = history_rows(table)
    groups = history_groups(base)
    fraud = base.where(is_fraud_class() & F.col(KEY).isNotNull() & F.col(TS).isNotNull())
    label_utc = pacific_to_utc("label_created_at_datetime_pt")
    fraud = fraud.select(KEY, TS, label_utc.alias("_label"))

    total = trailing_aggregates(base, groups, KEY, TS, [horizon],
                                counts=[("num_fraud_cases", F.when(is_fraud_class(), 1).otherwise(0))])
    total = total.withColumnRenamed(f"num_fraud_cases_{horizon.suffix}", "_fraud")

    bound_days = 546
    one_minute = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    ordinary = fraud.where((F.col("_label") > F.col(TS) + one_minute)
                           & (F.col("_label") <= F.col(TS) + F.make_dt_interval(F.lit(bound_days))))
    # Interval events: +1 from c + 1 minute on, -1 from l on; a probe at t sums events <= t.
    start = ordinary.select(KEY, (F.col(TS) + one_minute).alias("_at"), F.lit(1).alias("_w"))
    stop = ordinary.select(KEY, F.col("_label").alias("_at"), F.lit(-1).alias("_w"))
    events = start.unionByName(stop).withColumnRenamed("_at", TS)
    # An unbounded horizon turns the trailing count into a running total up to t.
    everything = Horizon("all", unbounded=True)
    late_ordinary = trailing_aggregates(events, groups, KEY, TS, [everything],
                                        counts=[("_late", F.col("_w"))], gap_seconds=0)
    late_ordinary = late_ordinary.withColumnRenamed("_late_all", "_late1")

    # Rows labelled more than 546 days after creation can only count for probes within about
    # 550 days after their creation: join them to probes on (shopper, day) over those days.
    reach = bound_days + 5
    extreme = (fraud.where(F.col("_label") > F.col(TS) + F.make_dt_interval(F.lit(bound_days)))
               .withColumn("_day", F.explode(F.sequence(F.to_date(TS), F.date_add(F.to_date(TS), reach)))))
    probes = groups.select(KEY, TS).distinct().withColumn("_day", F.to_date(TS))
    e, p = extreme.alias("e"), probes.alias("p")
    cond = ((F.col(f"e.{KEY}") == F.col(f"p.{KEY}")) & (F.col("e._day") == F.col("p._day"))
            & (F.col(f"p.{TS}") < F.col("e._label"))
            & (F.col(f"e.{TS}") <= F.col(f"p.{TS}") - one_minute)
            & (F.col(f"e.{TS}") >= horizon.lower_bound(F.col(f"p.{TS}"))))
    late_extreme = (p.join(e, cond, "inner").groupBy(F.col(f"p.{KEY}").alias(KEY), F.col(f"p.{TS}").alias(TS))
                    .agg(F.count(F.lit(1)).alias("_late2")))

    out = attach_trailing(groups, total, KEY, TS, ["_fraud"])
    out = attach_trailing(out, late_ordinary, KEY, TS, ["_late1"])
    out = attach_trailing(out, late_extreme, KEY, TS, ["_late2"])
    late = F.col("_late1") + F.col("_late2")
    return out.select(
        *GROUP,
        (F.col("_k") * F.col("_fraud")).alias(f"num_fraud_cases_{horizon.suffix}"),
        (F.col("_k") * late).alias("num_late_labelled_fraud_cases"),
        F.try_divide(late.cast("double"), F.col("_fraud").cast("double")).alias("late_share"),
    )


def scoring_history(labelled: DataFrame, scoring: DataFrame,
                    horizons: tuple[Horizon, ...] = HORIZONS) -> DataFrame:
    """Labelled trailing history for any deliveries, labelled or not (for scoring).

    Probes are the distinct (delivery, shopper, time) of ``scoring``; history is the labelled
    feature table. One row per probe; counts are not multiplied because the probes carry no
    label rows.
    """
    base = history_rows(labelled)
    orders, classes, means = order_count_spec(), class_count_spec(), mean_spec()
    probes = scoring.select(*GROUP).distinct()
    feats = trailing_aggregates(base, probes, KEY, TS, horizons, counts=orders + classes, means=means)
    count_cols = [f"{n}_{h.suffix}" for h in horizons for n, _ in orders + classes]
    out = attach_trailing(probes, feats, KEY, TS, count_cols)
    return out.select(*GROUP, *_ordered(horizons, orders, means, classes))


def history_coverage_by_horizon(table: DataFrame, horizons: tuple[Horizon, ...] = HORIZONS) -> DataFrame:
    """Per horizon: feature rows, rows whose shopper has any earlier order in the window, their
    share, and the mean earlier order count. Shows how sparse each horizon's features are."""
    counts = shopper_order_counts(table, horizons)
    # Counts are per group and already multiplied by the group's rows; weight groups by rows.
    groups = history_groups(history_rows(table)).select(*[F.col(c).alias(f"_g_{c}") for c in GROUP], "_k")
    on = None
    for c in GROUP:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        on = term if on is None else on & term
    weighted = counts.join(groups, on)
    aggs = [F.sum("_k").alias("_rows")]
    for h in horizons:
        c = F.col(f"num_orders_{h.suffix}")
        aggs += [F.sum(F.when(c > 0, F.col("_k")).otherwise(0)).alias(f"_with_{h.suffix}"),
                 F.sum(c).alias(f"_orders_{h.suffix}")]
    totals = weighted.agg(*aggs)
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(h.suffix).alias("horizon"), F.col("_rows").alias("rows"),
                 F.col(f"_with_{h.suffix}").alias("rows_with_history"),
                 (F.col(f"_with_{h.suffix}") / F.col("_rows")).alias("share_with_history"),
                 (F.col(f"_orders_{h.suffix}") / F.col("_rows")).alias("mean_earlier_orders"))
        for h in horizons])).alias("_h")).select("_h.*")
