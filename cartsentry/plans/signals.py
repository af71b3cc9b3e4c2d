"""Signals for fraud reviews that come straight from the sources: late labels, false claims, shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import pacific_to_utc, wallclock_micros
from cartsentry.operators.trailing import Horizon, trailing_aggregates
from cartsentry.plans.config import HISTORY_MEASURES
from cartsentry.plans.history import is_fraud_class
from cartsentry.plans.labels import fraud_label_classes

CREATED = "delivery_created_date_time_utc"
_HOUR = 3_600_000_000


def fraud_rate_projection(deliveries: DataFrame, labels: DataFrame, as_of, months: int = 18, whitelabel_id: int = 1) -> DataFrame:
    """Per month of the last ``months``, the fraud deliveries reported so far and how many there will be.

    Labels arrive late, so recent months look safe. Older months show by how much the fraud of a month grows from
    one month of waiting to the next; a young month is projected with the growth still ahead of it. After one
    aggregate per delivery, everything happens on a table of months by months.
    """
    end = F.trunc(F.lit(as_of).cast("date"), "month")

    def months_to(later, earlier):
        return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)

    first = deliveries.where(F.col("whitelabel_id") == whitelabel_id).groupBy("order_delivery_id").agg(
        F.trunc(F.to_date(F.min(CREATED)), "month").alias("cohort_month"))
    known = (fraud_label_classes(labels).where(is_fraud_class("fraud_class")).groupBy("order_delivery_id")
             .agg(F.to_date(pacific_to_utc(F.min("label_created_at_datetime_pt"))).alias("_labelled")).where(F.col("_labelled") < end))
    age = months_to(end, F.col("cohort_month")) - 1
    lag = F.greatest(F.lit(0), months_to(F.col("_labelled"), F.col("cohort_month")))
    counts = (first.withColumn("age", age).where(F.col("age").between(0, months - 1)).join(known, "order_delivery_id", "left")
              .groupBy("cohort_month", "age", lag.alias("lag"), F.col("_labelled").isNull().alias("clean")).agg(F.count("*").alias("n")))
    reached = (counts.withColumn("step", F.explode(F.sequence(F.lit(0), "age"))).groupBy("cohort_month", "age", "step").agg(
        F.sum("n").alias("deliveries"), F.sum(F.when(~F.col("clean") & (F.col("lag") <= F.col("step")), F.col("n")).otherwise(0)).alias("fraud")))
    later = reached.select("cohort_month", (F.col("step") - 1).alias("step"), F.col("fraud").alias("next"))
    growth = reached.join(later, ["cohort_month", "step"]).groupBy("step").agg(
        F.coalesce(F.try_divide(F.sum("next"), F.sum("fraud")), F.lit(1.0)).alias("growth"))
    now = reached.where("step = age").drop("step")
    ahead = now.select("cohort_month", F.explode(F.sequence("age", F.lit(months - 1))).alias("step")).join(growth, "step", "left").groupBy(
        "cohort_month").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("ahead"))
    projected = F.col("fraud") * F.col("ahead")
    return now.join(ahead, "cohort_month").select(
        "cohort_month", "age", "deliveries", F.col("fraud").alias("reported_fraud"), projected.alias("projected_fraud"),
        (projected / F.col("deliveries")).alias("projected_rate"))


def false_out_of_stock_claims(order_items: DataFrame, deliveries: DataFrame, picking_sets: DataFrame, pos_swipes: DataFrame,
                              hours: int = 24) -> DataFrame:
    """Per item that a shopper reported missing, how many such items others found in that store around that time.

    All lines of a product in one delivery share its visits to stores, so visits are compared per delivery and
    product, with the number of lines, and only within the same product, store and stretch of ``hours``.
    """
    visits = (pos_swipes.select("order_delivery_id", "shopper_id").distinct()
              .join(deliveries.select("order_delivery_id", "batch_id").distinct(), "order_delivery_id")
              .join(picking_sets.select(F.col("id").alias("batch_id"), "warehouse_location_id", "picking_started_at"), "batch_id")
              .drop("batch_id").dropna().distinct())
    missing = order_items.where(F.col("item_status").isin("refunded", "not_found")).select(
        "order_item_id", "order_delivery_id", "product_id", "item_status").distinct()
    found = (order_items.where("item_status = 'found'").groupBy("order_delivery_id", "product_id")
             .agg(F.count_distinct("order_item_id").alias("lines")))
    stretch = F.floor(wallclock_micros("picking_started_at") / (hours * _HOUR))
    place = ["product_id", "warehouse_location_id", "stretch"]
    claimed = missing.select("order_delivery_id", "product_id").distinct().join(visits, "order_delivery_id")
    near = claimed.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    others = found.join(visits, "order_delivery_id").withColumn("stretch", stretch).select(
        *place, F.col("order_delivery_id").alias("other"), F.col("shopper_id").alias("by"), F.col("picking_started_at").alias("at"), "lines")
    visit = ["order_delivery_id", "product_id", "shopper_id", "warehouse_location_id", "picking_started_at"]
    apart = F.abs(wallclock_micros("at") - wallclock_micros("picking_started_at"))
    seen = (near.join(others, place).where((F.col("other") != F.col("order_delivery_id")) & (F.col("by") != F.col("shopper_id"))
                                           & (apart <= hours * _HOUR))
            .groupBy(*visit, "other").agg(F.first("lines").alias("lines")).groupBy(*visit).agg(F.sum("lines").alias("found_by_others")))
    return missing.join(visits, "order_delivery_id").join(seen, visit, "left").select(
        "order_item_id", "order_delivery_id", "product_id", "item_status", "shopper_id", "warehouse_location_id", "picking_started_at",
        F.coalesce("found_by_others", F.lit(0).cast("long")).alias("found_by_others"))


def shopper_concurrent_batches(pos_swipes: DataFrame, picking_sets: DataFrame) -> DataFrame:
    """Per shopper and batch, how many other batches of the shopper ran meanwhile, and how many in other stores.

    A batch meets those that start while it runs, hour by hour, so a busy shopper's batches spread over
    tasks and the work follows the overlaps. The most batches at once are reached when one of them starts.
    """
    begin, end = "picking_started_at", "delivery_completed_at"
    runs = (pos_swipes.select("shopper_id", "batch_id").dropna().distinct()
            .join(picking_sets.select(F.col("id").alias("batch_id"), "warehouse_location_id", begin, end).distinct(), "batch_id")
            .where(F.col(begin) < F.col(end)))

    def hour(micros):
        return F.floor(micros / _HOUR)

    spans = runs.withColumn("hour", F.explode(F.sequence(hour(wallclock_micros(begin)), hour(wallclock_micros(end) - 1))))
    starts = runs.select("shopper_id", hour(wallclock_micros(begin)).alias("hour"), F.col("batch_id").alias("other"),
                         F.col("warehouse_location_id").alias("store"), F.col(begin).alias("at"))
    meets = spans.join(starts, ["shopper_id", "hour"]).where((F.col("at") >= F.col(begin)) & (F.col("at") < F.col(end))).select(
        "shopper_id", "batch_id", "other", (F.col("at") == F.col(begin)).alias("together"),
        F.coalesce(F.col("store") != F.col("warehouse_location_id"), F.lit(False)).cast("long").alias("elsewhere"))
    at_start = meets.groupBy("shopper_id", F.col("other")).agg(F.count("*").alias("running"))
    most = meets.join(at_start, ["shopper_id", "other"]).groupBy("shopper_id", "batch_id").agg(F.max("running").alias("most_at_once"))
    # Both directions of each overlap; batches that start together met twice already.
    pairs = meets.where("batch_id != other")
    back = pairs.where("NOT together").select("shopper_id", F.col("other").alias("batch_id"), "elsewhere")
    overlaps = pairs.select("shopper_id", "batch_id", "elsewhere").unionByName(back).groupBy("shopper_id", "batch_id").agg(
        F.count("*").alias("n"), F.sum("elsewhere").alias("elsewhere"))
    key = ["shopper_id", "batch_id"]
    zero = F.lit(0).cast("long")
    return runs.join(most, key).join(overlaps, key, "left").select(
        *key, "warehouse_location_id", begin, end, F.coalesce("n", zero).alias("concurrent_batches"),
        F.coalesce("elsewhere", zero).alias("other_store_batches"), "most_at_once")


def shopper_behaviour_change_points(features: DataFrame, min_side: int = 10, measures=HISTORY_MEASURES) -> DataFrame:
    """Per shopper and measure, the moment that splits the deliveries into the two most different halves.

    ``explained_share`` is the part of the measure's variation that lies between the halves. Counts and sums before
    each delivery of a shopper come from one unbounded trailing aggregate over all measures, which also splits
    busy shoppers over tasks; every split is then judged on its own row.
    """
    values = {f"x{i}": F.when(F.abs(F.col(m).cast("double")) < float("inf"), F.col(m).cast("double")) for i, m in enumerate(measures)}
    rows = features.where(F.col("shopper_id").isNotNull()).select("shopper_id", CREATED, *[v.alias(x) for x, v in values.items()])
    totals = rows.groupBy("shopper_id").agg(*[F.struct(
        F.count(x).alias("n"), F.sum(x).alias("sum"), (F.var_pop(x) * F.count(x)).alias("spread"),
        (F.min(x) < F.max(x)).alias("varies")).alias(x) for x in values])
    running = trailing_aggregates(rows, rows, "shopper_id", CREATED, [Horizon("so_far", unbounded=True), Horizon("now")],
                                  counts=[(f"n_{x}", F.col(x).isNotNull()) for x in values],
                                  sums=[(f"sum_{x}", F.col(x)) for x in values], gap_seconds=0)

    def before(what: str) -> str:
        return f"{what}_so_far - coalesce({what}_now, 0)"

    splits = running.join(totals, "shopper_id").select("shopper_id", F.col(CREATED).alias("changed_at"), F.inline(F.array(*[
        F.expr(f"struct('{m}' AS feature, {x}.n AS n, n_{x}_now > 0 AND {x}.varies AS possible, {before(f'n_{x}')} AS n1, "
               f"{before(f'sum_{x}')} AS sum1, {x}.sum AS sum, {x}.spread AS spread)") for x, m in zip(values, measures)])))
    halves = splits.where("possible").where((F.col("n1") >= min_side) & (F.col("n") - F.col("n1") >= min_side)).selectExpr(
        "*", "sum1 / n1 AS mean_before", "(sum - sum1) / (n - n1) AS mean_after")
    share = F.expr("n1 * (n - n1) / n * pow(mean_before - mean_after, 2) / spread").alias("explained_share")
    # The highest share; of equal ones, the earliest.
    best = F.max(F.struct(share, (-wallclock_micros("changed_at")).alias("early"), "changed_at", "mean_before", "mean_after"))
    return halves.groupBy("shopper_id", "feature", "n").agg(best.alias("best")).select(
        "shopper_id", "feature", "n", "best.changed_at", "best.mean_before", "best.mean_after", "best.explained_share")
