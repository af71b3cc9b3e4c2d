"""Trailing-horizon aggregates: "the same key's rows in [t - horizon, t - gap]".

For every probe (key, t) and horizon h, the history H is the multiset of history rows of the
same non-NULL key whose time lies in ``[t - h, t - gap]``, both ends inclusive. Fixed horizons
subtract days; calendar horizons subtract months, keeping the time of day and clamping to the
month's last day. Counts are sums of per-row weights (0 when H is empty); means are over the
non-NULL values in H (NULL when there are none).

How it runs. A self-join is quadratic per key, so every window total is the difference of two
running totals instead:

1. Every probe emits markers: one upper marker at ``t - gap`` and one lower marker per
   horizon at ``t - h``. History rows and markers are unioned and sorted by time within a key, lower
   markers before rows of the same instant and upper markers after them.
2. A running total gives each marker the total of the rows before it. The markers of a probe are
   gathered and subtracted.

One shuffle by key serves all of this. Keys with more than ``busy_rows`` rows and probes do not fit
one task: their time axis is cut at quantiles of their own rows, so that each piece holds about as many rows,
even if they all fall on one day. Totals of the pieces before a marker's own are added to it.

A marker is small when it is shuffled but leaves its task with a total of every part. The size of the shuffled rows
is thus no guide to how many a task can take, so large inputs state the number of tasks: one per ``rows_per_task``.

Why the differences are exact. A double is a whole number of units of some power of two. Each value is
split into digits of 32 bits, as many as the range of its measure needs, which a first scan finds.
Digits are summed as 64-bit integers with room for four billion rows of a key, so nothing is rounded
away, and a window's digits depend on its own rows only, whatever other rows there are.
NaN and infinite values are counted beside them (NaN as both infinities), so they only affect the windows
that contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import frexp

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsentry.functions import MICROS_PER_SECOND, col, wallclock_micros

BUSY_ROWS = 200_000
ROWS_PER_TASK = 100_000
_BITS = 32
_MAX_PIECES = 4096


@dataclass(frozen=True)
class Horizon:
    """A trailing horizon: ``days`` fixed days, ``months`` calendar months, or ``unbounded``
    (everything up to the gap)."""

    suffix: str
    days: int = 0
    months: int = 0
    unbounded: bool = False

    def lower_bound(self, ts: Column) -> Column:
        if self.months:
            return ts - F.make_ym_interval(F.lit(self.months // 12), F.lit(self.months % 12))
        return ts - F.make_dt_interval(F.lit(self.days))


HORIZONS = (
    Horizon("7_days", days=7),
    Horizon("28_days", days=28),
    Horizon("84_days", days=84),
    Horizon("1_year", months=12),
    Horizon("18_months", months=18),
)


def _times_power(x: str, power: int) -> str:
    """SQL for ``x * 2**power``, in steps that are doubles themselves."""
    while abs(power) > 1000:
        step = 1000 if power > 0 else -1000
        x, power = f"{x} * {2.0 ** step!r}D", power - step
    return f"{x} * {2.0 ** power!r}D"


@dataclass
class _Measure:
    """How the values of one measure are split: the power of two of each digit, highest first.

    Expressions are SQL text: a wide table has thousands of them, and text reaches the JVM in one call.
    """

    name: str
    value: Column
    mean: bool
    column: str
    powers: list[int] = field(default_factory=list)
    irregular: bool = False

    def fit(self, largest: float | None, smallest: float | None, irregular: bool) -> None:
        """Digits stand at the same powers for any range, so that results don't depend on what else is there."""
        self.irregular = irregular
        if largest:
            top, bottom = -(-(frexp(largest)[1] + 1) // _BITS), max(frexp(smallest)[1] - 53, -1074) // _BITS
            self.powers = [_BITS * i for i in reversed(range(bottom, min(top, 1024 // _BITS)))]

    def parts(self) -> dict[str, str]:
        """Whole numbers per row whose sums over a window give its total and number of values."""
        x = self.column
        out = {f"{x}_n": f"CAST({x} IS NOT NULL AS BIGINT)"}
        finite = f"IF(abs({x}) < double('inf'), {x}, IF({x} IS NULL, NULL, 0D))" if self.irregular else x
        above = None
        for i, power in enumerate(self.powers):
            # The value in whole units of this digit, less what the digits above hold. All steps are exact.
            digit = f"rint({_times_power(finite, -power)})"
            if above is not None:
                digit += f" - rint({_times_power(finite, -above)}) * {2.0 ** _BITS!r}D"
                if above + 53 < 1024:  # a larger value has no bits this low
                    digit = f"IF(abs({finite}) >= {2.0 ** (above + 53)!r}D, 0D, {digit})"
            out[f"{x}_d{i}"] = f"CAST({digit} AS BIGINT)"
            above = power
        if self.irregular:
            out[f"{x}_up"] = f"CAST(isnan({x}) OR {x} = double('inf') AS BIGINT)"
            out[f"{x}_down"] = f"CAST(isnan({x}) OR {x} = double('-inf') AS BIGINT)"
        return out

    def result(self, total: Callable[[str], str]) -> str:
        """The sum or mean over a window, from SQL for the window's totals of the parts."""
        x, n = self.column, total(f"{self.column}_n")
        digits = [_times_power(f"CAST({total(f'{x}_d{i}')} AS DOUBLE)", p) for i, p in enumerate(self.powers)]
        value = "(" + " + ".join(["0D", *reversed(digits)]) + ")" + (f" / {n}" if self.mean else "")
        if self.irregular:
            up, down = f"{total(f'{x}_up')} > 0", f"{total(f'{x}_down')} > 0"
            value = (f"CASE WHEN {up} AND {down} THEN double('nan') WHEN {up} THEN double('inf') "
                     f"WHEN {down} THEN double('-inf') ELSE {value} END")
        return f"IF({n} > 0, {value}, NULL)"


def _survey(rows: DataFrame, probes: DataFrame, measures: Sequence[_Measure], markers: int) -> tuple[int, int]:
    """Fits the measures to the range of their values; returns the rows and markers of the busiest key and of all keys."""
    def extremes(largest: str, smallest: str, odd: str) -> list[Column]:
        return [F.expr(e.format(m.column)) for m in measures for e in (
            f"max({largest}) AS {{0}}_hi", f"min({smallest}) AS {{0}}_lo", f"max({odd}) AS {{0}}_odd")]

    finite = "abs({0}) < double('inf')"
    per_key = rows.groupBy("_k").agg(F.count("*").alias("rows"), *extremes(
        f"IF({finite}, abs({{0}}), NULL)", f"IF({finite} AND {{0}} != 0, abs({{0}}), NULL)", f"NOT {finite}"))
    asked = probes.groupBy("_k").agg((F.count("*") * markers).alias("asked"))
    both = "coalesce(rows, 0) + coalesce(asked, 0)"
    found = per_key.join(asked, "_k", "full").agg(
        F.expr(f"max({both}) AS most"), F.expr(f"sum({both}) AS total"), *extremes("{0}_hi", "{0}_lo", "{0}_odd")).first()
    for m in measures:
        m.fit(found[f"{m.column}_hi"], found[f"{m.column}_lo"], bool(found[f"{m.column}_odd"]))
    return found["most"] or 0, found["total"] or 0


def _pieces(real: DataFrame, points: DataFrame, most: int, busy_rows: int, markers: int) -> DataFrame:
    """Per busy key (``_k``), the instants ``_cuts`` that divide its rows and probes evenly.

    A key has cuts in proportion to its rows, so the cuts of all keys are at most four per ``busy_rows`` rows
    in total: a table small enough to broadcast.
    """
    count = 2
    while count < _MAX_PIECES and count * busy_rows < 2 * most:
        count *= 2
    rows = real.select("_k", "_q", F.lit(1).alias("n")).unionByName(
        points.select("_k", wallclock_micros("_pt").alias("_q"), F.lit(markers).alias("n")))
    cuts = F.percentile_approx("_q", [i / count for i in range(1, count)], max(10_000, 10 * count))
    keys = rows.groupBy("_k").agg(F.sum("n").alias("n"), cuts.alias("cuts")).where(F.col("n") > busy_rows)
    # Every step-th cut, where the key has 2 to 4 pieces per ``busy_rows`` rows.
    step = F.greatest(F.lit(1), F.floor(F.lit(count) * busy_rows / (2 * F.col("n")))).cast("int")
    return keys.select("_k", F.filter("cuts", lambda _, i: (i + 1) % step == 0).alias("_cuts"))


def _piece(q: Column, cuts: Column) -> Column:
    """How many of the sorted ``cuts`` are at or before ``q``; 0 without cuts. A binary search."""
    steps = [1 << i for i in reversed(range(_MAX_PIECES.bit_length() - 1))]
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda i, s: F.when(
        (i + s <= F.size(cuts)) & (F.try_element_at(cuts, i + s) <= q), i + s).otherwise(i))
    return F.when(cuts.isNull(), 0).otherwise(found)


def trailing_aggregates(history: DataFrame, probes: DataFrame, key: str, ts: str,
                        horizons: Sequence[Horizon],
                        counts: Sequence[tuple[str, Column]] = (),
                        means: Sequence[tuple[str, Column]] = (),
                        sums: Sequence[tuple[str, Column]] = (),
                        gap_seconds: int = 60, busy_rows: int = BUSY_ROWS,
                        rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per distinct non-NULL (key, ts) of ``probes`` with ``{name}_{suffix}`` columns.

    ``counts`` are (name, weight) pairs; ``means`` and ``sums`` are (name, value) pairs over
    the non-NULL values (NULL when there are none). All are evaluated on ``history`` rows. Probes with a NULL key
    or time are absent: callers left-join and read counts as 0 and means as NULL.
    """
    for h in horizons:
        if not h.months and not h.unbounded and h.days * 86_400 < gap_seconds:
            raise ValueError(f"horizon {h.suffix} is shorter than the gap")
    bounded = [h for h in horizons if not h.unbounded]
    valued = [(*m, True) for m in means] + [(*m, False) for m in sums]
    measures = [_Measure(name, value, mean, f"x{j}") for j, (name, value, mean) in enumerate(valued)]
    k, t = col(key), col(ts)
    present = k.isNotNull() & t.isNotNull()
    rows = history.where(present).select(
        k.alias("_k"), wallclock_micros(t).alias("_q"), *[m.value.cast("double").alias(m.column) for m in measures],
        *[F.coalesce(weight.cast("long"), F.lit(0).cast("long")).alias(f"c{i}") for i, (_, weight) in enumerate(counts)])
    points = probes.where(present).select(k.alias("_k"), t.alias("_pt")).distinct()
    most, total_rows = _survey(rows, points, measures, 1 + len(bounded))

    sql = {f"c{i}": f"c{i}" for i in range(len(counts))}
    for m in measures:
        sql |= m.parts()
    parts = list(sql)
    real = rows.selectExpr("_k", "_q", *[f"{e} AS {n}" for n, e in sql.items()])

    pt = F.col("_pt")
    specs = [(0, wallclock_micros(pt) - gap_seconds * MICROS_PER_SECOND, 2)]
    # Unbounded horizons need no lower marker: the total before the start of time is zero.
    specs += [(i, wallclock_micros(h.lower_bound(pt)), 0) for i, h in enumerate(bounded, 1)]
    markers = points.select("_k", "_pt", F.inline(F.array(*[
        F.struct(F.lit(slot).alias("_slot"), q.alias("_q"), F.lit(kind).alias("_kind")) for slot, q, kind in specs])))

    within, split = ["_k"], most > busy_rows
    if split:
        # Rows of one instant are inside or outside a window together: summed first, copies cannot pile up.
        real = real.groupBy("_k", "_q").agg(*[F.sum(n).alias(n) for n in parts])
        cuts = F.broadcast(_pieces(real, points, most, busy_rows, 1 + len(bounded)))
        real, markers = [df.join(cuts, "_k", "left").withColumn("_piece", _piece(F.col("_q"), F.col("_cuts"))).drop("_cuts")
                         for df in (real, markers)]
        within.append("_piece")

    struct = f"struct({', '.join(parts)})"
    events = real.selectExpr(*within, "_q", "1 AS _kind", f"{struct} AS _p").unionByName(markers, allowMissingColumns=True)
    tasks = total_rows // rows_per_task
    if tasks > 8:  # small inputs are left to Spark's own choice
        events = events.repartition(tasks, *within)
    order = (f"OVER (PARTITION BY {', '.join(within)} ORDER BY _q, _kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    running = events.selectExpr(*within, "_pt", "_slot", "_kind", *[
        f"coalesce(sum(_p.{n}) {order}, 0L) AS {n}" for n in parts]).where("_kind != 1")
    if split:
        totals = real.groupBy(*within).agg(*[F.sum(n).alias(n) for n in parts])
        pieces = cuts.select("_k", F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_piece"))
        before = "OVER (PARTITION BY _k ORDER BY _piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        earlier = pieces.join(totals, within, "left").selectExpr(*within, *[f"sum({n}) {before} AS _{n}" for n in parts])
        running = running.join(earlier, within, "left").selectExpr(
            "_k", "_pt", "_slot", *[f"{n} + coalesce(_{n}, 0L) AS {n}" for n in parts])

    # Each probe has exactly one marker per slot.
    gathered = running.groupBy("_k", "_pt").agg(F.expr(f"array_sort(collect_list(struct(_slot, {struct} AS p))) AS _m"))
    outputs = []
    for h in horizons:
        lower = None if h.unbounded else f"_m[{1 + bounded.index(h)}].p"

        def total(n: str, lower=lower) -> str:
            return f"_m[0].p.{n}" if lower is None else f"(_m[0].p.{n} - {lower}.{n})"

        outputs += [f"{total(f'c{i}')} AS `{name}_{h.suffix}`" for i, (name, _) in enumerate(counts)]
        outputs += [f"{m.result(total)} AS `{m.name}_{h.suffix}`" for m in measures]
    return gathered.selectExpr(f"_k AS `{key}`", f"_pt AS `{ts}`", *outputs)


def attach_trailing(rows: DataFrame, features: DataFrame, key: str, ts: str,
                    count_columns: Sequence[str], multiplier: Column | None = None) -> DataFrame:
    """Left-joins trailing features to ``rows`` on (key, ts); missing counts become 0.

    ``multiplier`` scales the counts (for rows that stand for several identical input rows).
    """
    feats = features.withColumnRenamed(key, "_fk").withColumnRenamed(ts, "_ft")
    joined = rows.join(feats, (F.col(key) == F.col("_fk")) & (F.col(ts) == F.col("_ft")), "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in count_columns}
    if multiplier is not None:
        counts = {c: v * multiplier for c, v in counts.items()}
    return joined.withColumns(counts).drop("_fk", "_ft")
