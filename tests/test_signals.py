"""Change points of shopper behaviour against a search over every split."""

import datetime as dt
import random
from math import inf, isclose, nan

from cartsentry.plans.signals import shopper_behaviour_change_points

START = dt.datetime(2024, 1, 1)


def best_split(rows, min_side):
    """(share, time, mean before, mean after) of the best split of (time, value) rows."""
    values = [v for _, v in rows]
    mean = sum(values) / len(values)
    spread = sum((v - mean) ** 2 for v in values)
    found = []
    for t in sorted({t for t, _ in rows}):
        a, b = [v for at, v in rows if at < t], [v for at, v in rows if at >= t]
        if min(len(a), len(b)) >= min_side and min(values) < max(values):
            gap = sum(a) / len(a) - sum(b) / len(b)
            found.append((len(a) * len(b) / len(values) * gap ** 2 / spread, t, sum(a) / len(a), sum(b) / len(b)))
    return max(found, default=None, key=lambda f: f[0])


def test_change_points_match_a_full_search(spark):
    rnd = random.Random(4)
    rows = []
    for shopper, n, jump in ((1, 60, 30), (2, 25, 12), (3, 9, 4), (None, 20, 10)):
        for i in range(n):
            at = START + dt.timedelta(hours=3 * (i // 2))
            a = rnd.choice([None, nan, inf]) if rnd.random() < 0.2 else rnd.gauss(5 if i < jump else 8, 1)
            rows.append((shopper, at, a, 2.5, i if shopper == 1 else None))
    rnd.shuffle(rows)
    schema = "shopper_id bigint, delivery_created_date_time_utc timestamp_ntz, a double, same double, whole bigint"
    got = {(r.shopper_id, r.feature): r for r in shopper_behaviour_change_points(
        spark.createDataFrame(rows, schema), 4, ("a", "same", "whole")).collect()}
    want = {}
    for shopper in (1, 2, 3):
        for k, feature in ((2, "a"), (4, "whole")):
            known = [(r[1], r[k]) for r in rows if r[0] == shopper and r[k] is not None and abs(r[k]) < inf]
            if known and best_split(known, 4):
                want[shopper, feature] = (len(known), *best_split(known, 4))
    assert set(got) == set(want) and {(1, "a"), (1, "whole"), (2, "a")} <= set(want)
    for key, (n, share, at, before, after) in want.items():
        r = got[key]
        assert (r.n, r.changed_at) == (n, at), key
        assert all(isclose(x, y, rel_tol=1e-9) for x, y in ((r.explained_share, share), (r.mean_before, before), (r.mean_after, after)))
