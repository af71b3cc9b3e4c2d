"""Hand-off components against a brute-force union-find, and risk score bounds."""

from cartsentry.operators.graph import connected_components
from cartsentry.plans.reports import fraud_ring_risk, shopper_handoff_components


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 130)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = brute_components([e for e in edges if None not in e and e[0] != e[1]])
    assert got == want


def test_handoff_components_ignore_null_shoppers_and_repeats(spark):
    cols = "order_delivery_id bigint, shopper_id bigint"
    anomaly = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, None), (4, 20)], cols)
    swipes = spark.createDataFrame([(2, 11), (2, 11), (3, 30), (4, 20), (5, 40), (5, 41)], cols)
    got = sorted(tuple(r) for r in shopper_handoff_components(anomaly, swipes).collect())
    assert got == [(10, 10, 3), (11, 10, 3), (12, 10, 3), (40, 40, 2), (41, 40, 2)]


def test_risk_scores_stay_in_unit_interval(spark, data_dir):
    root = f"{data_dir}/odd"
    read = lambda t: spark.read.parquet(f"{root}/{t}.parquet")
    out = fraud_ring_risk(read("anomaly_features"), read("pos_swipes"), read("fraud_labels"), read("deliveries"),
                          rounds=4).collect()
    assert out
    for r in out:
        assert 0.0 <= r.seed_score <= 1.0 and 0.0 <= r.risk_score <= 1.0
        assert r.risk_score >= 0.5 * r.seed_score - 1e-12


def test_a_long_chain_is_one_component(spark):
    order = [(i * 37) % 101 + 1 for i in range(101)]
    chain = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(chain).collect()
    assert len(found) == 101 and {r["component"] for r in found} == {1}
