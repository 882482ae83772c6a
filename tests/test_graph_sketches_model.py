"""Customer groups against a brute-force union-find, sketches against exact counts, the model on held-out rows."""

import math

from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.operators.graph import linked_components
from cartflow.plans.returns_model import held_out_auc, return_features


def union_find_groups(pairs):
    """Brute force: components of entities sharing a group, smallest id as label, linked entities only."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for e, g in pairs:
        if e is None or g is None:
            continue
        by_group.setdefault(g, set()).add(e)
    for members in by_group.values():
        if len(members) < 2:
            continue
        members = sorted(members)
        for m in members:
            parent.setdefault(m, m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    return {e: (min(c), len(c)) for c in comps.values() for e in c}


def test_linked_components_on_made_up_memberships(spark):
    # Made-up memberships: a chain a-b-c through two groups, a separate pair, a loner, nulls and repeats.
    rows = [("c", "g1"), ("b", "g1"), ("b", "g2"), ("a", "g2"), ("a", "g2"), ("x", "g3"), ("y", "g3"),
            ("z", "g4"), (None, "g1"), ("q", None)]
    df = spark.createDataFrame(rows, "entity string, grp string")
    got = {r["entity"]: (r["component"], r["component_size"])
           for r in linked_components(df, "entity", "grp").collect()}
    assert got == union_find_groups(rows)
    assert got["c"] == ("a", 3)


def test_shared_session_groups_match_brute_force(spark, odd):
    load = jobs.nightly_load(spark, odd)
    pairs = [(r[0], r[1]) for r in load.kept_web.select("customer_id", "session").distinct().collect()]
    got = {r["customer_id"]: (r["group_id"], r["group_size"])
           for r in jobs.shared_session_customer_groups(spark, odd).collect()}
    assert got == union_find_groups(pairs)


def test_sessions_estimate_bounds(spark, odd):
    kept = jobs.nightly_load(spark, odd).kept_web
    exact = {r[0]: r[1] for r in kept.groupBy("customer_id").agg(F.count_distinct("session")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_sessions_per_customer(spark, odd).collect()}
    assert set(est) == set(exact)
    within = sum(1 for c in exact if abs(est[c] - exact[c]) <= 0.05 * max(exact[c], 1))
    assert within >= 0.95 * len(exact)
    assert all(est[c] == exact[c] for c in exact if exact[c] <= 10)
    assert all(abs(est[c] - exact[c]) <= 0.15 * exact[c] for c in exact if exact[c] >= 1000)


def test_daily_customers_estimate_bounds(spark, odd):
    exact = {r["day"]: (r["customers"], r["events"]) for r in jobs.daily_active_customers(spark, odd).collect()}
    est = {r["day"]: (r["customers_estimate"], r["events"]) for r in jobs.approx_daily_distinct_customers(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(est[d][1] == exact[d][1] for d in exact)
    within = sum(1 for d in exact if abs(est[d][0] - exact[d][0]) <= 0.05 * exact[d][0])
    assert within >= 0.95 * len(exact)


def test_amount_quantiles_rank_error(spark, odd):
    fact = jobs.nightly_load(spark, odd).fact_sales.where(F.col("amount_usd").isNotNull())
    values = {}
    for r in fact.select("currency", "amount_usd").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["currency"]: r for r in jobs.approx_amount_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cur]["n"] == n
        for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            q = got[cur][name]
            assert q in vals
            # Ranks held by q: 0-based lo .. 1-based hi (a run of equal values spans several ranks).
            lo, hi = vals.index(q), n - vals[::-1].index(q)
            target = p * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(0.01 * n, 1)


def test_top_viewed_products_bounds(spark, odd):
    views = jobs.nightly_load(spark, odd).kept_web.where(F.col("event") == "view")
    exact = {r[0]: r[1] for r in views.groupBy("product_id").count().collect() if r[0] is not None}
    n = sum(exact.values())
    got = jobs.approx_top_viewed_products(spark, odd).collect()
    assert len(got) <= 10
    est = [r["views_estimate"] for r in got]
    assert est == sorted(est, reverse=True)
    for r in got:
        assert exact[r["product_id"]] <= r["views_estimate"] <= exact[r["product_id"]] + 0.001 * n
    heavy = {p for p, c in exact.items() if c > n / 10}
    assert heavy <= {r["product_id"] for r in got}


def test_return_model_beats_chance_on_held_out_rows(spark, odd):
    load = jobs.nightly_load(spark, odd)
    feats = return_features(load.sales_pairs, load.dim_customers)
    auc = held_out_auc(feats)
    assert not math.isnan(auc) and auc > 0.55


def test_return_model_scores_every_sale(spark, odd):
    scored = jobs.return_propensity_model(spark, odd)
    fact = jobs.nightly_load(spark, odd).fact_sales
    assert scored.count() == fact.count()
    assert scored.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_long_chain_settles(spark):
    # Made-up chain: customer i shares group i with customer i + 1, so the component's diameter is 200.
    rows = [(f"c{i:04d}", f"g{i}") for i in range(200)] + [(f"c{i + 1:04d}", f"g{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "entity string, grp string")
    got = {r["entity"]: (r["component"], r["component_size"]) for r in linked_components(df, "entity", "grp").collect()}
    assert got == union_find_groups(rows)
