"""Churn quality on held-out persons, reuse of stored models, the k-means fixed
point and the loyalty rule, each checked against a direct computation."""

from __future__ import annotations

import math

import pytest

from martcraft.operators import features, models
from martcraft.plans import modeling
from martcraft.sources.raw import load_churn_labels, load_raw_tables


def test_churn_model_quality_and_stored_reuse(spark, data_dir, store):
    root = str(data_dir / "sf0.01")
    mart = features.user_features(load_raw_tables(spark, root)).cache()
    labels = load_churn_labels(spark, root)
    model = modeling.train_and_store_churn_model(store, mart, labels)
    scores = models.score_churn(model, mart)
    assert models.holdout_auc(scores, labels) >= 0.75
    first = {(r.user_id, r.region): r.churn_probability for r in scores.collect()}
    assert len(first) == mart.count()
    assert all(p is not None and 0.0 <= p <= 1.0 for p in first.values())
    again = {(r.user_id, r.region): r.churn_probability
             for r in models.score_churn(modeling.load_churn_model(store), mart).collect()}
    assert again == first
    mart.unpersist()


def _standardise(rows, scaling):
    by = {r.feature: r for r in scaling}
    out = []
    for r in rows:
        x = []
        for c in models.SEGMENT_FEATURES:
            std = by[c].std or 0.0
            x.append(0.0 if std == 0 else (r[c] - by[c].mean) / std)
        out.append(x)
    return out


def test_kmeans_assignment_is_a_fixed_point(spark, data_dir, store):
    mart = features.user_features(load_raw_tables(spark, str(data_dir / "odd")))
    assigned = modeling.fit_and_store_segments(store, mart)
    feats = models._numeric_features(mart).select(
        "user_id", "region", *[f"f_{c}" for c in models.SEGMENT_FEATURES]).collect()
    clusters = {(r.user_id, r.region): r.cluster for r in assigned.collect()}
    assert set(clusters.values()) == set(range(5))
    # Brute force: standardise with population statistics computed here.
    n = len(feats)
    scaling = []
    for c in models.SEGMENT_FEATURES:
        vals = [r[f"f_{c}"] for r in feats]
        mean = sum(vals) / n
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / n)
        scaling.append(type("S", (), {"feature": c, "mean": mean, "std": std}))
    rows = [{c: r[f"f_{c}"] for c in models.SEGMENT_FEATURES} for r in feats]
    xs = _standardise(rows, scaling)
    labels = [clusters[(r.user_id, r.region)] for r in feats]
    centroids = []
    for j in range(5):
        members = [x for x, lab in zip(xs, labels) if lab == j]
        centroids.append([sum(col) / len(members) for col in zip(*members)])
    for x, lab in zip(xs, labels):
        dist = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids]
        assert dist[lab] <= min(dist) * (1 + 1e-6) + 1e-9


def test_assignment_uses_stored_centroids(spark, data_dir, store):
    mart = features.user_features(load_raw_tables(spark, str(data_dir / "sf0.001")))
    fitted = {(r.user_id, r.region): r.cluster for r in modeling.fit_and_store_segments(store, mart).collect()}
    centroids, scaling = modeling.load_segments(store)
    assigned = {(r.user_id, r.region): r.cluster for r in models.assign_segments(mart, centroids, scaling).collect()}
    assert assigned == fitted


def test_loyal_customers_match_the_rule(spark, data_dir):
    mart = features.user_features(load_raw_tables(spark, str(data_dir / "odd")))
    got = {(r.user_id, r.region) for r in models.loyal_customers(mart).collect()}
    want = set()
    for r in mart.collect():
        days = None if r.lifetime is None else r.lifetime.days  # NULL when every purchase time is missing
        rated_ok = r.num_orders_with_rating == 0 or r.avg_order_rating >= 4
        if r.total_orders >= 3 and days is not None and days >= 30 and r.num_canceled_orders == 0 and rated_ok:
            want.add((r.user_id, r.region))
    assert got == want and got


def test_too_few_distinct_rows_for_the_segments(spark, data_dir):
    mart = features.user_features(load_raw_tables(spark, str(data_dir / "sf0.001"))).limit(3)
    repeated = mart.crossJoin(spark.range(20)).drop("id")  # sixty rows, three of them distinct
    with pytest.raises(ValueError):
        models.fit_segments(repeated, 5)
