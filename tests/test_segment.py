import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.operators import segment

SQUARE = [(0.0, 0.0, 7.0), (0.0, 1.0, 7.0), (4.0, 0.0, 7.0), (4.0, 1.0, 7.0)]


def _features(spark, pts):
    return spark.createDataFrame(
        [(i + 1, 10, [float(v) for v in p]) for i, p in enumerate(pts)], "store_id long, dbkey long, features array<double>"
    )


def test_knee_of_a_convex_decreasing_curve():
    assert segment.knee_index(list(range(1, 8)), [100, 40, 15, 12, 10, 9, 8]) == 2


def test_knee_is_the_first_peak_that_holds():
    costs = [3.37, 3.31, 3.18, 2.81, 2.42, 2.08, 1.91, 1.39, 1.34, 1.23, 1.2, 1.17, 1.17, 1.16, 1.1, 1.09, 1.05, 1.03, 1.03, 1.02, 1.02, 1.01, 1.01, 1.0, 1.0]
    assert segment.knee_index(list(range(1, 26)), costs) == 9


def test_sweep_with_very_many_copies_has_every_k(spark):
    rows = spark.range(12 * 2000).selectExpr("array(double(id % 12), double((id % 12) * (id % 12))) as x")
    curve, fits, _ = segment.kmeans_sweep(rows.repartition(5), 2, 25, seed=3)
    assert [k for k, _ in curve] == list(range(1, 13))
    assert curve[-1][1] == 0 and all(min(f.sizes) > 0 for f in fits.values())


def test_no_knee_on_a_straight_line():
    assert segment.knee_index(list(range(1, 8)), [70, 60, 50, 40, 30, 20, 10]) is None
    with pytest.raises(ValueError):
        segment.choose_k([(k, 80.0 - 10 * k) for k in range(1, 8)])


def test_pca_matches_the_worked_example(spark):
    feats = _features(spark, SQUARE)
    fit = segment.fit_pca(feats, 3)
    curve = [r["cumulative_percent"] for r in segment.variance_curve(fit, spark).orderBy("component").collect()]
    assert curve[0] == pytest.approx(94.1176, abs=1e-3)
    assert curve[1] == pytest.approx(100.0)
    scores = segment.project(feats, fit, 2).orderBy("store_id").select("pc1", "pc2").collect()
    assert [(round(a, 9), round(b, 9)) for a, b in scores] == [(-2, -0.5), (-2, 0.5), (2, -0.5), (2, 0.5)]


def test_pca_matches_numpy_on_random_points(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 4)) * [3.0, 1.0, 0.5, 0.1]
    feats = _features(spark, pts.tolist())
    fit = segment.fit_pca(feats, 4)
    centred = pts - pts.mean(axis=0)
    vals = np.linalg.eigvalsh(np.cov(centred.T))[::-1]
    assert fit.explained == pytest.approx(list(vals / vals.sum()), abs=1e-9)
    got = np.array(segment.project(feats, fit, 2).orderBy("store_id").select("pc1", "pc2").collect())
    _, vecs = np.linalg.eigh(np.cov(centred.T))
    for j in range(2):
        v = vecs[:, ::-1][:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert got[:, j] == pytest.approx(centred @ v, abs=1e-9)


def test_constant_points_have_no_explained_ratio(spark):
    fit = segment.fit_pca(_features(spark, [(1.0, 2.0)] * 3), 2)
    assert fit.explained == [None, None]


def test_sweep_costs_and_fixed_point_clusters(spark):
    pts = spark.createDataFrame(
        [(i + 1, 10, [float(x), float(y)]) for i, (x, y, _) in enumerate(SQUARE)], "store_id long, dbkey long, x array<double>"
    )
    curve, fits, vec = segment.kmeans_sweep(pts, 2, 25, seed=1)
    costs = dict(curve)
    assert [k for k, _ in curve] == [1, 2, 3, 4]
    assert costs[1] == pytest.approx(17.0)
    assert costs[2] == pytest.approx(1.0)
    labels = segment.label_points(vec, fits[2], 2).orderBy("store_id").collect()
    assert [r["cluster"] for r in labels] == [0, 0, 1, 1]
    assert [list(r["centroid"]) for r in labels] == [[0.0, 0.5], [0.0, 0.5], [4.0, 0.5], [4.0, 0.5]]


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.vstack([c + rng.normal(scale=0.3, size=(30, 2)) for c in centres])
    df = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(pts)], "store_id long, dbkey long, x array<double>")
    curve, fits, vec = segment.kmeans_sweep(df, 2, 8, seed=11)
    k = segment.choose_k(curve)
    assert k == 3
    rows = segment.label_points(vec, fits[k], 2).orderBy("store_id").collect()
    labels = np.array([r["cluster"] for r in rows])
    for block in range(3):
        assert len(set(labels[block * 30 : (block + 1) * 30])) == 1
    # fixed point: each point is nearest its own centroid, centroids are member means
    cents = {r["cluster"]: np.array(r["centroid"]) for r in rows}
    for i, p in enumerate(pts):
        d = {c: np.linalg.norm(p - v) for c, v in cents.items()}
        assert min(d, key=d.get) == labels[i]
    for c, v in cents.items():
        assert pts[labels == c].mean(axis=0) == pytest.approx(v, abs=1e-9)


def _brute_silhouette(pts, groups):
    pts = np.asarray(pts, dtype=float)
    groups = np.asarray(groups)
    s = []
    for i in range(len(pts)):
        d = np.linalg.norm(pts - pts[i], axis=1)
        own = groups == groups[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[groups == g].mean() for g in set(groups) if g != groups[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def _points(spark, pts, groups):
    return spark.createDataFrame(
        [(i, 0, str(g), [float(v) for v in p]) for i, (p, g) in enumerate(zip(pts, groups))], "k1 long, k2 long, grp string, x array<double>"
    )


def test_silhouette_worked_example(spark):
    pts = [(0, 0), (0, 1), (4, 0), (4, 1)]
    row = segment.silhouette(_points(spark, pts, [0, 0, 1, 1])).first()
    assert row["silhouette"] == pytest.approx(0.7538, abs=1e-4)
    assert row["groups"] == 2 and row["points"] == 4


@pytest.mark.parametrize("block_size", [3, 7, 1000])
def test_silhouette_equals_brute_force_for_any_block_size(spark, block_size):
    rng = np.random.default_rng(9)
    pts = rng.normal(size=(23, 3))
    groups = rng.integers(0, 4, size=23)
    groups[0] = 9  # a group of one point scores 0
    got = segment.silhouette(_points(spark, pts, groups), block_size=block_size).first()["silhouette"]
    assert got == pytest.approx(_brute_silhouette(pts, groups), abs=1e-12)


def test_silhouette_needs_two_groups(spark):
    assert segment.silhouette(_points(spark, [(0, 0), (1, 1)], [0, 0])).first()["silhouette"] is None


def test_sampled_silhouette_scores_a_repeatable_sample(spark):
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(60, 2))
    groups = (pts[:, 0] > 0).astype(int)
    points = _points(spark, pts, groups)
    a = segment.silhouette(points, queries=segment.hash_sample(points, 25), block_size=16).first()
    b = segment.silhouette(points, queries=segment.hash_sample(points, 25), block_size=16).first()
    assert a["scored"] == 25 and a["points"] == 60
    assert a["silhouette"] == b["silhouette"]
    assert abs(a["silhouette"] - _brute_silhouette(pts, groups)) < 0.15


def test_minmax_scaling(spark):
    feats = _features(spark, SQUARE).withColumn("brands", F.array(F.lit("A"), F.lit("B"), F.lit("C")))
    rows = segment.minmax_long(feats, ["A", "B", "C"]).collect()
    assert {r["scaled"] for r in rows if r["brand"] == "C"} == {0.0}
    assert {r["scaled"] for r in rows if r["brand"] == "A"} == {0.0, 1.0}
    assert all(0.0 <= r["scaled"] <= 1.0 for r in rows)
    assert not any(math.isnan(r["scaled"]) for r in rows)


def test_store_segments_are_a_numbered_fixed_point(spark, small):
    from shelfspark import queries as q

    table = q.kmeans_store_clusters(spark, small).collect()
    scores = {(r["store_id"], r["dbkey"]): np.array([r["pc1"], r["pc2"]]) for r in q.pca_store_scores(spark, small).collect()}
    cents = {}
    for r in table:
        cents[r["cluster"]] = np.array([r["centroid_1"], r["centroid_2"]])
    order = sorted(cents, key=lambda c: tuple(cents[c]))
    assert order == list(range(len(cents)))
    labels = {(r["store_id"], r["dbkey"]): r["cluster"] for r in table}
    for key, p in scores.items():
        d = {c: np.linalg.norm(p - v) for c, v in cents.items()}
        assert d[labels[key]] == pytest.approx(min(d.values()), abs=1e-12)
    for c, v in cents.items():
        members = np.array([scores[k] for k, lab in labels.items() if lab == c])
        assert len(members) > 0
        assert members.mean(axis=0) == pytest.approx(v, abs=1e-9)


def test_kmeans_starts_in_a_small_far_group(spark):
    near = spark.range(60_000).select(F.array(F.col("id") % 2 * 10 + F.rand(1), F.rand(2)).alias("x"))
    far = spark.range(5).select(F.array(F.lit(1000.0) + F.rand(3), F.rand(4)).alias("x"))
    _, fits, points = segment.kmeans_sweep(near.union(far), 2, 2, seed=3)
    assert sorted(fits[2].sizes) == [5, 60_000]
    assert points.rdd.getNumPartitions() == near.union(far).rdd.getNumPartitions() > 1


def test_a_given_k_above_the_sweep_is_fitted(spark):
    points = spark.range(96).selectExpr("id as store_id", "1L as dbkey", "array(double(id % 32), double((id % 32) * (id % 32))) as x")
    _, fits, kept = segment.kmeans_sweep(points, 2, 25, seed=3, k=30)
    labels = segment.label_points(kept, fits[30], 2).select("cluster").distinct().collect()
    assert sorted(r.cluster for r in labels) == list(range(30))
    for k in (0, 33):
        with pytest.raises(ValueError):
            segment.kmeans_sweep(points, 2, 25, seed=3, k=k)


def test_first_of_tied_loadings_is_positive(spark):
    # With two shares that sum to 1, both loadings have the same size but for rounding.
    for seed in range(6):
        shares = np.random.default_rng(seed).random(9).tolist()
        fit = segment.fit_pca(_features(spark, [(x, 1 - x) for x in shares]), 2)
        assert fit.axes[0, 0] > 0


def test_passes_over_few_points_take_few_tasks(spark):
    context = spark.sparkContext
    points = spark.range(600).select(F.array(F.rand(1), F.rand(2)).alias("x")).repartition(60)
    context.setJobGroup("few points", "k-means over 600 points in 60 partitions")
    segment.kmeans_sweep(points, 2, 12, seed=3)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("few points") for s in tracker.getJobInfo(j).stageIds]
    assert 60 <= sum(s.numTasks for s in stages if s) < 900


def test_silhouette_copies_no_points_through_a_shuffle(spark, capsys):
    rng = np.random.default_rng(4)
    result = segment.silhouette(_points(spark, rng.normal(size=(40, 2)), rng.integers(0, 3, size=40)), block_size=8)
    result.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "explode" not in plan


def test_passes_over_many_points_are_few_and_end_at_a_fixed_point(spark, monkeypatch):
    monkeypatch.setattr(segment, "NEAR_VALUES", 6000)  # a tenth of the points
    points = spark.range(20_000).select("id", F.array(F.rand(1), F.rand(2)).alias("x")).repartition(4)
    context = spark.sparkContext
    context.setJobGroup("many points", "k-means over even points, whose clusters settle slowly")
    curve, fits, kept = segment.kmeans_sweep(points, 2, 12, seed=3)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("many points")) < 90
    x = np.array([r.x for r in kept.collect()])
    for k, fit in fits.items():
        distance = ((x[:, None] - np.array(fit.centers)) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        assert np.bincount(label, minlength=k).tolist() == fit.sizes
        assert np.array([x[label == j].mean(axis=0) for j in range(k)]) == pytest.approx(np.array(fit.centers), abs=1e-9)
        assert dict(curve)[k] == pytest.approx(distance.min(axis=1).sum())
