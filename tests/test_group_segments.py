"""Segmentation of many groups at once, against the rules for one group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark import queries as q
from shelfspark.operators.group_segments import find_knees, segment_groups
from shelfspark.operators.segment import fit_pca, knee_index, project


def test_knees_of_many_curves_equal_those_of_each(spark):
    random = np.random.default_rng(4)
    curves = {str(i): np.sort(random.random(random.integers(1, 26)) ** 3)[::-1] * 100 for i in range(60)}
    curves |= {"example": [100, 40, 15, 12, 10, 9, 8], "line": [70, 60, 50, 40, 30], "flat": [5, 5, 5, 5], None: [9, 3, 2, 1.5, 1]}
    rows = [(name, k, float(cost)) for name, costs in curves.items() for k, cost in enumerate(costs, 1)]
    found = find_knees(spark.createDataFrame(rows, "curve string, k int, sse double"), "curve").where("is_knee").collect()
    expected = {name: knee_index(range(1, len(costs) + 1), costs) for name, costs in curves.items()}
    assert {r.curve: r.k - 1 for r in found} == {name: place for name, place in expected.items() if place is not None}
    assert len(found) == len({r.curve for r in found}) > 20


def check_laws(segments, curves, group):
    """No cluster is empty, each point is nearest its own cluster's mean, clusters are numbered by mean, k is the knee."""
    for name, own in segments.groupby(group, dropna=False):
        x, labels, k = own[["pc1", "pc2"]].to_numpy(), own.cluster.to_numpy(), own.k.iloc[0]
        assert sorted(set(labels)) == list(range(k)) and own.k.nunique() == 1
        means = np.array([x[labels == j].mean(axis=0) for j in range(k)])
        distance = ((x[:, None] - means[None]) ** 2).sum(axis=2)
        assert (distance[np.arange(len(x)), labels] <= distance.min(axis=1) + 1e-9).all()
        assert [tuple(m) for m in np.round(means, 9)] == sorted(tuple(m) for m in np.round(means, 9))
        curve = curves[curves[group].isna() if name is None or name != name else curves[group] == name].sort_values("k")
        place = knee_index(curve.k, curve.sse)
        assert k == (1 if place is None else curve.k.iloc[place])
        assert curve.sse.iloc[0] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), abs=1e-6)


def test_groups_are_segmented_by_themselves(spark):
    random = np.random.default_rng(8)
    spots = random.random((4, 3)) * 10
    rows = [(i, "large", (spots[i % 4] + random.normal(0, 0.05, 3)).tolist()) for i in range(200)]
    rows += [(300 + i, None, (spots[i % 3] + random.normal(0, 0.05, 3)).tolist()) for i in range(60)] + [(900, "single", [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "id long, region string, x array<double>").repartition(5)
    segments, curves = segment_groups(vectors, "region", 3, k_max=8)
    segments, curves = segments.toPandas(), curves.toPandas()
    assert len(segments) == len(rows)
    check_laws(segments, curves, "region")
    assert segments[segments.region == "large"].k.iloc[0] > 1
    assert segments[segments.region == "single"][["pc1", "pc2", "k", "cluster"]].values.tolist() == [[0, 0, 1, 0]]
    alone = vectors.where("region = 'large'").select("id", F.col("x").alias("features"))
    scores = {r.id: (r.pc1, r.pc2) for r in project(alone, fit_pca(alone, 3), 2).collect()}
    for r in segments[segments.region == "large"].itertuples():
        assert (r.pc1, r.pc2) == pytest.approx(scores[r.id], abs=1e-8)


def test_geography_segments_cover_all_store_rows(spark, small):
    found = q.geography_segments(spark, small).toPandas()
    metrics = q.brand_metrics(spark, small).select("store_id", "dbkey", "geography").distinct().collect()
    assert sorted(map(str, found[["store_id", "dbkey", "geography"]].itertuples(index=False, name=None))) == sorted(str(tuple(r)) for r in metrics)
    assert (found.groupby("geography").cluster.nunique() == found.groupby("geography").k.first()).all()
