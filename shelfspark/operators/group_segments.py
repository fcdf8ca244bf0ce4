"""Segmentation of many groups of stores at once, each by its own components, cost curve and number of clusters.

A group may hold most of all stores, and there may be many groups. So every
step is one Spark job for all groups: rows of any group are spread over tasks,
and only sums, candidates and centers come to the driver. They grow with the
number of groups, not with the number of stores.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.segment import CANDIDATES_PER_CLUSTER, SEED_ROUNDS, _squared_distances, _start, in_tasks, lloyd_sweep, near_share, packed_points
from shelfspark.session import fresh_work_path

Centers = dict[tuple[int, int], np.ndarray]


def find_knees(curves: DataFrame, *keys: str) -> DataFrame:
    """Adds ``is_knee`` to any number of cost curves (keys..., k, sse), by the rule of ``segment.knee_index``."""
    curve = Window.partitionBy(*keys)
    along = curve.orderBy("k")
    scaled = lambda c: (F.col(c) - F.min(c).over(curve)) / F.nullif(F.max(c).over(curve) - F.min(c).over(curve), F.lit(0))
    height, before, behind = F.col("__height"), F.lag("__height").over(along), F.lead("__height").over(along)
    marked = (
        curves.withColumns({"__height": 1 - scaled("sse") - scaled("k"), "__step": 1 / F.nullif(F.count("*").over(curve) - 1, F.lit(0))})
        .withColumn("__peak", F.coalesce((height > before) & (height >= behind), F.lit(False)))
        .withColumn("__stretch", F.sum(F.col("__peak").cast("int")).over(along))  # from a peak to the one behind it
        .withColumn("__lowest", F.min("__height").over(Window.partitionBy(*keys, "__stretch")))
        .withColumn("__holds", F.col("__peak") & (height - F.col("__lowest") > F.col("__step")))
    )
    first = F.min(F.when(F.col("__holds"), F.col("k"))).over(curve)
    return marked.select(*curves.columns, F.coalesce(F.col("k") == first, F.lit(False)).alias("is_knee"))


def _sums(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
    """Per group and task: the number of vectors, their sum and the sum of their outer products."""
    for pdf in batches:
        for group, rows in pdf.groupby("g"):
            x = np.stack(rows["x"].to_numpy()).astype(float)
            values = np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
            yield pd.DataFrame({"g": group, "i": np.arange(len(values)), "v": values})


def group_axes(vectors: DataFrame, dims: int, n_components: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Mean and principal axes of each group ``g`` of vectors ``x``; an axis' first entry of largest size is positive."""
    sums: dict[int, np.ndarray] = {}
    for r in vectors.select("g", "x").mapInPandas(_sums, "g int, i int, v double").groupBy("g", "i").agg(F.sum("v").alias("v")).collect():
        sums.setdefault(r.g, np.zeros(1 + dims + dims * dims))[r.i] = r.v
    axes = {}
    for group, values in sums.items():
        mean = values[1 : dims + 1] / values[0]
        _, own = np.linalg.eigh(values[dims + 1 :].reshape(dims, dims) / values[0] - np.outer(mean, mean))
        own = own[:, ::-1][:, :n_components].T
        lead = [int(np.argmax(np.abs(a) >= np.abs(a).max() - 1e-9)) for a in own]
        own = own * np.array([-1.0 if a[i] < 0 else 1.0 for a, i in zip(own, lead)])[:, None]
        axes[group] = mean, np.vstack([own, np.zeros((n_components - len(own), dims))])
    return axes


def _candidates(points: DataFrame, k_max: int, seed: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Weighted candidates for the starting centers of each group, by k-means|| over all its points."""
    size = CANDIDATES_PER_CLUSTER * k_max
    found: dict[int, np.ndarray] = {r.g: np.array([r.x]) for r in points.groupBy("g").agg(F.min_by("x", F.xxhash64(F.lit(seed), "x")).alias("x")).collect()}

    def pick(batches):
        for pdf in batches:
            for group, rows in pdf.groupby("g"):
                distance = _squared_distances(np.stack(rows["x"].to_numpy()), found[group]).min(axis=1)
                u = ((rows["hash"].to_numpy().astype(np.uint64) >> np.uint64(11)) + 0.5) / 2.0**53
                far = distance > 0
                yield pd.DataFrame({"g": group, "x": rows["x"][far], "rank": -np.log(u[far]) / (rows["n"].to_numpy()[far] * distance[far])}).nsmallest(size, "rank", keep="all")

    def weigh(batches):
        for pdf in batches:
            for group, rows in pdf.groupby("g"):
                nearest = _squared_distances(np.stack(rows["x"].to_numpy()), found[group]).argmin(axis=1)
                yield pd.DataFrame({"g": group, "i": np.arange(len(found[group])), "n": np.bincount(nearest, rows["n"].to_numpy(), len(found[group]))})

    best = Window.partitionBy("g").orderBy("rank", "x")
    for number in range(SEED_ROUNDS):
        hashed = points.select("g", "x", "n", F.xxhash64(F.lit(seed), F.lit(number), "x").alias("hash"))
        picked = hashed.mapInPandas(pick, "g int, x array<double>, rank double").withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
        added: dict[int, list] = {}
        for r in picked.orderBy("g", "place").collect():
            added.setdefault(r.g, []).append(r.x)
        found = {g: np.vstack([old, added[g]]) if g in added else old for g, old in found.items()}
    weights = {g: np.zeros(len(c)) for g, c in found.items()}
    for r in points.select("g", "x", "n").mapInPandas(weigh, "g int, i int, n double").groupBy("g", "i").agg(F.sum("n").alias("n")).collect():
        weights[r.g][r.i] = r.n
    return {g: (c, weights[g]) for g, c in found.items()}


def _starts(spark, candidates: dict, wanted: list[tuple[int, int]], seed: int, attempt: int) -> Centers:
    """Starting centers for each group and k, found in parallel tasks from the candidates."""
    shared = spark.sparkContext.broadcast(candidates)

    def start(batches):
        for pdf in batches:
            for g, k in zip(pdf["g"].tolist(), pdf["k"].tolist()):
                centers = _start(*shared.value[g], k, np.random.default_rng([seed, g, k, attempt]))
                yield pd.DataFrame({"g": g, "k": k, "centers": [[c.tolist() for c in centers]]})

    tasks = spark.createDataFrame(wanted, "g int, k int").repartition(min(len(wanted), 200), "g", "k")
    return {(r.g, r.k): np.array(r.centers) for r in tasks.mapInPandas(start, "g int, k int, centers array<array<double>>").collect()}


def segment_groups(vectors: DataFrame, group: str, dims: int, n_components: int = 2, k_max: int = 25, seed: int = 7, max_iter: int = 300, attempts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Segments each group of vectors by itself: (segments, curves).

    ``vectors`` has key columns, ``group`` (null is a group too) and the array
    ``x``. Each group is projected on its own principal components, rounded to
    9 decimals, and clustered by k-means at the knee of its own cost curve, or
    as one cluster if there is no knee. ``segments`` has the key columns, the
    group, pc1, pc2, ..., k and ``cluster``, numbered by center; ``curves`` has
    the group, k, sse and is_knee. Both are written to the shared folder.
    """
    spark = vectors.sparkSession
    names = [r[0] for r in vectors.select(group).distinct().orderBy(F.asc_nulls_first(group)).collect()]
    numbers = spark.createDataFrame(list(enumerate(names)), f"g int, __name {vectors.schema[group].dataType.simpleString()}")
    written = lambda frame, name: (lambda path: (frame.write.parquet(path), spark.read.parquet(path))[1])(fresh_work_path(spark, name))
    numbered = written(vectors.join(numbers, F.col(group).eqNullSafe(F.col("__name"))).drop("__name"), "group-vectors")
    keys = [c for c in vectors.columns if c not in (group, "x")]

    axes = [(g, mean.tolist(), [a.tolist() for a in own]) for g, (mean, own) in group_axes(numbered, dims, n_components).items()]
    axes = spark.createDataFrame(axes, "g int, mean array<double>, axes array<array<double>>")
    centred = F.zip_with("x", "mean", lambda x, m: x - m)
    score = lambda a: F.round(F.aggregate(F.zip_with(centred, a, lambda x, w: x * w), F.lit(0.0), lambda s, v: s + v), 9) + 0.0
    scores = written(numbered.join(axes, "g").select(*keys, group, "g", F.transform("axes", score).alias("x")), "group-scores")

    points = written(scores.groupBy("g", "x").agg(F.count("*").alias("n")), "group-points")
    counts = {r.g: r["count"] for r in points.groupBy("g").count().collect()}
    most = {g: min(k_max, n) for g, n in counts.items()}
    packed = packed_points(in_tasks(points, sum(counts.values()), "g", "x"))
    candidates = _candidates(points, k_max, seed)
    pending = [(g, k) for g, top in most.items() for k in range(1, top + 1)]
    centers, costs = {}, {}
    for attempt in range(attempts):
        if pending:
            found = lloyd_sweep(packed, n_components, _starts(spark, candidates, pending, seed, attempt), near_share(sum(counts.values()), n_components), max_iter)
            found = {key: fit for key, fit in found.items() if fit is not None and min(fit.sizes) > 0}
            centers, costs = centers | {key: np.array(fit.centers) for key, fit in found.items()}, costs | {key: fit.sse for key, fit in found.items()}
            pending = [key for key in pending if key not in centers]
    if pending:
        raise RuntimeError(f"k-means found no partition without empty clusters for (group, k) {sorted(pending)[:10]}")

    curves = spark.createDataFrame([(g, k, cost) for (g, k), cost in costs.items()], "g int, k int, sse double")
    curves = written(find_knees(curves, "g").join(numbers, "g").select("g", F.col("__name").alias(group), "k", "sse", "is_knee"), "group-curves")
    chosen = {g: 1 for g in most} | {r.g: r.k for r in curves.where("is_knee").select("g", "k").collect()}
    fits = spark.createDataFrame([(g, k, [c.tolist() for c in centers[g, k][np.lexsort(centers[g, k].T[::-1])]]) for g, k in chosen.items()], "g int, k int, centers array<array<double>>")
    distance = lambda c: F.aggregate(F.zip_with("x", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    nearest = F.array_min(F.transform("centers", lambda c, i: F.struct(distance(c).alias("d"), i.alias("cluster"))))["cluster"]
    columns = [F.col("x")[i].alias(f"pc{i + 1}") for i in range(n_components)]
    segments = scores.join(fits, "g").select(*keys, group, *columns, "k", nearest.cast("int").alias("cluster"))
    return written(segments, "group-segments"), curves.drop("g")
