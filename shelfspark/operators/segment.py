"""Store segmentation: sales-share vectors, PCA, a k-means sweep and silhouettes.

Points are store rows: one sales-share vector per (store_id, dbkey), brands in
code-point order. Only bounded results reach the Spark driver: per-brand means and
ranges, the d x d principal axes, at most ``k_max`` centroids per fit and the
``k_max``-point cost curve. Fitting, projecting, labelling and scoring all
run on the cluster.

A store on several planograms has one vector in several store rows, so equal
points are kept once with their count wherever all points are read again.

The silhouette has no shortcut for Euclidean distance: every point needs its
mean distance to every group. Points are packed into blocks, a row each, and
every pair of blocks meets in a cross join, which copies no point through a
shuffle. Tasks compute the distances with NumPy and emit sums by query point and group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("store_id", "dbkey")


# features -------------------------------------------------------------------
def share_features(frame: DataFrame, brands: list[str]) -> DataFrame:
    """(store_id, dbkey, features, brands): sales shares in brand order, NULL as 0."""
    brand_arr = F.array(*[F.lit(b) for b in brands]) if brands else F.array().cast("array<string>")
    return frame.select(
        *KEYS,
        F.transform("items", lambda x: F.coalesce(x["sales_share"], F.lit(0.0))).alias("features"),
        brand_arr.alias("brands"),
    )


def feature_ranges(features: DataFrame, d: int) -> list[tuple[float, float]]:
    """(min, max) of every feature over all points: 2d numbers."""
    aggs = []
    for i in range(d):
        aggs += [F.min(F.col("features")[i]), F.max(F.col("features")[i])]
    if not aggs:
        return []
    row = features.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(d)]


def minmax_scaled(features: DataFrame, d: int) -> DataFrame:
    """Features scaled per brand to [0, 1] over all store rows; 0 for a
    constant brand. The unscaled vector is kept as ``raw``."""
    ranges = feature_ranges(features, d)
    scaled = []
    for i, (lo, hi) in enumerate(ranges):
        x = F.col("features")[i]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((x - F.lit(lo)) / F.lit(hi - lo))
    arr = F.array(*scaled) if scaled else F.array().cast("array<double>")
    return features.withColumn("raw", F.col("features")).withColumn("features", arr)


def minmax_long(features: DataFrame, brands: list[str]) -> DataFrame:
    """(store_id, dbkey, brand, share, scaled), one row per store row and
    brand, in one projection of the feature rows."""
    scaled = minmax_scaled(features, len(brands)).select(*KEYS, F.col("features").alias("scaled"), "raw")
    brand_arr = F.array(*[F.lit(b) for b in brands]) if brands else F.array().cast("array<string>")
    return scaled.select(
        *KEYS,
        F.inline(F.arrays_zip(brand_arr.alias("brand"), F.col("raw").alias("share"), F.col("scaled").alias("scaled"))),
    )


# PCA ------------------------------------------------------------------------
@dataclass
class PcaFit:
    """Principal axes of a point set.

    mean        per-feature mean
    axes        d x d matrix, column j the unit axis of the j-th largest
                eigenvalue, signed so that its largest-magnitude entry is positive
    explained   eigenvalue ratios, NULL (None) when all points are equal
    """

    mean: np.ndarray
    axes: np.ndarray
    explained: list[float | None]
    n_points: int


def fit_pca(features: DataFrame, d: int) -> PcaFit:
    """Fit PCA with MLlib (covariance aggregated on the cluster, the d x d
    eigenproblem solved on the Spark driver)."""
    stats = features.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(d)]
    ).first()
    n = stats["n"]
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    if d == 0 or n < 2:
        return PcaFit(mean, np.eye(d), [None] * d, n)
    vec = features.select(array_to_vector("features").alias("v"))
    model = PCA(k=d, inputCol="v", outputCol="p").fit(vec)
    axes = model.pc.toArray().copy()
    for j in range(axes.shape[1]):
        col = axes[:, j]
        size = np.abs(col)
        lead = int(np.argmax(size >= size.max() - 1e-9))  # entries that differ by rounding alone are tied
        if col[lead] < 0:
            axes[:, j] = -col
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    explained = [None if (r is None or math.isnan(r)) else r for r in ratios]
    return PcaFit(mean, axes, explained, n)


def variance_curve(fit: PcaFit, spark) -> DataFrame:
    """(component, explained_ratio, cumulative_percent), one row per component."""
    rows = []
    running = 0.0
    for j, r in enumerate(fit.explained, start=1):
        if r is None:
            rows.append((j, None, None))
        else:
            running += r
            rows.append((j, r, 100.0 * running))
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative_percent double")


def project(features: DataFrame, fit: PcaFit, n_components: int) -> DataFrame:
    """Adds pc1..pcN: centred points times the principal axes, as native expressions."""
    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")
    centred = F.zip_with("features", numbers(fit.mean), lambda x, m: x - m)
    scores = {}
    for j in range(n_components):
        score = F.lit(0.0)
        if j < fit.axes.shape[1]:
            score = F.aggregate(F.zip_with(centred, numbers(fit.axes[:, j]), lambda x, a: x * a), score, lambda s, x: s + x)
        scores[f"pc{j + 1}"] = score
    return features.withColumns(scores)


# k-means ----------------------------------------------------------------------
def knee_index(ks: list[float], costs: list[float]) -> int | None:
    """The place of the knee of a falling cost curve, or None.

    Both axes are scaled to [0, 1]; the curve's height over the falling
    diagonal is then 1 - cost - k. The knee is the first peak of that height
    behind which it falls by more than the mean step of k before it peaks again.
    """
    k, cost = np.asarray(ks, float), np.asarray(costs, float)
    if len(k) < 3 or np.ptp(k) == 0 or np.ptp(cost) == 0:
        return None
    height = 1 - (cost - cost.min()) / np.ptp(cost) - (k - k.min()) / np.ptp(k)
    peaks = np.flatnonzero((height[1:-1] > height[:-2]) & (height[1:-1] >= height[2:])) + 1
    for peak, following in zip(peaks, [*peaks[1:], len(height)]):  # nothing to do without a peak
        if height[peak] - height[peak:following].min() > 1 / (len(k) - 1):
            return int(peak)
    return None


def total_sse(points: DataFrame, dims: int) -> float:
    """Sum of squared distances to the overall mean (k = 1), exactly."""
    aggs = [F.var_pop(F.col("x")[i]) for i in range(dims)]
    row = points.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    n = row[0]
    if not n:
        return 0.0
    return float(n * sum((v or 0.0) for v in row[1:]))


@dataclass
class KMeansFit:
    """A converged k-means partition: ``centers`` are the member means and
    every point is nearest its own center; ``sse`` is its within-cluster
    sum of squares."""

    k: int
    sse: float
    centers: list[list[float]]
    sizes: list[int]


# Rounds of k-means||, each of which picks this many candidates for every cluster.
SEED_ROUNDS = 5
CANDIDATES_PER_CLUSTER = 4
# Starts tried on the candidates for every k.
STARTS = 8


# Points that a task of a pass over all points has at least, and the most tasks of a pass.
POINTS_PER_TASK = 20_000
MOST_TASKS = 256
# Numbers in the points that every k iterates on between two passes over all points.
NEAR_VALUES = 150_000


def near_share(count: int, dims: int) -> float:
    """The part of ``count`` points that ``lloyd_sweep`` may iterate on between passes."""
    return min(1.0, NEAR_VALUES / ((dims + 1) * max(1, count)))


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    found = np.zeros((len(x), len(centers)))
    for own, other in zip(x.T, centers.T):
        found += (own[:, None] - other) ** 2
    return found


def in_tasks(points: DataFrame, count: int, *keys: str) -> DataFrame:
    """Deal ``count`` points to as many tasks as their number is worth, whatever partitions they came in."""
    return points.repartition(min(MOST_TASKS, 1 + count // POINTS_PER_TASK), *keys).sortWithinPartitions(*keys)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _pack(batches):
    """Distinct points ``x`` with counts ``n`` as bytes, a row for each group ``g`` in a batch."""
    for batch in batches:
        if batch.num_rows:
            group, x, n = batch.column("g").to_numpy(), _vectors(batch.column("x")), batch.column("n").to_numpy().astype(np.int64)
            for g in np.unique(group):
                own = group == g
                yield pa.RecordBatch.from_arrays([pa.array([g], pa.int32()), pa.array([x[own].T.tobytes()]), pa.array([n[own].tobytes()])], ["g", "x", "n"])


def packed_points(dealt: DataFrame) -> DataFrame:
    """Distinct points (g, x, n) packed for ``lloyd_sweep``, kept in the shared folder."""
    return dealt.select("g", "x", "n").mapInArrow(_pack, "g int, x binary, n binary").checkpoint(eager=True)


def seed_candidates(distinct: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for the starting centers of up to ``k`` clusters and their weights, by k-means|| (Bahmani et al., 2012).

    ``distinct`` has each point ``x`` once, with its count ``n``. Every round
    picks points from all of them, with chances by count times squared distance
    to the candidates so far: those with the smallest -log(u) / (n * d2), where
    u is a hash of the point, so the same points always give the same
    candidates. A candidate's weight is the number of points nearest to it.
    """
    size = CANDIDATES_PER_CLUSTER * k
    first = distinct.orderBy(F.xxhash64(F.lit(seed), "x"), "x").first()
    candidates = np.array([first["x"]], dtype=float)

    def pick(centers):
        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                d2 = _squared_distances(np.stack(pdf["x"].to_numpy()).astype(float), centers).min(axis=1)
                u = ((pdf["hash"].to_numpy().astype(np.uint64) >> np.uint64(11)) + 0.5) / 2.0**53
                far = d2 > 0
                yield pd.DataFrame({"x": pdf["x"][far], "rank": -np.log(u[far]) / (pdf["n"].to_numpy()[far] * d2[far])}).nsmallest(size, "rank", keep="all")

        return run

    def weigh(batches):
        weights = np.zeros(len(candidates), dtype=np.int64)
        for pdf in batches:
            if not pdf.empty:
                nearest = _squared_distances(np.stack(pdf["x"].to_numpy()).astype(float), candidates).argmin(axis=1)
                np.add.at(weights, nearest, pdf["n"].to_numpy())
        yield pd.DataFrame({"candidate": np.arange(len(weights)), "n": weights})

    for number in range(SEED_ROUNDS):
        hashed = distinct.select("x", "n", F.xxhash64(F.lit(seed), F.lit(number), "x").alias("hash"))
        picked = hashed.mapInPandas(pick(candidates), "x array<double>, rank double").orderBy("rank", "x").limit(size).collect()
        if not picked:
            break
        candidates = np.concatenate([candidates, np.array([r["x"] for r in picked], dtype=float)])
    rows = distinct.select("x", "n").mapInPandas(weigh, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(len(candidates))
    for r in rows:
        weights[r["candidate"]] = r["n"]
    return candidates, weights


def _kmeanspp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding (Arthur and Vassilvitskii, 2007) on distinct weighted points."""
    centers = [points[int(rng.choice(len(points), p=weights / weights.sum()))]]
    d2 = ((points - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        centers.append(points[int(rng.choice(len(points), p=weights * d2 / (weights * d2).sum()))])
        d2 = np.minimum(d2, ((points - centers[-1]) ** 2).sum(axis=1))
    return np.array(centers, dtype=float)


def _refine(points: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iter: int = 300) -> np.ndarray:
    """Lloyd iterations on the weighted candidates, so that the passes over
    all points start next to a fixed point and only polish it."""
    c = centers.copy()
    for _ in range(max_iter):
        lab = _squared_distances(points, c).argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if weights[lab == j].sum() > 0:
                new[j] = np.average(points[lab == j], axis=0, weights=weights[lab == j])
        if np.array_equal(new, c):
            break
        c = new
    return c


def _start(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """The cheapest of several refined k-means++ starts on the weighted candidates."""
    starts = [_refine(points, weights, _kmeanspp(points, weights, k, rng)) for _ in range(STARTS)]
    return min(starts, key=lambda c: float(weights @ _squared_distances(points, c).min(axis=1)))


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest center of each point, the first of tied ones, and the squared distances to it and to the next; ``x`` has a row for each coordinate."""
    best, following, label = np.full(x.shape[1], np.inf), np.full(x.shape[1], np.inf), np.zeros(x.shape[1], np.int64)
    for j, center in enumerate(centers):
        distance = np.zeros(x.shape[1])
        for own, c in zip(x, center):
            distance += (own - c) ** 2
        label[distance < best] = j
        np.minimum(following, np.maximum(best, distance), out=following)
        np.minimum(best, distance, out=best)
    return label, best, following


def _sums(x: np.ndarray, n: np.ndarray, label: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Every cluster's count, squared distances and coordinate sums, a column each."""
    return np.stack([np.bincount(label, values, k) for values in (n, n * distance, *(x * n))])


def _assigned(centers: dict[tuple[int, int], np.ndarray], dims: int, share: float):
    """Assign packed points to their nearest centers, for every fit of their group.

    The ``share`` of points that a moving center would win or lose first stay
    points; of the others there are sums by cluster, and the least difference
    of their distances to the nearest and the next center.
    """

    def run(batches):
        for batch in batches:
            for g, x, n in zip(*(batch.column(c).to_pylist() for c in ("g", "x", "n"))):
                n = np.frombuffer(n, np.int64).astype(float)
                x = np.frombuffer(x).reshape(dims, len(n))
                rows = []
                for k, own in ((key[1], c) for key, c in centers.items() if key[0] == g):
                    label, distance, following = _nearest(x, own)
                    margin = np.sqrt(following) - np.sqrt(distance)
                    kept = min(len(n), math.ceil(share * len(n)))
                    order = np.argpartition(margin, kept) if kept < len(n) else np.arange(len(n))
                    near, rest = order[:kept], order[kept:]
                    sums = _sums(x[:, rest], n[rest], label[rest], distance[rest], k)
                    rows.append((g, k, sums.tobytes(), np.vstack([n[near], x[:, near]]).T.tobytes(), float(margin[rest].min(initial=np.inf))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.float64()))], ["g", "k", "sums", "near", "margin"])

    return run


def _thinned(share: float):
    """About a ``share`` of packed points, taken in regular steps."""
    step = math.ceil(1 / share)

    def run(batches):
        for batch in batches:
            for g, x, n in zip(*(batch.column(c).to_pylist() for c in ("g", "x", "n"))):
                n = np.frombuffer(n, np.int64)
                x = np.frombuffer(x).reshape(-1, len(n))
                yield pa.RecordBatch.from_arrays([pa.array([g], pa.int32()), pa.array([x[:, ::step].tobytes()]), pa.array([n[::step].tobytes()])], ["g", "x", "n"])

    return run


def _moved(centers: dict[tuple[int, int], np.ndarray], dims: int, max_steps: int = 1000):
    """Lloyd iterations of one fit on what ``_assigned`` found, for as long as all points that are in sums stay where they are."""

    def run(table: pa.Table) -> pa.Table:
        g, k = table.column("g")[0].as_py(), table.column("k")[0].as_py()
        first = own = centers[g, k]
        settled = np.sum([np.frombuffer(s) for s in table.column("sums").to_pylist()], axis=0).reshape(dims + 2, k)
        near = np.concatenate([np.frombuffer(s) for s in table.column("near").to_pylist()]).reshape(-1, dims + 1).T.copy()
        room = min(table.column("margin").to_pylist()) / 2
        totals = None
        for _ in range(max_steps):
            label, distance, _ = _nearest(near[1:], own)
            found = settled + _sums(near[1:], near[0], label, distance, k)
            totals = found if totals is None else totals
            new = own.copy()
            filled = found[0] > 0
            new[filled] = found[2:].T[filled] / found[0, filled, None]
            still = np.allclose(new, own, rtol=1e-12, atol=1e-12)
            own = new
            if still or np.sqrt(((own - first) ** 2).sum(axis=1)).max() >= room:
                break
        return pa.table({"g": pa.array([g], pa.int32()), "k": pa.array([k], pa.int32()), "totals": [totals.tobytes()], "centers": [own.tobytes()]})

    return run


def lloyd_sweep(packed: DataFrame, dims: int, inits: dict[tuple[int, int], np.ndarray], share: float, max_iter: int = 300) -> dict[tuple[int, int], KMeansFit | None]:
    """Lloyd iterations over packed points for several fits (group, k) at once until each reaches a
    fixed point (assignments, hence centers, unchanged); None for those that do not.

    Near its end, an iteration only moves points between clusters that lie
    about as near to both. So a pass over all points, one Spark job for all
    fits, is followed by as many iterations on the ``share`` of such points as
    leave all others where they are, each fit in a group of its own. The
    partitions are those of plain iterations, and only a pass over all points
    tells that one is final. Where there are more points than that, the centers
    first settle on some of them, to start the passes near the end.
    """
    ordered = lambda c: c[np.lexsort(c.T[::-1])]  # label_points breaks ties in the same order
    active = {key: ordered(c) for key, c in inits.items()}
    done: dict[tuple[int, int], KMeansFit | None] = {}
    thin = share < 1
    for _ in range(max_iter):
        if not active:
            break
        points = packed.mapInArrow(_thinned(share), packed.schema) if thin else packed
        assigned = points.mapInArrow(_assigned(active, dims, 1.0 if thin else share), "g int, k int, sums binary, near binary, margin double")
        moved = assigned.repartition(min(MOST_TASKS, len(active)), "g", "k").groupBy("g", "k").applyInArrow(_moved(active, dims), "g int, k int, totals binary, centers binary")
        for r in moved.collect():
            own = active.pop((r.g, r.k))
            counts, sse, *sums = np.frombuffer(r.totals).reshape(dims + 2, r.k)
            new = own.copy()
            filled = counts > 0
            new[filled] = np.transpose(sums)[filled] / counts[filled, None]
            new = ordered(new)
            if not thin and np.allclose(new, own, rtol=1e-12, atol=1e-12):  # sums of unchanged clusters may differ in their last bits
                done[r.g, r.k] = KMeansFit(r.k, float(sse.sum()), new.tolist(), counts.astype(int).tolist())
            else:
                active[r.g, r.k] = ordered(np.frombuffer(r.centers).reshape(r.k, dims))
        thin = False
    return done | {key: None for key in active}


def kmeans_sweep(points: DataFrame, dims: int, k_max: int, seed: int, max_iter: int = 300, attempts: int = 5, k: int | None = None):
    """Cost curve of k-means for k = 1 .. min(k_max, distinct points), or for the given ``k`` alone.

    ``points`` has an array column ``x``. It is checkpointed to the shared
    folder first, which fixes its partitioning (so seeded runs repeat) and
    cuts the lineage that the iterations would otherwise replay after a lost
    executor. Every k is seeded by k-means++ on weighted candidates that
    k-means|| draws from all points, and refined by Lloyd on them; then
    all k iterate together over all points, equal ones once with their count,
    until each reaches a fixed point. A k whose fixed point leaves a cluster empty is
    seeded again. A given ``k`` above the number of distinct points is an error.
    Returns (curve rows [(k, sse)], fits by k, points).
    """
    pts = points.checkpoint(eager=True)
    distinct = pts.groupBy("x").agg(F.count(F.lit(1)).alias("n")).persist()
    n_distinct = distinct.count()
    if k is not None and not 1 <= k <= n_distinct:
        raise ValueError(f"k must be from 1 to the number of distinct points, {n_distinct}; got {k}")
    k_hi = k or min(k_max, n_distinct)
    curve: list[tuple[int, float]] = []
    fits: dict[int, KMeansFit] = {}
    if k_hi >= 1 and k in (None, 1):
        curve.append((1, total_sse(pts, dims)))
    ks = list(range(2, k_hi + 1)) if k is None else [k] if k > 1 else []
    if ks:
        dealt = in_tasks(distinct, n_distinct, "x").checkpoint(eager=True)
        candidates, weights = seed_candidates(dealt, k_hi, seed)
        packed = packed_points(dealt.withColumn("g", F.lit(0)))
        pending = ks
        for attempt in range(attempts):
            inits = {
                (0, n): _start(candidates, weights, n, np.random.default_rng([seed, n, attempt]))
                for n in pending
            }
            result = lloyd_sweep(packed, dims, inits, near_share(n_distinct, dims), max_iter)
            fits |= {n: fit for (_, n), fit in result.items() if fit is not None and min(fit.sizes) > 0}
            pending = [n for n in pending if n not in fits]
            if not pending:
                break
        if pending:
            raise RuntimeError(f"k-means did not converge to non-empty clusters for k = {sorted(pending)}")
        curve += [(n, fit.sse) for n, fit in fits.items()]
    distinct.unpersist()
    curve.sort()
    return curve, fits, pts


def choose_k(curve: list[tuple[int, float]], k: int | None = None) -> int:
    """The caller's k, else the knee of the curve; fails when there is neither."""
    if k is not None:
        return k
    idx = knee_index([c[0] for c in curve], [c[1] for c in curve])
    if idx is None:
        raise ValueError("the k-means cost curve has no knee: give an explicit k")
    return curve[idx][0]


def label_points(pts: DataFrame, fit: KMeansFit | None, dims: int, key_cols=KEYS) -> DataFrame:
    """Cluster labels numbered 0..k-1 by centroid in ascending lexicographic
    order, with each row's point ``x`` and centroid coordinates. Assignment is a native
    expression: squared distance to each of the k literal centroids, nearest
    first (ties to the lower number)."""
    if fit is None:
        # k = 1: a single cluster around the mean
        means = pts.agg(*[F.avg(F.col("x")[i]) for i in range(dims)]).first()
        cent = F.array(*[F.lit(float(m)) for m in means])
        return pts.select(*key_cols, "x", F.lit(0).alias("cluster"), cent.alias("centroid"))
    ordered = sorted(fit.centers, key=tuple)
    dist = [
        sum(((F.col("x")[i] - F.lit(c[i])) * (F.col("x")[i] - F.lit(c[i])) for i in range(1, dims)),
            (F.col("x")[0] - F.lit(c[0])) * (F.col("x")[0] - F.lit(c[0])))
        for c in ordered
    ]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(dist)]))
    cent_map = F.create_map(*[x for j, c in enumerate(ordered) for x in (F.lit(j), F.array(*[F.lit(v) for v in c]))])
    labelled = pts.withColumn("cluster", best["j"].cast("int"))
    return labelled.select(*key_cols, "x", "cluster", F.element_at(cent_map, F.col("cluster")).alias("centroid"))


# silhouette -------------------------------------------------------------------
# Entries that a block's sums by query point and group have at most.
BLOCK_SUMS = 1 << 21
# Squared distances below this part of the points' own size are taken from differences, as products cancel out.
CLOSE = 1e-3


def _distances(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two arrays."""
    if q.shape[1] <= 6:
        return np.sqrt(_squared_distances(q, r))
    center = r.mean(axis=0)
    q, r = q - center, r - center
    size = (q * q).sum(axis=1)[:, None] + (r * r).sum(axis=1)
    found = size - 2 * (q @ r.T)
    i, j = np.nonzero(found <= CLOSE * size)
    for at in range(0, len(i), 1 << 16):
        a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        found[a, b] = ((q[a] - r[b]) ** 2).sum(axis=1)
    return np.sqrt(found)


def _grouped_blocks(points: DataFrame, numbers: DataFrame, size: int) -> DataFrame:
    """Distinct points of each group as blocks of at most ``size``: (block, g, x, n), the last three as bytes."""

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                g, n = (part.column(c).to_numpy().astype(np.int64) for c in ("g", "n"))
                yield pa.RecordBatch.from_pydict({"g": [g.tobytes()], "x": [_vectors(part.column("x")).tobytes()], "n": [n.tobytes()]})

    distinct = points.groupBy("grp", "x").agg(F.count(F.lit(1)).alias("n"))
    numbered = distinct.join(F.broadcast(numbers), F.col("grp").eqNullSafe(F.col("name"))).select("g", "x", "n").persist()
    packed = in_tasks(numbered, numbered.count(), "g", "x").mapInArrow(pack, "g binary, x binary, n binary")
    blocks = packed.select(F.monotonically_increasing_id().alias("block"), "*").checkpoint(eager=True)
    numbered.unpersist()
    return blocks


def silhouette(points: DataFrame, queries: DataFrame | None = None, block_size: int = 4096) -> DataFrame:
    """Mean silhouette of ``points`` (columns k1, k2 long ids, grp string, x array<double>).

    For each query point (all points by default): a is its mean distance to
    the other points of its group, b the smallest mean distance to another
    group, s = (b - a) / max(a, b), 0 for a point alone in its group or when
    a = b = 0. Returns one row (groups, points, scored, silhouette), the
    silhouette NULL with fewer than two groups.
    """
    spark = points.sparkSession
    points = points.persist()
    sizes = points.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_first("grp")).collect()
    numbers = spark.createDataFrame([(i, r["grp"]) for i, r in enumerate(sizes)], "g int, name string")
    members = np.array([r["n"] for r in sizes], float)
    size = max(1, min(block_size, BLOCK_SUMS // max(1, len(sizes))))
    others = _grouped_blocks(points, numbers, size)
    own = others if queries is None else _grouped_blocks(queries, numbers, size)

    def measure(batches):
        """Sums of distances from each query point to each group, once for each run of pairs with the same query block."""
        block, sums, rest = None, None, None
        for batch in batches:
            for number, g, x, n, other_g, other_x, other_n in zip(*(c.to_pylist() for c in batch.columns)):
                if number != block:
                    if block is not None:
                        yield summed(block, *rest, sums)
                    block, rest = number, (g, n)
                    sums = np.zeros((len(n) // 8, len(members)))
                other_g, other_n = np.frombuffer(other_g, np.int64), np.frombuffer(other_n, np.int64).astype(float)
                x, other_x = np.frombuffer(x).reshape(len(sums), -1), np.frombuffer(other_x).reshape(len(other_n), -1)
                begins = np.flatnonzero(np.diff(other_g, prepend=-1)).tolist()
                for at in range(0, len(x), 64):
                    distances = _distances(x[at : at + 64], other_x)
                    for i, j in zip(begins, [*begins[1:], len(other_g)]):
                        sums[at : at + 64, other_g[i]] += distances[:, i:j] @ other_n[i:j]
        if block is not None:
            yield summed(block, *rest, sums)

    def summed(block, g, n, sums):
        return pa.RecordBatch.from_pydict({"block": [block], "g": [g], "n": [n], "sums": [sums.tobytes()]})

    def score(table: pa.Table) -> pa.Table:
        g, n = (np.frombuffer(table.column(c)[0].as_py(), np.int64) for c in ("g", "n"))
        sums = sum(np.frombuffer(s.as_py()) for s in table.column("sums")).reshape(len(g), len(members))
        at = np.arange(len(g))
        a = sums[at, g] / np.maximum(members[g] - 1, 1)
        means = sums / members
        means[at, g] = np.inf
        b = means.min(axis=1)
        scored = (members[g] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
        s = np.where(scored, (b - a) / np.where(scored, np.maximum(a, b), 1), 0.0)
        return pa.table({"s": [float(s @ n)], "n": [int(n.sum())]})

    pairs = own.crossJoin(others.drop("block").toDF("other_g", "other_x", "other_n").hint("shuffle_replicate_nl"))
    partial = pairs.mapInArrow(measure, "block long, g binary, n binary, sums binary")
    scores = partial.groupBy("block").applyInArrow(score, "s double, n long").agg(F.sum("s").alias("s"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return scores.select(
        F.lit(len(sizes)).cast("int").alias("groups"),
        F.lit(int(members.sum())).cast("bigint").alias("points"),
        F.col("n").cast("bigint").alias("scored"),
        F.when(F.lit(len(sizes)) >= 2, F.try_divide("s", "n")).alias("silhouette"),
    )


def hash_sample(points: DataFrame, size: int) -> DataFrame:
    """The ``size`` points with the smallest hash of their ids: the same input
    always gives the same sample. Each partition keeps its own smallest
    ``size`` before the merge, so at most ``size`` rows per task reach it."""
    return points.orderBy(F.xxhash64("k1", "k2"), "k1", "k2").limit(size)
