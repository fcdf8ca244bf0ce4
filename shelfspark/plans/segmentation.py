"""Store segmentation of one analysis, in four variants.

``pca``         sales-share vectors, two principal components, k-means (the default)
``raw``         k-means directly on the unscaled sales-share vectors
``scaled``      k-means directly on min-max scaled shares
``scaled_pca``  min-max scaled shares, two principal components, k-means

Clusters never change the recommendations; they label the master and radar
reports.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators import segment
from shelfspark.plans.shelf import ShelfAnalysis

log = logging.getLogger(__name__)

VARIANTS = ("raw", "scaled", "pca", "scaled_pca")


class Segmentation:
    def __init__(self, analysis: ShelfAnalysis, variant: str = "pca", k: int | None = None):
        if variant not in VARIANTS:
            raise ValueError(f"variant must be one of {VARIANTS}")
        self.analysis = analysis
        self.variant = variant
        self.requested_k = k

    @property
    def projected(self) -> bool:
        """Whether principal components are clustered instead of the shares themselves."""
        return self.variant in ("pca", "scaled_pca")

    @property
    def config(self):
        return self.analysis.config

    @cached_property
    def features(self) -> DataFrame:
        return segment.share_features(self.analysis.frame, self.analysis.brands)

    @cached_property
    def dims(self) -> int:
        return len(self.analysis.brands)

    @cached_property
    def input_features(self) -> DataFrame:
        if self.variant in ("scaled", "scaled_pca"):
            return segment.minmax_scaled(self.features, self.dims)
        return self.features

    @cached_property
    def pca(self) -> segment.PcaFit:
        return segment.fit_pca(self.input_features, self.dims)

    @cached_property
    def scores(self) -> DataFrame:
        """(store_id, dbkey, pc1, pc2)."""
        n = self.config.n_components
        projected = segment.project(self.input_features, self.pca, n)
        return projected.select("store_id", "dbkey", *[f"pc{j + 1}" for j in range(n)])

    @cached_property
    def points(self) -> DataFrame:
        if not self.projected:
            return self.input_features.select("store_id", "dbkey", F.col("features").alias("x"))
        n = self.config.n_components
        return self.scores.select("store_id", "dbkey", F.array(*[F.col(f"pc{j + 1}") for j in range(n)]).alias("x"))

    @cached_property
    def point_dims(self) -> int:
        return self.config.n_components if self.projected else self.dims

    @cached_property
    def sweep(self):
        return segment.kmeans_sweep(self.points, self.point_dims, self.config.k_max, self.config.seed, k=self.requested_k)

    @property
    def curve(self) -> list[tuple[int, float]]:
        return self.sweep[0]

    @cached_property
    def k(self) -> int:
        """The caller's k, else the elbow of the cost curve; logged when chosen."""
        k = segment.choose_k(self.curve, self.requested_k)
        log.warning("k-means on %s points: k = %d", self.variant, k)
        return k

    def sse_curve(self) -> DataFrame:
        """(k, sse, is_knee) for k = 1 .. min(k_max, distinct points)."""
        curve = self.curve
        if self.requested_k is not None:
            curve = segment.kmeans_sweep(self.points, self.point_dims, self.config.k_max, self.config.seed)[0]
        idx = segment.knee_index([c[0] for c in curve], [c[1] for c in curve])
        knee = curve[idx][0] if idx is not None else None
        rows = [(k, float(sse), k == knee) for k, sse in curve]
        return self.analysis.spark.createDataFrame(rows, "k int, sse double, is_knee boolean")

    @cached_property
    def labels(self) -> DataFrame:
        """(store_id, dbkey, cluster, centroid)."""
        _, fits, pts = self.sweep
        return segment.label_points(pts, fits[self.k] if self.k > 1 else None, self.point_dims, ("store_id", "dbkey"))

    @cached_property
    def segments(self) -> DataFrame:
        """(store_id, dbkey, pc1, pc2, cluster) for the PCA variants, (store_id, dbkey, cluster) for the others."""
        if not self.projected:
            return self.labels.select("store_id", "dbkey", "cluster")
        # The clustered points are the scores themselves: no join back needed.
        n = self.config.n_components
        return self.labels.select(
            "store_id", "dbkey", *[F.col("x")[j].alias(f"pc{j + 1}") for j in range(n)], "cluster"
        )

    def cluster_table(self) -> DataFrame:
        """(store_id, dbkey, cluster, centroid_1, centroid_2, ...)."""
        return self.labels.select(
            "store_id",
            "dbkey",
            "cluster",
            *[F.col("centroid")[i].alias(f"centroid_{i + 1}") for i in range(self.point_dims)],
        )

    def cluster_silhouette(self) -> DataFrame:
        """(k, silhouette) of the chosen clusters, exact."""
        pts = self.labels.select(
            F.col("store_id").alias("k1"), F.col("dbkey").alias("k2"), F.col("cluster").cast("string").alias("grp"), "x"
        )
        result = segment.silhouette(pts)
        return result.select(F.lit(self.k).cast("int").alias("k"), "silhouette")


def geography_points(analysis: ShelfAnalysis) -> DataFrame:
    """Share vectors grouped by the store's geography: (k1, k2, grp, x), one projection of the store-row frame."""
    return analysis.frame.select(
        F.col("store_id").alias("k1"),
        F.col("dbkey").alias("k2"),
        F.col("geography").alias("grp"),
        F.transform("items", lambda x: F.coalesce(x["sales_share"], F.lit(0.0))).alias("x"),
    )
