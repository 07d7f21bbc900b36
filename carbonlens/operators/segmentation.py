"""Segmentation of projects by k-means on (CO2 reduced, duration).

MLlib's KMeans (k-means|| initialisation, seeded) finds starting centres;
Lloyd steps then run until no project changes its cluster, so that each
centre is the mean of its members and each project sits with its nearest
centre.  The steps work on distinct points with their counts; each is one
grouped aggregation of k rows, and only the centres reach the driver.
Clusters are numbered by ascending centre CO2.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.lookups import SEGMENT_LABELS

FEATURES = ("co2_reduced", "project_duration")


def cluster_features(projects: DataFrame) -> DataFrame:
    """The two unscaled features per project row as doubles, NULL as 0."""
    return projects.withColumns({
        f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES})


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    best_d, best_i = None, None
    for i, (cx, cy) in enumerate(centres):
        d = (F.pow(F.col(FEATURES[0]) - F.lit(cx), 2) + F.pow(F.col(FEATURES[1]) - F.lit(cy), 2))
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.least(best_d, d)
    return best_i


def _step(points: DataFrame, before: Column, centres: list[tuple[float, float]]):
    """Means and sizes of the clusters around ``centres``, and whether any point left its cluster ``before``."""
    n = F.col("__n")
    rows = (points.withColumn("__c", _nearest(centres)).groupBy("__c")
            .agg(*[(F.sum(F.col(f) * n) / F.sum(n)).alias(f) for f in FEATURES], F.sum(n).alias("size"),
                 F.max(before != F.col("__c")).alias("moved")).collect())
    means = {r["__c"]: (r[FEATURES[0]], r[FEATURES[1]]) for r in rows}
    return means, tuple(sorted((r["__c"], r["size"]) for r in rows)), any(r["moved"] for r in rows)


def fit_centres(points: DataFrame, k: int = 2, seed: int = 42) -> list[tuple[float, float]]:
    """k centres, ordered by ascending CO2, at a fixed point of Lloyd's iteration.

    ``points`` holds distinct feature pairs with their number of rows, ``__n``.
    Each step lowers the squared distances, so the iteration ends; should
    rounding make it return to an earlier state, it ends there.
    """
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="__features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="__features", weightCol="__n").fit(vec)
    centres = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    before, seen = F.lit(-1), set()
    while True:
        means, sizes, moved = _step(points, before, centres)
        state = sizes, tuple(f"{v:.12g}" for c in centres for v in c)
        if not moved or state in seen:
            return centres
        seen.add(state)
        updated = [means.get(i, c) for i, c in enumerate(centres)]
        order = sorted(range(len(updated)), key=updated.__getitem__)
        rank = F.array(*[F.lit(order.index(i)) for i in range(len(order))])
        before = F.get(rank, _nearest(centres))
        centres = [updated[i] for i in order]


def segment_projects(projects: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """Add ``cluster`` 0..k-1 (by ascending centre CO2); NULL with fewer than two rows.

    With fewer than k distinct points, each of them is a cluster of its own.
    """
    rows = cluster_features(projects)
    points = rows.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("__n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = points.limit(k + 1).collect()
        if sum(p["__n"] for p in few) < 2:
            return rows.withColumn("cluster", F.lit(None).cast("int"))
        centres = (sorted((p[FEATURES[0]], p[FEATURES[1]]) for p in few) if len(few) <= k
                   else fit_centres(points, k, seed))
        return rows.withColumn("cluster", _nearest(centres).cast("int"))
    finally:
        points.unpersist(blocking=False)


def label_segments(segmented: DataFrame, labels: tuple[str, ...] = SEGMENT_LABELS) -> DataFrame:
    """cluster_label from the cluster number (NULL stays NULL)."""
    expr = F.lit(None).cast("string")
    for i, lab in reversed(list(enumerate(labels))):
        expr = F.when(F.col("cluster") == i, F.lit(lab)).otherwise(expr)
    return segmented.withColumn("cluster_label", expr)


def segment_profiles(labelled: DataFrame) -> DataFrame:
    """Per label: member rows, mean and total CO2, mean duration."""
    return (labelled.where(F.col("cluster_label").isNotNull())
            .groupBy("cluster_label")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.avg("co2_reduced").alias("avg_co2"),
                 F.sum("co2_reduced").alias("total_co2"),
                 F.avg("project_duration").alias("avg_duration")))
