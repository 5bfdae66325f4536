"""Weighted k-means that refines an initial cluster assignment.

MLlib's k-means cannot start from an assignment and may produce empty clusters. This implementation is never
worse than its initial assignment, and uses all k segments whenever there are k distinct profiles.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.sources.workspace import Snapshot

Centroid = dict[int, float]

_MAX_ITERATIONS = 200
_ROUNDING_TOLERANCE = 1e-12


def refine_segments(
    profiles: Snapshot, initial_segment: Column, k: int, max_misassigned: float = 0.01
) -> DataFrame:
    """Add a ``segment`` from 0 to k-1 and the squared ``distance`` to that segment's centroid.

    ``profiles`` has one row per distinct sparse vector, stored as the arrays ``axes`` and ``shares``, with its
    ``weight``. Iteration starts from ``initial_segment`` and stops once the fraction of the weight that is closer
    to another centroid is at most ``max_misassigned``. Only the k centroids are collected to the driver.
    """
    df = profiles.frame
    target_count = min(k, profiles.rows)
    if not target_count:
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    assigned_distance = F.col("distances")[F.col("segment")]
    min_distance = F.array_min("distances")
    reassignment = {
        "segment": (F.array_position("distances", min_distance) - 1).cast("int"),
        "misplaced": assigned_distance > min_distance + _ROUNDING_TOLERANCE,
    }
    assigned_df = df.withColumn("segment", initial_segment)
    centroids, _ = _compute_centroids(assigned_df.withColumn("misplaced", F.lit(False)))
    for _ in range(_MAX_ITERATIONS):
        has_all_centroids = len(centroids) == target_count
        if not has_all_centroids:
            centroids[min(set(range(k)) - set(centroids))] = _find_farthest_point(
                df, centroids
            )
        distances = _squared_distances(centroids)
        distances_df = assigned_df.withColumn("distances", distances)
        centroids, misassigned_fraction = _compute_centroids(
            distances_df.withColumns(reassignment)
        )
        if has_all_centroids and misassigned_fraction <= max_misassigned:
            return distances_df.select(
                *df.columns,
                "segment",
                F.greatest(assigned_distance, F.lit(0.0)).alias("distance"),
            )
        assigned_df = df.withColumn("distances", distances).select(
            *df.columns, reassignment["segment"].alias("segment")
        )
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def _compute_centroids(assigned_df: DataFrame) -> tuple[dict[int, Centroid], float]:
    """Return the centroid of each non-empty segment and the fraction of the weight flagged as ``misplaced``."""
    weighted_share = F.col("weight") * F.col("shares")
    sums = (
        assigned_df.select(
            "segment", "weight", "misplaced", F.inline(F.arrays_zip("axes", "shares"))
        )
        .groupBy("segment", "axes")
        .agg(
            F.sum(weighted_share).alias("mass"),
            F.sum(weighted_share * F.col("misplaced").cast("int")).alias("misplaced"),
        )
        .collect()
    )
    # Each profile's shares sum to 1, so a segment's weighted shares sum to its total weight.
    weights: dict[int, float] = defaultdict(float)
    for row in sums:
        weights[row.segment] += row.mass
    centroids: dict[int, Centroid] = {segment: {} for segment in weights}
    for row in sums:
        centroids[row.segment][row.axes] = row.mass / weights[row.segment]
    return centroids, sum(row.misplaced for row in sums) / sum(weights.values())


def _squared_distances(centroids: dict[int, Centroid]) -> Column:
    """Return the squared distance to each centroid, indexed by segment, with null for empty segments."""

    def squared_distance(centroid: Column) -> Column:
        def axis_term(axis: Column, share: Column) -> Column:
            return share * (
                share
                - 2 * F.coalesce(centroid["mean"][axis.cast("string")], F.lit(0.0))
            )

        return F.aggregate(
            F.zip_with("axes", "shares", axis_term),
            centroid["squares"],
            lambda acc, x: acc + x,
        )

    return F.transform(_centroids_literal(centroids), squared_distance)


def _centroids_literal(centroids: dict[int, Centroid]) -> Column:
    """Encode the centroids and their squared norms as one JSON literal, which Spark constant-folds."""
    entries: list[dict | None] = [None] * (max(centroids) + 1)
    for segment, centroid in centroids.items():
        entries[segment] = {
            "mean": centroid,
            "squares": sum(share**2 for share in centroid.values()),
        }
    return F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<mean: map<string, double>, squares: double>>",
    )


def _find_farthest_point(
    profiles: DataFrame, centroids: dict[int, Centroid]
) -> Centroid:
    farthest = profiles.orderBy(
        F.desc(F.col("weight") * F.array_min(_squared_distances(centroids))),
        "axes",
        "shares",
    ).first()
    return dict(zip(farthest.axes, farthest.shares, strict=True))
