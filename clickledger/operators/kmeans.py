"""Weighted k-means with caller-supplied initial centres.

MLlib's implementation does not accept initial centres, and its result depends on the input
partitioning. Here each iteration of Lloyd's algorithm is one aggregation with exact decimal sums,
so the clustering is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = Sequence[float]

# Squared distances up to this threshold are treated as floating-point error.
_SAME_POINT_TOLERANCE = 1e-24


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    # Squared distance minus the row's squared norm, which is the same for every centre.
    scores = ", ".join(
        " + ".join(
            f"{x!r}D * ({x!r}D - 2 * {name})" for name, x in zip(features, centre)
        )
        for centre in centres
    )
    return F.expr(
        f"int(array_position(array({scores}), array_min(array({scores})))) - 1"
    )


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    start: Sequence[Centre],
    tolerance: float = 0.005,
) -> list[Centre]:
    """Fit centres until the fraction of weight that changes cluster is at most ``tolerance``.

    No cluster is left empty if there are enough distinct points. ``points`` is scanned once per
    iteration and should be materialized.
    """
    prev_centres, centres = None, list(start)
    while True:
        cluster_id = nearest_centre(features, centres)
        is_reassigned = (
            cluster_id != nearest_centre(features, prev_centres)
            if prev_centres
            else F.lit(True)
        )
        sums = (
            F.expr(f"sum(cast({name} * {weight_col} AS DECIMAL(38, 18)))")
            for name in features
        )
        clusters = points.groupBy(cluster_id.alias("number")).agg(
            F.sum(weight_col).alias("weight"),
            F.sum(is_reassigned.cast("int") * F.col(weight_col)).alias("moved"),
            F.array(*sums).alias("sums"),
        )
        stats = clusters.collect()
        means = {
            row.number: [float(total / row.weight) for total in row.sums]
            for row in stats
        }

        empty_clusters = [index for index in range(len(centres)) if index not in means]
        outlier = None
        if empty_clusters and means:
            outlier = _farthest_point(points, features, list(means.values()))
        if outlier is not None:
            means[empty_clusters[0]] = outlier
        elif sum(row.moved for row in stats) <= tolerance * sum(
            row.weight for row in stats
        ):
            return prev_centres or centres
        prev_centres = centres if outlier is None else None
        centres = [means.get(index, centre) for index, centre in enumerate(centres)]


def _farthest_point(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> Centre | None:
    """Return the point farthest from its nearest centre, or ``None`` if all points are centres."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres
    )
    candidate = f"struct(array_min(array({distances})), {', '.join(features)})"
    squared_distance, *point = points.selectExpr(f"max({candidate})").first()[0]
    return point if squared_distance > _SAME_POINT_TOLERANCE else None
