"""Deterministic k-means on a few numeric columns, using one aggregation per iteration.

MLlib samples its initial centres per partition, so its clusters depend on the file layout.
Initializing from given groups makes the result depend only on the data, and the clusters are at
least as compact as those groups.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop, struct

Centre = tuple[float, ...]

# Round means to this many digits to mask floating-point differences caused by summation order.
_ROUNDING_DIGITS = 10
_SQUARED_DISTANCE_EPSILON = 1e-18


def standardize(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1; a constant feature becomes 0."""
    stats = points.agg(
        *[struct(avg(name), stddev_pop(name)) for name in features]
    ).first()
    scaled = {}
    for name, (mean, stddev) in zip(features, stats):
        stddev = round(stddev or 0.0, _ROUNDING_DIGITS)
        scaled[name] = (
            (col(name) - round(mean, _ROUNDING_DIGITS)) / stddev if stddev else lit(0.0)
        )
    return points.withColumns(scaled)


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    k: int,
    tolerance: float = 0.01,
) -> list[Centre]:
    """Run k-means from ``initial_cluster`` until the reassigned fraction is at most ``tolerance``.

    Returns the centres of non-empty clusters in ascending order of cluster mean. There are fewer
    than ``k`` only if there are fewer distinct points. ``points`` is scanned once per iteration,
    so pass a stored or checkpointed table.
    """
    centres = sorted(
        _cluster_means(
            _aggregate_transitions(points, features, initial_cluster, initial_cluster)
        ).values()
    )
    prev_centres = None
    while centres:
        prev_cluster = nearest_centre(features, prev_centres or centres)
        transitions = _aggregate_transitions(
            points, features, prev_cluster, nearest_centre(features, centres)
        )
        if prev_centres and _reassigned_fraction(transitions) <= tolerance:
            return prev_centres
        means = _cluster_means(transitions)
        nonempty_centres = [centres[index] for index in means]
        if len(means) < k and (
            outlier := _farthest_point(points, features, nonempty_centres)
        ):
            prev_centres, centres = None, sorted([*nonempty_centres, outlier])
        else:
            centres = sorted(means.values())
            prev_centres = nonempty_centres if centres == list(means.values()) else None
    return []


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the zero-based index of the nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(features, centres)
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> str:
    def build_distance_sql(centre: Centre) -> str:
        diffs = [f"(`{name}` - ({value!r}D))" for name, value in zip(features, centre)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return (
        f"CAST(array({', '.join(map(build_distance_sql, centres))}) AS array<double>)"
    )


def _aggregate_transitions(
    points: DataFrame,
    features: Sequence[str],
    prev_cluster: Column,
    new_cluster: Column,
) -> list[Row]:
    """Collect point counts and feature sums per (previous, new) cluster pair: at most k^2 rows."""
    return (
        points.groupBy(prev_cluster.alias("before"), new_cluster.alias("after"))
        .agg(count("*").alias("size"), array(*map(F.sum, features)).alias("sums"))
        .collect()
    )


def _cluster_means(transitions: list[Row]) -> dict[int, Centre]:
    """Return the mean of each non-empty cluster after reassignment, ordered by cluster index."""
    clusters = defaultdict(list)
    for transition in transitions:
        clusters[transition.after].append(transition)
    means = {}
    for index, incoming in sorted(clusters.items()):
        size = sum(transition.size for transition in incoming)
        sums = zip(*(transition.sums for transition in incoming))
        means[index] = tuple(
            round(sum(partial_sums) / size, _ROUNDING_DIGITS) for partial_sums in sums
        )
    return means


def _reassigned_fraction(transitions: list[Row]) -> float:
    reassigned_count = sum(row.size for row in transitions if row.before != row.after)
    return reassigned_count / sum(row.size for row in transitions)


def _farthest_point(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> Centre | None:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster.

    Returns None if every point coincides with a centre.
    """
    distance = expr(f"array_min({_squared_distances(features, centres)})")
    max_distance, *point = points.agg(F.max(array(distance, *features))).first()[0]
    return tuple(point) if max_distance > _SQUARED_DISTANCE_EPSILON else None
