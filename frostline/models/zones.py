"""Climate zones: k-means clusters of the places' twelve monthly normals."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.frames import create_small_df
from frostline.functions import exprs, numbers

Profile = list[float]

PLACES_PER_TASK = 20_000

# Every k-means iteration lowers the cost, so it always terminates. This is the largest maxIter that Spark accepts.
_NO_LIMIT = 2**31 - 1


def cluster_climate_zones(
    normals: DataFrame, output_dir: str, num_zones: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the places that have all twelve ``normals`` into ``num_zones`` zones, numbered from the coldest.

    Returns ``annual_avg``, ``zone`` and the ``distance`` to the zone's centroid, the mean profile of
    its members. No zone is empty; with fewer distinct profiles there are fewer zones. The centroids
    are saved as ``<output_dir>/centres``. Results are deterministic for a given ``seed``.
    """
    spark = normals.sparkSession
    place_profiles = normals.groupBy("climate_id").agg(
        *exprs("sort_array(collect_list((month, normal))).normal AS profile")
    )
    place_profiles = storage.materialize(
        place_profiles.filter("size(profile) = 12"), "profiles"
    )
    # K-means initialization depends on partitioning and row order, so derive both from the data alone.
    num_partitions = place_profiles.count() // PLACES_PER_TASK + 1
    profiles = storage.checkpoint(
        place_profiles.repartition(num_partitions, "climate_id").sortWithinPartitions(
            "climate_id"
        )
    )
    assignments, cluster_means = _cluster_profiles(profiles, num_zones, seed)
    ranked = sorted(cluster_means.items(), key=lambda entry: (sum(entry[1]), entry[1]))
    centroids = [
        (cluster, zone, centroid)
        for zone, (cluster, centroid) in enumerate(ranked, start=1)
    ]
    centroids = create_small_df(
        spark, centroids, "cluster bigint, zone int, centre array<double>"
    ).coalesce(1)
    storage.store(centroids.drop("cluster"), f"{output_dir}/centres")
    # Safe to broadcast: there is one centroid per zone, regardless of the number of places.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "climate_id",
        f"{numbers.array_sum('profile')} / 12 AS annual_avg",
        "zone",
        f"{_profile_distance('centre')} AS distance",
    )


def _cluster_profiles(
    profiles: DataFrame, num_zones: int, seed: int
) -> tuple[DataFrame, dict[int, Profile]]:
    """Return the profiles with their assigned ``cluster``, and the mean profile of each cluster."""
    if profiles.isEmpty():
        return _assign_clusters(profiles, []), {}
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    # The default solver fails when it finds fewer than k distinct initial centroids.
    model = KMeans(
        k=num_zones, seed=seed, maxIter=_NO_LIMIT, tol=1e-6, solver="row"
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    mean_profile = (
        "array("
        + ", ".join(numbers.mean(f"profile[{month}]") for month in range(12))
        + ")"
    )
    while True:
        assignments = _assign_clusters(profiles, centroids)
        agg_exprs = exprs(
            f"{mean_profile} AS mean", "max(struct(miss, profile)) AS worst"
        )
        clusters = sorted(assignments.groupBy("cluster").agg(*agg_exprs).collect())
        max_distance, farthest_profile = max(cluster.worst for cluster in clusters)
        if len(clusters) == num_zones or max_distance < 1e-9:
            return assignments, {cluster.cluster: cluster.mean for cluster in clusters}
        # K-means may leave a cluster empty. Reseed it with the profile farthest from its centroid.
        centroids = [
            *(centroids[cluster.cluster - 1] for cluster in clusters),
            farthest_profile,
        ]


def _assign_clusters(profiles: DataFrame, centroids: list[Profile]) -> DataFrame:
    centroid_literals = ", ".join(
        "array(" + ", ".join(f"{value}D" for value in centroid) + ")"
        for centroid in centroids
    )
    distances_expr = f"transform(CAST(array({centroid_literals}) AS array<array<double>>), seed -> {_profile_distance('seed')})"
    return profiles.selectExpr("*", f"{distances_expr} AS misses").selectExpr(
        *profiles.columns,
        "array_position(misses, array_min(misses)) AS cluster",
        "array_min(misses) AS miss",
    )


def _profile_distance(other: str) -> str:
    return f"sqrt({numbers.array_sum(f'zip_with(profile, {other}, (a, b) -> a - b)', 'item * item')})"
