"""Cluster patients by their latest lab panel using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from graftline.analytes import PANEL
from graftline.analytics.common import build_daily_panels, latest_value_aggs, measured
from graftline.sources.scratch import materialize

_PATIENTS_PER_PARTITION = 250_000


def assign_profiles(
    labs: DataFrame, panel: Sequence[str] = PANEL, n_profiles: int = 4, seed: int = 0
) -> DataFrame:
    """Return the latest values, ``point`` and ``profile`` (cluster ID) of each patient with a complete panel.

    ``point`` is the feature array of log values, each standardized across these patients.
    """
    daily_df = build_daily_panels(measured(labs, panel, positive=True), panel)
    latest_df = materialize(
        daily_df.groupBy("patient_id").agg(*latest_value_aggs(panel)).dropna()
    )
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(log(name))) for name in panel
    }
    moments = (struct(avg(log(name)), stddev) for name, stddev in stddevs.items())
    n_patients, *moments = latest_df.agg(count("*"), *moments).first()
    z_scores = (
        (log(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(panel, moments)
    )
    points_df = latest_df.withColumn("point", array(*z_scores))
    # MLlib fails if there are fewer distinct points than clusters.
    n_profiles = len(points_df.select("point").distinct().take(n_profiles))
    if n_profiles < 2:
        return points_df.withColumn("profile", lit(0))

    # Seeded initialization samples per partition, so repartition and sort first to make the result deterministic.
    vectors_df = points_df.withColumn("features", array_to_vector(col("point")))
    n_partitions = n_patients // _PATIENTS_PER_PARTITION + 1
    sorted_df = vectors_df.repartition(n_partitions, "patient_id").sortWithinPartitions(
        "patient_id"
    )
    k_means = KMeans(
        k=n_profiles,
        seed=seed,
        initSteps=n_profiles,
        maxIter=100,
        tol=1e-3,
        predictionCol="profile",
    )
    model = k_means.fit(sorted_df)
    return model.transform(vectors_df).drop("features")


def describe_profiles(
    assignments_df: DataFrame, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return the size and centroid of each profile."""
    centroid = array(*(avg(col("point")[index]) for index in range(len(panel))))
    return assignments_df.groupBy("profile").agg(
        count("*").alias("n_patients"), centroid.alias("mean_point")
    )


def add_centroid_distances(
    assignments_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Replace each patient's ``point`` with its Euclidean ``distance`` from the profile's centroid."""
    squared_diffs = zip_with("point", "mean_point", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per profile.
    joined_df = assignments_df.join(broadcast(profiles_df), "profile")
    return joined_df.select(
        *assignments_df.drop("point").columns, distance.alias("distance")
    )
