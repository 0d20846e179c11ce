"""Clustering queries for airports, routes and services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, collect_list, count, lit

from airlag.clustering import silhouette, sweep
from airlag.clustering.kmeans import kmeans
from airlag.clustering.projection import Projection
from airlag.conventions import DAY_PERIODS
from airlag.operators import airport_profiles
from airlag.operators.enrichment import airport_lookups
from airlag.operators.lookup import left_join
from airlag.plans.segmentation import AirportSegments, airport_points, delay_points
from airlag.queries import sql_parts as sql
from airlag.queries.inputs import read_modeling_rows
from airlag.session import create_small_df
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table

_DELAY_RATE_BY_PERIOD = {
    period: f"avg(is_delayed) FILTER (departure_period = '{period}')"
    for period in DAY_PERIODS
}


def origin_period_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay rate per origin airport, pivoted by departure period."""
    return airport_profiles.period_delay_rates(read_modeling_rows(spark, data_dir))


ORIGIN_PERIOD_DELAY_RATES_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT origin_airport, {", ".join(f"{rate} AS {period}" for period, rate in _DELAY_RATE_BY_PERIOD.items())}
FROM modeling_rows GROUP BY origin_airport"""


def airport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational features of each origin airport, used as input to clustering."""
    return airport_profiles.airport_features(read_modeling_rows(spark, data_dir))


AIRPORT_FEATURES_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT origin_airport, count(*) AS total_flights, avg(arrival_delay) AS avg_arrival_delay,
    avg(is_delayed) AS delayed_rate, avg(distance) AS avg_distance, 0::DOUBLE AS cancelled_rate,
    count(DISTINCT destination_airport) AS destinations_served,
    coalesce({_DELAY_RATE_BY_PERIOD["manha"]}, 0) AS morning_delay_rate,
    coalesce({_DELAY_RATE_BY_PERIOD["tarde"]}, 0) AS afternoon_delay_rate,
    coalesce({_DELAY_RATE_BY_PERIOD["noite"]}, 0) AS night_delay_rate,
    coalesce({_DELAY_RATE_BY_PERIOD["madrugada"]}, 0) AS madrugada
FROM modeling_rows GROUP BY origin_airport"""


def airport_clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster origin airports with an automatically selected k, add PCA coordinates and write the reports."""
    segments = AirportSegments.find(read_modeling_rows(spark, data_dir))
    segments.write(OutputFolder.given_or_new(spark, output_dir, "clustering"))
    return segments.airports


def airport_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assign origin airports to ``k`` clusters, with each airport's squared distance to its centroid."""
    points = airport_points(read_modeling_rows(spark, data_dir))
    model = kmeans(points, k)
    inertia = lit(model.inertia).alias("inertia")
    assignments = model.assign(points.rows)
    return assignments.select(
        "origin_airport", "total_flights", "cluster", "squared_distance", inertia
    )


def cluster_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport clusterings for k from 2 to 8 by inertia and silhouette score."""
    points = airport_points(read_modeling_rows(spark, data_dir))
    return sweep.Sweep.over(points).metrics().withColumnRenamed("points", "airports")


def airport_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the airport profiles onto their first two principal components."""
    points = airport_points(read_modeling_rows(spark, data_dir))
    points.require_distinct(3)
    pca = Projection.fit(points)
    variance_ratios = [
        lit(ratio).alias(f"explained_{component}")
        for component, ratio in enumerate(pca.explained, 1)
    ]
    return pca.transform(points.rows).select(
        "origin_airport", "pca_1", "pca_2", *variance_ratios
    )


def airport_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first two principal components, for interpreting the projection."""
    points = airport_points(read_modeling_rows(spark, data_dir))
    points.require_distinct(3)
    loadings = zip(
        airport_profiles.PROFILE_FEATURES, *Projection.fit(points).axes.tolist()
    )
    return create_small_df(
        spark, list(loadings), "feature string, loading_1 double, loading_2 double"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's airport codes and mean feature values."""
    airports = AirportSegments.find(read_modeling_rows(spark, data_dir)).airports
    cluster_size = count("*").alias("airports")
    members = array_sort(collect_list("origin_airport")).alias("members")
    return sweep.cluster_profiles(
        airports, airport_profiles.PROFILE_FEATURES, cluster_size, members
    )


def busiest_clustered_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and PCA coordinates of the 15 busiest origin airports."""
    return AirportSegments.find(read_modeling_rows(spark, data_dir)).busiest()


def state_grouping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well airports cluster by state, using inertia and the exact silhouette score."""
    points = airport_points(read_modeling_rows(spark, data_dir))
    origin_lookup, _ = airport_lookups(read_table(spark, data_dir, "airports"))
    points_with_state = left_join(points.rows, origin_lookup).filter(
        "origin_state IS NOT NULL"
    )
    metrics = silhouette.grouping_quality(
        points_with_state, points.count, points.dimensions, "origin_state"
    )
    return metrics.withColumnsRenamed({"origin_state": "state", "members": "airports"})


def route_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster all routes by traffic, delay and distance."""
    points = delay_points(read_modeling_rows(spark, data_dir), "route")
    return (
        kmeans(points, k).assign(points.rows).select(*points.profile_columns, "cluster")
    )


def approx_service_silhouette(
    spark: SparkSession, data_dir: str, k: int = 4, tolerance: float = 0.015
) -> DataFrame:
    """Cluster recurring flight numbers like routes, and estimate the silhouette score to within ``tolerance``."""
    points = delay_points(
        read_modeling_rows(spark, data_dir), "airline", "flight_number"
    )
    services = kmeans(points, k).assign(points.rows)
    estimate = silhouette.estimate_silhouette(
        services, points.count, points.dimensions, "cluster", tolerance
    )
    scored = services.withColumn("silhouette", lit(estimate).cast("double"))
    return scored.select(*points.profile_columns, "cluster", "silhouette")
