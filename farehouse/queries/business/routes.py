"""Route rankings, duration and fare statistics, and route network analysis."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips
from farehouse.queries.dataset import Dataset, materialize_clean_trips
from farehouse.reports import network, routes


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trip count and rank of each route."""
    return routes.rank_routes(clean_trips(Dataset(spark, folder).history))


def top_routes_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest routes per month from the Silver table."""
    data = Dataset(spark, folder)
    return routes.top_routes(data.lake_with_silver(data.combined).silver.read())


def top_route_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month rank changes for each month's ten busiest routes."""
    return routes.top_route_changes(clean_trips(Dataset(spark, folder).combined))


def route_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duration percentiles and the median fare for each route."""
    return routes.route_percentiles(clean_trips(Dataset(spark, folder).history))


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose fare is an outlier relative to the route median."""
    return routes.fare_outliers(materialize_clean_trips(Dataset(spark, folder).history))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones with PageRank, weighting routes by trip count."""
    return network.flow_rank(clean_trips(Dataset(spark, folder).history))


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs with no direct trips."""
    return network.fastest_paths(clean_trips(Dataset(spark, folder).history))


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into catchment areas by their busiest outbound route."""
    return network.catchments(clean_trips(Dataset(spark, folder).history))
