"""Graph analytics with zones as nodes and routes as edges.

Trips are aggregated to one edge per route in a single pass; iterative steps read only the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import trip_seconds
from farehouse.operators.frames import union_all
from farehouse.operators.graph import (
    page_rank,
    shortest_paths,
    find_successor_components,
)
from farehouse.operators.percentiles import exact_percentiles
from farehouse.schema import DROPOFF_ZONE, PICKUP_ZONE, ROUTE, ZONE_ID
from farehouse.sources.scratch import stash


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score each zone with PageRank, weighting edges by trip count."""
    edges = stash(_build_weighted_edges(_build_trip_edges(trips)))
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("trips")
    )
    return (
        page_rank(edges, damping)
        .join(departures, "node", "left")
        .select(
            F.col("node").alias(ZONE_ID),
            "score",
            F.zeroifnull("trips").alias("trips_out"),
        )
    )


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between zones, using median route duration as the edge cost.

    Routes with fewer than `min_trips` trips are excluded because their median is unreliable.
    """
    interzone_trips = _build_trip_edges(trips).filter("source != target")
    edges = (
        exact_percentiles(interzone_trips, ["source", "target"], "seconds", (50,))
        .filter(F.col("value_count") >= min_trips)
        .select("source", "target", F.col("p50").alias("cost"))
    )
    return shortest_paths(edges).toDF("from_zone", "to_zone", "travel_seconds", "hops")


def catchments(trips: DataFrame) -> DataFrame:
    """Group zones into connected components by linking each to its most frequent destination.

    Each component is a catchment, identified by its smallest zone ID.
    """
    edges = stash(
        _build_weighted_edges(_build_trip_edges(trips).filter("source != target"))
    )
    # Add zero-weight edges with no target to retain zones that have no outbound trips.
    placeholder_edges = edges.select(
        F.col("target").alias("source"), F.lit(0).alias("weight")
    )
    main_destination = F.min_by("target", F.struct(-F.col("weight"), "target"))
    zones = stash(
        union_all([edges, placeholder_edges])
        .groupBy(F.col("source").alias("node"))
        .agg(main_destination.alias("main_destination"))
    )
    successors = zones.select(
        "node", F.coalesce("main_destination", "node").alias("successor")
    )
    components = find_successor_components(successors)
    catchment_stats = components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return (
        zones.join(components, "node")
        .join(catchment_stats, "component")
        .select(
            F.col("node").alias(ZONE_ID),
            "main_destination",
            "catchment_id",
            "catchment_zones",
        )
    )


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=ROUTE).select(
        F.col(PICKUP_ZONE).alias("source"),
        F.col(DROPOFF_ZONE).alias("target"),
        trip_seconds().alias("seconds"),
    )


def _build_weighted_edges(trip_edges: DataFrame) -> DataFrame:
    return trip_edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
