"""Route-level reports. A route is an ordered pair of pickup zone and dropoff zone.

Trips are always aggregated before ranking, which avoids data skew from a high-volume route or
month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import from_hundredths, to_hundredths
from farehouse.functions.clock import month_number, trip_seconds
from farehouse.operators.percentiles import exact_percentiles
from farehouse.schema import KEY, MONTH, ROUTE
from farehouse.sources.scratch import materialize_for_join


def rank_routes(trips: DataFrame) -> DataFrame:
    """Count trips per month and route, and rank each month's routes by descending trip count.

    Ties are broken by ascending zone ID. A null ID is treated as a separate zone and sorts last.
    """
    rank_window = Window.partitionBy(MONTH).orderBy(
        F.desc("trip_count"), *map(F.asc_nulls_last, ROUTE)
    )
    counts = trips.groupBy(MONTH, *ROUTE).agg(F.count("*").alias("trip_count"))
    return counts.withColumn("rank", F.row_number().over(rank_window).cast("bigint"))


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` routes by trip count for each month."""
    top_k = rank_routes(trips).filter(F.col("rank") <= k)
    return top_k.select(MONTH, "rank", *ROUTE, "trip_count").orderBy(MONTH, "rank")


def top_route_changes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return `top_routes` with the previous calendar month's rank and trip count, if any."""
    month = month_number(MONTH)
    previous_month_window = (
        Window.partitionBy(*ROUTE).orderBy(month).rangeBetween(-1, -1)
    )
    return (
        rank_routes(trips)
        .select(
            MONTH,
            "rank",
            *ROUTE,
            "trip_count",
            F.max("rank").over(previous_month_window).alias("previous_rank"),
            F.max("trip_count").over(previous_month_window).alias("previous_count"),
        )
        .filter(F.col("rank") <= k)
        .orderBy(MONTH, "rank")
    )


def route_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median duration, p90 duration and median fare of each non-null route."""
    metrics = trips.dropna(subset=ROUTE).select(
        *ROUTE, F.posexplode(F.array(trip_seconds(), to_hundredths("fare_amount")))
    )
    percentiles = exact_percentiles(metrics, [*ROUTE, "pos"], "col", (50, 90))
    is_duration = F.col("pos") == 0
    return percentiles.groupBy(*ROUTE).agg(
        F.max("value_count").alias("trip_count"),
        F.max(F.when(is_duration, F.col("p50") / 60)).alias("median_duration_mins"),
        F.max(F.when(is_duration, F.col("p90") / 60)).alias("p90_duration_mins"),
        F.max(F.when(~is_duration, from_hundredths(F.col("p50")))).alias("median_fare"),
    )


def fare_outliers(trips: DataFrame, factor: int = 3, min_trips: int = 5) -> DataFrame:
    """Return trips whose fare is more than `factor` times above or below their route's median.

    Routes with fewer than `min_trips` trips are skipped because their median is unreliable.
    """
    trip_fares = trips.dropna(subset=ROUTE).withColumn(
        "cents", to_hundredths("fare_amount")
    )
    medians = materialize_for_join(
        exact_percentiles(trip_fares, ROUTE, "cents", (50,))
        .filter(F.col("value_count") >= min_trips)
        .drop("value_count")
    )
    cents, median = F.col("cents"), F.col("p50")
    direction = F.when(cents > median * factor, "high").when(
        cents * factor < median, "low"
    )
    return (
        trip_fares.join(medians, list(ROUTE))
        .filter(direction.isNotNull())
        .select(
            KEY,
            *ROUTE,
            "fare_amount",
            from_hundredths(median).alias("median_fare"),
            direction.alias("direction"),
        )
    )
