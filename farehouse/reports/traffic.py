"""Traffic reports: hourly net flow per zone and daily peak trip concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from farehouse.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ZONE_ID


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight.

    A pickup or dropoff event with a null zone is skipped; the trip's other event still counts.
    """

    def build_event(zone_col: str, time_col: str, is_dropoff: bool) -> Column:
        hour = F.floor(to_epoch_seconds(time_col) / SECONDS_PER_HOUR)
        return F.struct(
            F.col(zone_col).alias(ZONE_ID),
            hour.alias("hour"),
            F.lit(is_dropoff).alias("arriving"),
        )

    events = F.array(
        build_event(PICKUP_ZONE, PICKUP, False),
        build_event(DROPOFF_ZONE, DROPOFF, True),
    )
    hourly_counts = (
        trips.select(F.inline(events))
        .filter(F.col(ZONE_ID).isNotNull())
        .groupBy(ZONE_ID, "hour")
        .agg(
            F.count_if(~F.col("arriving")).alias("pickups"),
            F.count_if("arriving").alias("dropoffs"),
        )
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    zone_day_window = Window.partitionBy(ZONE_ID, F.floor(F.col("hour") / 24)).orderBy(
        "hour"
    )
    return hourly_counts.select(
        ZONE_ID,
        from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_inflow"),
        F.sum(net_inflow).over(zone_day_window).alias("day_net_inflow"),
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Trips are split at midnight so
    that days are independent, and start and end events are summed per second. This bounds each
    day's window partition at 86,400 rows, regardless of trip volume.
    """
    intervals = trips.select(
        to_epoch_seconds(PICKUP).alias("start"), to_epoch_seconds(DROPOFF).alias("end")
    )
    start, end = F.col("start"), F.col("end")
    days = F.sequence(
        F.floor(start / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY)
    )
    day_start = F.col("day") * SECONDS_PER_DAY
    events = F.array(
        F.struct(
            F.greatest(start, day_start).alias("second"), F.lit(1).alias("change")
        ),
        F.struct(end.alias("second"), F.lit(-1).alias("change")),
    )
    deltas_per_second = (
        intervals.filter(end > start)
        .withColumn("day", F.explode(days))
        .select("day", F.inline(events))
        .filter(F.col("second") < day_start + SECONDS_PER_DAY)
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"))
    )
    active_trip_count = F.sum("change").over(
        Window.partitionBy("day").orderBy("second")
    )
    peak_sort_key = F.struct(-F.col("under_way"), "second")
    return (
        deltas_per_second.withColumn("under_way", active_trip_count)
        .groupBy("day")
        .agg(
            F.max("under_way").alias("peak_trips"),
            from_epoch_seconds(F.min_by("second", peak_sort_key)).alias("peak_time"),
        )
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
            "peak_trips",
            "peak_time",
        )
    )
