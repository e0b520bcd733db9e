"""Exact data profiling for deliveries: column statistics and distribution drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import to_epoch_seconds
from farehouse.operators.frames import union_with_labels
from farehouse.schema import PICKUP_ZONE, REQUIRED_COLUMNS, Columns

FARE_BIN_WIDTH = 5


def profile_columns(raw: DataFrame, columns: Columns = REQUIRED_COLUMNS) -> DataFrame:
    """Compute null count, exact distinct count and range per delivery and numeric or time column.

    Timestamps are reported as wall-clock seconds since 1970. All columns share one scan and one
    shuffle, in which each task writes each distinct value once.
    """
    structs = F.array(
        *(
            _build_value_struct(index, *column)
            for index, column in enumerate(columns.items())
        )
    )
    value_counts = (
        raw.select("file_month", F.inline(structs))
        .groupBy("file_month", "place", "whole", "real")
        .agg(F.count("*").alias("copies"))
    )
    value = F.coalesce(F.col("whole").cast("double"), "real")
    statistics = {
        "row_count": F.sum("copies"),
        "null_count": F.zeroifnull(F.sum(F.when(value.isNull(), F.col("copies")))),
        "distinct_count": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    column_name = F.array(*map(F.lit, columns))[F.col("place")]
    return (
        value_counts.groupBy("file_month", "place")
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
        .select("file_month", column_name.alias("column_name"), *statistics)
    )


def distribution_drift(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between historical trips and a new batch.

    `drift` is the total variation distance between the binned distributions: the share of trips
    that would have to change bins to make them equal. It is null if either input is empty.
    """
    bins = {
        "payment_type": F.col("payment_type"),
        "pickup_hour": F.col("pickup_hour"),
        PICKUP_ZONE: F.col(PICKUP_ZONE),
        "fare_amount": F.floor(F.col("fare_amount") / FARE_BIN_WIDTH),
        "trip_distance": F.floor("trip_distance"),
    }
    counts = (
        union_with_labels("side", {"history": history, "batch": batch})
        .select("side", F.posexplode(F.array(*bins.values())).alias("place", "bin"))
        .groupBy("place", "bin")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(side)
                for side in ("history", "batch")
            )
        )
    )

    def bin_proportion(side: str) -> Column:
        return F.try_divide(side, F.sum(side).over(Window.partitionBy("place")))

    drift_stats = (
        counts.withColumn(
            "gap", F.abs(bin_proportion("history") - bin_proportion("batch"))
        )
        .groupBy("place")
        .agg(
            F.count_if(F.col("history") > 0).alias("history_bins"),
            F.count_if(F.col("batch") > 0).alias("batch_bins"),
            (F.sum("gap") / 2).alias("drift"),
        )
    )
    features = history.sparkSession.tvf.posexplode(F.lit(list(bins))).toDF(
        "place", "feature"
    )
    return (
        features.join(drift_stats, "place", "left")
        .fillna(0, ["history_bins", "batch_bins"])
        .drop("place")
    )


def _build_value_struct(index: int, name: str, dtype: str) -> Column:
    # Store integers in a separate field, since large IDs lose precision as doubles.
    value = to_epoch_seconds(name) if dtype == "timestamp_ntz" else F.col(name)
    int_value, double_value = (
        (F.lit(None), value) if dtype == "double" else (value, F.lit(None))
    )
    return F.struct(
        F.lit(index).alias("place"),
        int_value.cast("bigint").alias("whole"),
        double_value.cast("double").alias("real"),
    )
