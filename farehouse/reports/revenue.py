"""Revenue subtotals and trends for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, from_hundredths, to_hundredths
from farehouse.schema import BOROUGH, MONTH

_ROLLUP_LEVELS = (MONTH, BOROUGH, "payment_type")


def monthly_totals(trips: DataFrame, **amounts: str) -> DataFrame:
    """Return `row_count` and the requested exact sums per month, e.g. `revenue="total_amount"`."""
    sums = [exact_sum(column).alias(name) for name, column in amounts.items()]
    return trips.groupBy(MONTH).agg(F.count("*").alias("row_count"), *sums)


def revenue_subtotals(trips: DataFrame) -> DataFrame:
    """Roll up trip counts, revenue and tips by month, borough and payment type.

    `depth` is the number of grouping columns in use, 0 for the grand total. The rollup runs on
    pre-aggregated rows, so each trip is aggregated once instead of four times.
    """
    pre_aggregated = trips.groupBy(*_ROLLUP_LEVELS).agg(
        F.count("*").alias("trips"),
        F.sum(to_hundredths("total_amount")).alias("total_cents"),
        F.sum(to_hundredths("tip_amount")).alias("tip_cents"),
    )
    rolled_up = pre_aggregated.rollup(*_ROLLUP_LEVELS).agg(
        (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trips").alias("total_trips"),
        from_hundredths(F.sum("total_cents")).alias("total_revenue"),
        from_hundredths(F.sum("tip_cents")).alias("total_tips"),
    )
    return rolled_up.select(
        "depth", *_ROLLUP_LEVELS, "total_trips", "total_revenue", "total_tips"
    )


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and month-to-date revenue and week-over-week ratio per borough.

    Window frames are ranges of calendar days, so a day without trips does not shift their bounds.
    """
    daily_revenue = trips.groupBy(BOROUGH, "pickup_date").agg(
        F.zeroifnull(F.sum(to_hundredths("total_amount"))).alias("cents")
    )
    day_window = Window.partitionBy(BOROUGH).orderBy("day")
    month_window = Window.partitionBy(BOROUGH, F.last_day("pickup_date")).orderBy("day")
    sum_cents = F.sum("cents")
    return daily_revenue.withColumn("day", F.unix_date("pickup_date")).select(
        BOROUGH,
        "pickup_date",
        from_hundredths(F.col("cents")).alias("revenue"),
        from_hundredths(sum_cents.over(day_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_hundredths(sum_cents.over(month_window)).alias("month_to_date"),
        F.try_divide("cents", sum_cents.over(day_window.rangeBetween(-7, -7))).alias(
            "week_ratio"
        ),
    )
