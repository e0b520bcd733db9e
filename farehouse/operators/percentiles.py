"""Exact percentiles that remain efficient on skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Compute `value_count` and percentile columns such as `p50` per group, ignoring nulls.

    Uses the nearest-rank method without interpolation: the p-th percentile of n values is the one
    at rank ceil(p * n / 100). The optional `weight` column holds each row's frequency.

    Rows are pre-aggregated into a histogram, so each group sorts only its distinct values, such
    as whole seconds or cents, rather than all of its rows.
    """
    histogram_df = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_columns, value_column)
        .agg((F.sum(weight) if weight else F.count("*")).alias("copies"))
    )
    window = Window.partitionBy(*group_columns).orderBy(value_column)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("copies").over(running),
            "value_count": F.sum("copies").over(unbounded),
        }
    )

    def build_percentile(percent: int) -> Column:
        reaches_rank = F.col("reached") * 100 >= F.col("value_count") * percent
        return F.min(F.when(reaches_rank, F.col(value_column))).alias(f"p{percent}")

    return cumulative_df.groupBy(*group_columns).agg(
        F.max("value_count").alias("value_count"), *map(build_percentile, percents)
    )
