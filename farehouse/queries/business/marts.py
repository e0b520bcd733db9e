"""Gold mart jobs and equivalent ad hoc queries on the Silver table."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips
from farehouse.queries.dataset import Dataset
from farehouse.reports import marts, revenue
from farehouse.schema import BOROUGH


def gold_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily trip counts, revenue and fare per mile to the daily mart and read it back."""
    data = Dataset(spark, folder)
    mart = data.new_lake().daily_metrics
    mart.replace(marts.daily_metrics(clean_trips(data.history)))
    return mart.read()


def gold_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write tip rates by borough and hour to the tip mart and read it back."""
    data = Dataset(spark, folder)
    mart = data.new_lake().tip_rates
    mart.replace(marts.tip_rates(_enriched_history(data)))
    return mart.read()


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five days of the daily mart."""
    daily_metrics = marts.daily_metrics(clean_trips(Dataset(spark, folder).history))
    return marts.preview(daily_metrics, ["pickup_date"])


def tip_rates_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the tip mart."""
    tip_rates = marts.tip_rates(_enriched_history(Dataset(spark, folder)))
    return marts.preview(tip_rates, [BOROUGH, "pickup_hour"])


def adhoc_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics for all loaded months from the `silver` SQL view."""
    data = Dataset(spark, folder)
    data.lake_with_silver(data.combined).register_views()
    return marts.daily_metrics(spark.table("silver"))


def adhoc_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tip rates across all loaded months from the Silver table."""
    data = Dataset(spark, folder)
    return marts.tip_rates(data.lake_with_silver(data.combined).silver.read())


def payment_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly card and cash payment shares from the Silver table."""
    data = Dataset(spark, folder)
    return marts.payment_share(data.lake_with_silver(data.combined).silver.read())


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, revenue and tips by month, borough and payment type, with subtotals."""
    return revenue.revenue_subtotals(_enriched_history(Dataset(spark, folder)))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily borough revenue with 7-day, month-to-date and week-over-week metrics."""
    return revenue.revenue_trend(_enriched_history(Dataset(spark, folder)))


def _enriched_history(data: Dataset) -> DataFrame:
    return data.zones.with_pickup_borough(clean_trips(data.history))
