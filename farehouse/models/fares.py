"""Monthly tariff estimation from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.schema import MONTH

MAX_SQUARED_CORRELATION = 0.9999


def fit_monthly_tariffs(trips_df: DataFrame, min_trips: int = 100) -> DataFrame:
    """Fit `base_fare`, `per_mile` and `per_minute` per month by least squares, and report `rmse`.

    A two-predictor regression has a closed-form solution in terms of means and covariances, so one
    aggregation fits all months. The results are null if distance or duration is constant, or if
    the two are nearly collinear.
    """
    moments_df = (
        trips_df.selectExpr(
            MONTH,
            "trip_distance AS miles",
            "trip_duration_mins AS mins",
            "fare_amount AS fare",
        )
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("trip_count"),
            ((F.min("miles") < F.max("miles")) & (F.min("mins") < F.max("mins"))).alias(
                "varied"
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in ("miles", "mins", "fare")),
            *(
                F.var_pop(name).alias(f"var_{name}")
                for name in ("miles", "mins", "fare")
            ),
            F.covar_pop("miles", "mins").alias("miles_mins"),
            F.covar_pop("miles", "fare").alias("miles_fare"),
            F.covar_pop("mins", "fare").alias("mins_fare"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    var_miles = F.col("var_miles")
    var_mins = F.col("var_mins")
    cov_miles_mins = F.col("miles_mins")
    cov_miles_fare = F.col("miles_fare")
    cov_mins_fare = F.col("mins_fare")
    is_identifiable = F.col("varied") & (
        cov_miles_mins**2 <= MAX_SQUARED_CORRELATION * var_miles * var_mins
    )
    determinant = F.when(is_identifiable, var_miles * var_mins - cov_miles_mins**2)
    per_mile = (
        cov_miles_fare * var_mins - cov_mins_fare * cov_miles_mins
    ) / determinant
    per_minute = (
        cov_mins_fare * var_miles - cov_miles_fare * cov_miles_mins
    ) / determinant
    base_fare = (
        F.col("mean_fare")
        - per_mile * F.col("mean_miles")
        - per_minute * F.col("mean_mins")
    )
    residual_variance = (
        F.col("var_fare") - per_mile * cov_miles_fare - per_minute * cov_mins_fare
    )
    return moments_df.select(
        MONTH,
        "trip_count",
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(
            is_identifiable, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))
        ).alias("rmse"),
    )
