"""Reports on rows rejected by validation and on the impact of stricter rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, widen_integer
from farehouse.functions.identity import normalized_key_columns
from farehouse.operators import rules
from farehouse.operators.cleaning import with_time_columns
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.schema import DROPOFF_ZONE, MONTH, PICKUP, PICKUP_ZONE, VENDOR

# Output column name for each standard rule's outcome.
_OUTCOME_COLUMNS = {
    rules.FARE_RULE.name: "fare_ok",
    rules.DISTANCE_RULE.name: "distance_ok",
    rules.DURATION_RULE.name: "duration_ok",
    rules.TIME_ORDER_RULE.name: "order_ok",
    rules.START_DATE_RULE.name: "date_ok",
    rules.PAYMENT_RULE.name: "payment_ok",
}


def rule_outcomes(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count rows per combination of rule outcomes.

    Shows which rules fail together and which fail only because of nulls.
    """
    outcomes = [
        rule.holds().alias(_OUTCOME_COLUMNS.get(rule.name, f"not_{rule.name}"))
        for rule in policy.rules
    ]
    return (
        with_time_columns(raw)
        .groupBy(*outcomes, policy.verdict().alias("is_valid"))
        .agg(F.count("*").alias("row_count"))
    )


def rule_audit(rejected: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row with the number of rejected rows that violate each rule.

    A row counts toward every rule it violates, and null outcomes are not counted, so the counts
    may not sum to the number of rejected rows. The counts are null if the input is empty.
    """
    return rejected.agg(
        *(
            F.sum(rule.holds().eqNullSafe(False).cast("int")).alias(
                f"count_{rule.name}"
            )
            for rule in policy.rules
        )
    )


def invalid_fares(rejected: DataFrame) -> DataFrame:
    """Return the frequency (`qty`) of each zero or negative fare (`count_invalid_fare`)."""
    return (
        rejected.filter(~rules.FARE_RULE.holds())
        .groupBy(F.col("fare_amount").alias("count_invalid_fare"))
        .agg(F.count("*").alias("qty"))
        .orderBy("count_invalid_fare")
    )


def row_accounting(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row of input, rejected, duplicate and retained row counts, using a single scan."""
    flagged = with_time_columns(raw).withColumn("is_rejected", policy.rejects())
    is_rejected = F.col("is_rejected")
    row_count = F.col("copies")
    key_columns = [F.when(~is_rejected, column) for column in normalized_key_columns()]
    key_counts = flagged.groupBy(is_rejected, *key_columns).agg(
        F.count("*").alias("copies")
    )
    return key_counts.agg(
        F.zeroifnull(F.sum(row_count)).alias("bronze_rows"),
        F.zeroifnull(F.sum(F.when(is_rejected, row_count))).alias("rejected_rows"),
        F.zeroifnull(F.sum(F.when(~is_rejected, row_count - 1))).alias(
            "duplicate_rows"
        ),
        F.count_if(~is_rejected).alias("silver_rows"),
    )


def reject_alerts(
    raw: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    baseline_days: int = 7,
    factor: int = 3,
    min_rejects: int = 5,
) -> DataFrame:
    """Compare each vendor's daily reject rate with its pooled rate over the prior `baseline_days`.

    `alert` requires a baseline, at least `min_rejects` rejects, and a rate above `factor` times the
    baseline. Rates are compared by cross-multiplying counts to avoid rounding errors.
    """
    daily = (
        with_time_columns(raw)
        .filter(F.col(PICKUP).isNotNull())
        .groupBy(VENDOR, "pickup_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(policy.rejects()).alias("rejected_rows"),
        )
    )
    vendor_window = Window.partitionBy(VENDOR).orderBy(F.unix_date("pickup_date"))
    baseline = vendor_window.rangeBetween(-baseline_days, -1)
    rows = F.col("row_count")
    rejects = F.col("rejected_rows")
    baseline_rows = F.sum(rows).over(baseline)
    baseline_rejects = F.sum(rejects).over(baseline)
    is_spike = (
        widen_integer(rejects) * baseline_rows
        > widen_integer(baseline_rejects) * rows * factor
    )
    return daily.withColumns(
        {
            "reject_rate": rejects / rows,
            "baseline_rate": baseline_rejects / baseline_rows,
            "alert": (rejects >= min_rejects) & is_spike.eqNullSafe(True),
        }
    )


def stricter_rules_impact(trips: DataFrame) -> DataFrame:
    """Return the monthly trips and revenue lost if zero distances and null zones were rejected."""
    zero_distance = F.col("trip_distance") == 0
    missing_zone = F.col(PICKUP_ZONE).isNull() | F.col(DROPOFF_ZONE).isNull()
    affected = zero_distance | missing_zone
    return trips.groupBy(MONTH).agg(
        F.count("*").alias("total_trips"),
        F.count_if(zero_distance).alias("zero_distance_trips"),
        F.count_if(missing_zone).alias("missing_zone_trips"),
        F.count_if(affected).alias("affected_trips"),
        F.zeroifnull(exact_sum("total_amount", where=affected)).alias(
            "affected_revenue"
        ),
    )
