"""Fail-fast data quality gates. Any number of gates can be evaluated in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.rules import DEFAULT_POLICY, Rule


class DataQualityError(ValueError):
    """Raised when data fails a quality gate and must not be published."""

    def __init__(self, gate: str, violations: int) -> None:
        super().__init__(f"quality gate {gate!r} failed with {violations} violation(s)")
        self.gate = gate
        self.violations = violations


def violations(gate: Rule) -> Column:
    """Return an aggregate counting rows that fail a gate. Null results are not violations."""
    return F.count_if(~gate.holds())


def gate_report(
    df: DataFrame, gates: Sequence[Rule] = DEFAULT_POLICY.gates
) -> DataFrame:
    """Return one row per gate with its violation count. `halts` marks the first failing gate."""
    counts_df = df.agg(F.array(*map(violations, gates)).alias("counts"))
    first_failed = F.array_position(
        F.transform("counts", lambda count: count > 0), True
    )
    order = F.col("index") + 1
    return counts_df.select(
        "counts", F.posexplode("counts").alias("index", "violations")
    ).select(
        order.alias("gate_order"),
        F.element_at(F.array(*(F.lit(gate.name) for gate in gates)), order).alias(
            "gate"
        ),
        "violations",
        (F.col("violations") == 0).alias("passed"),
        (order == first_failed).alias("halts"),
    )


def enforce_quality_gates(
    df: DataFrame, gates: Sequence[Rule] = DEFAULT_POLICY.gates
) -> None:
    """Raise `DataQualityError` for the first gate with any violations."""
    failure = gate_report(df, gates).filter("halts").first()
    if failure:
        raise DataQualityError(failure.gate, failure.violations)


def enforce_primary_key(df: DataFrame, key: str) -> None:
    """Raise `DataQualityError` if the `key` column contains duplicates or nulls."""
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("listings"))
    invalid_keys_df = key_counts_df.filter(
        F.col(key).isNull() | (F.col("listings") > 1)
    )
    violation_count = invalid_keys_df.agg(F.sum("listings")).first()[0]
    if violation_count:
        raise DataQualityError(f"primary_key({key})", violation_count)


def enforce_primary_key_by_hash(df: DataFrame, key: str) -> None:
    """Apply `enforce_primary_key`, shuffling 64-bit hashes instead of long keys.

    Distinct hashes imply distinct keys, so only null keys and keys sharing a hash are compared.
    """
    keys = df.select(key, F.xxhash64(key).alias("_hash"))
    needs_check = (F.count("*") > 1) | F.bool_or(F.isnull(key))
    candidates = (
        keys.groupBy("_hash").agg(needs_check.alias("_suspect")).filter("_suspect")
    )
    hashes = candidates.select("_hash")
    if count := hashes.count():
        enforce_primary_key(
            keys.join(broadcast_if_small(hashes, count), "_hash", "left_semi"), key
        )


def enforce_foreign_keys(
    df: DataFrame, columns: Sequence[str], parent_df: DataFrame, key: str
) -> None:
    """Raise `DataQualityError` if a non-null value in `columns` is not a `key` of `parent_df`."""
    foreign_keys_df = (
        df.select(F.explode(F.array(*columns)).alias(key)).dropna().distinct()
    )
    orphan_count = foreign_keys_df.join(parent_df, key, "left_anti").count()
    if orphan_count:
        raise DataQualityError(f"foreign_key({', '.join(columns)})", orphan_count)
