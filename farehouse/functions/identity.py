"""Trip keys and the sort order used to deduplicate trip records.

Deliveries have no trip id. A trip's natural key is the sequence of its non-null `KEY_COLUMNS`
values, so zones (null, 5) and (5, null) identify the same trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.schema import DROPOFF, PICKUP, ROUTE, VENDOR, quoted

ID_COLUMNS = (*ROUTE, VENDOR)
KEY_COLUMNS = (PICKUP, DROPOFF, *ID_COLUMNS, "total_amount")

# Deduplication keeps each trip's first record when sorted by these columns ascending, nulls last.
DEDUP_ORDER_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "trip_distance",
    "payment_type",
    *ROUTE,
)


def surrogate_key(of: str | None = None) -> Column:
    """Return the published surrogate key: lowercase hex MD5 of the key values joined by `||`.

    After a join, `of` is the alias of the DataFrame that supplies the key columns.
    """
    return F.expr(f"md5(concat_ws('||', {', '.join(_key_exprs(of))}))")


def normalized_key_columns() -> list[Column]:
    """Return the key columns under their original names, with non-null ids shifted left.

    If both timestamps are present, these columns match exactly when the surrogate keys do, and
    they still produce the same key. Formatting and hashing that key costs as much as the
    deduplication shuffle, so grouping by these columns defers the cost to jobs that publish it.
    """
    named_exprs = zip(_normalized_key_exprs(), KEY_COLUMNS, strict=True)
    return [F.expr(f"{expr} AS {name}") for expr, name in named_exprs]


def trip_join_condition(left_alias: str, right_alias: str) -> Column:
    """Build a null-safe join condition on the trip key for two aliased DataFrames."""
    key_pairs = zip(
        _normalized_key_exprs(left_alias),
        _normalized_key_exprs(right_alias),
        strict=True,
    )
    return F.expr(
        " AND ".join(f"{left_key} <=> {right_key}" for left_key, right_key in key_pairs)
    )


def trip_bucket(n_buckets: Column | int) -> Column:
    """Hash the trip key to a bucket in `[0, n_buckets)`. Like the key, the hash skips nulls."""
    return F.pmod(F.expr(f"hash({', '.join(_key_exprs())})"), n_buckets)


def trip_hash() -> Column:
    """Return a 64-bit hash of the trip key. Collisions between different trips are very rare."""
    return F.expr(f"xxhash64({', '.join(_key_exprs())})")


def trip_fingerprint() -> Column:
    """Hash the trip key without `total_amount`. Different rides very rarely collide."""
    return F.xxhash64(PICKUP, DROPOFF, *ID_COLUMNS)


def has_null_id() -> Column:
    """Return whether any id column is null.

    The result is the same for all records of a trip. Their zones can differ only when it is true.
    """
    return F.expr(" OR ".join(f"{name} IS NULL" for name in ID_COLUMNS))


def dedup_order_exprs(
    latest_delivery_first: bool = False, tiebreakers: Sequence[str] = ()
) -> list[str]:
    """Return the SQL sort expressions for deduplication. The lowest record is kept, nulls last."""
    delivery_order = ["-unix_date(file_month)"] if latest_delivery_first else []
    return [*delivery_order, *DEDUP_ORDER_COLUMNS, *map(quoted, tiebreakers)]


def standing(
    latest_delivery_first: bool = False, tiebreakers: Sequence[str] = ()
) -> Column:
    """Combine `dedup_order_exprs` into one struct sort key. The lowest record is kept."""
    fields = (
        f"isnull({expr}) AS no_{i}, {expr} AS value_{i}"
        for i, expr in enumerate(dedup_order_exprs(latest_delivery_first, tiebreakers))
    )
    return F.expr(f"struct({', '.join(fields)})")


def _normalized_key_exprs(of: str | None = None) -> list[str]:
    pickup, dropoff, origin, destination, vendor, total = _key_exprs(of)
    return [
        pickup,
        dropoff,
        f"coalesce({origin}, {destination}, {vendor})",
        f"nvl2({origin}, coalesce({destination}, {vendor}), nvl2({destination}, {vendor}, NULL))",
        f"nvl2({origin}, nvl2({destination}, {vendor}, NULL), NULL)",
        total,
    ]


def _key_exprs(of: str | None = None) -> list[str]:
    *other_columns, total = (f"{of}.{name}" if of else name for name in KEY_COLUMNS)
    # Adding zero normalizes -0.0 to 0.0, so equal amounts have the same string representation.
    return [*other_columns, f"{total} + 0D"]
