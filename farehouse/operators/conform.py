"""Conform deliveries with drifted column names, types or order to the standard schema."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from farehouse.operators.frames import union_all
from farehouse.operators.widening import INTEGER_DIGITS, merge_schemas
from farehouse.schema import (
    FIXED_TYPES,
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    Columns,
    quoted,
)

log = logging.getLogger(__name__)

_STANDARD_NAMES = {name.lower(): name for name in TRIP_COLUMNS}


class MissingColumnsError(ValueError):
    """Raised when a delivery lacks columns required for validation or key generation."""

    def __init__(self, delivery: str, columns: list[str]) -> None:
        super().__init__(f"{delivery} lacks required column(s): {', '.join(columns)}")
        self.columns = columns


@dataclass(frozen=True)
class SchemaChange:
    """One difference from the standard schema: `added`, `missing`, `renamed` or `retyped`."""

    change: str
    column: str
    found: str | None = None

    def __str__(self) -> str:
        return f"{self.change} {self.column}" + (
            f" ({self.found})" if self.found else ""
        )


def detect_schema_changes(schema: StructType) -> list[SchemaChange]:
    """Return the differences between a delivery's schema and the standard schema."""
    fields = _index_fields_by_standard_name(schema)
    changes = [
        SchemaChange("missing", name) for name in TRIP_COLUMNS if name not in fields
    ]
    for name, field in fields.items():
        dtype = field.dataType.simpleString()
        if name not in TRIP_COLUMNS:
            changes.append(SchemaChange("added", name, dtype))
        elif dtype != TRIP_COLUMNS[name]:
            changes.append(SchemaChange("retyped", name, dtype))
        if field.name != name:
            changes.append(SchemaChange("renamed", name, field.name))
    return changes


def conform(
    raw_df: DataFrame, delivery: str = "the delivery", types: Columns = FIXED_TYPES
) -> DataFrame:
    """Standardize the names and order of known columns, casting only those in `types`.

    Names are matched case-insensitively. Equal amounts are cast to equal doubles, so trip keys
    stay stable when the exporter changes. Schema drift is logged, and a missing required column
    raises `MissingColumnsError`.
    """
    fields = _index_fields_by_standard_name(raw_df.schema)
    missing = [name for name in REQUIRED_COLUMNS if name not in fields]
    if missing:
        raise MissingColumnsError(delivery, missing)
    if changes := detect_schema_changes(raw_df.schema):
        log.warning(
            "layout of %s has drifted: %s", delivery, "; ".join(map(str, changes))
        )
    exprs = [
        f"{_try_cast_expr(fields[name], dtype)} AS {name}"
        for name, dtype in _resolve_column_types(fields, types)
    ]
    return raw_df.selectExpr(
        *exprs, *(quoted(name) for name in fields if name not in TRIP_COLUMNS)
    )


def is_conformed(df: DataFrame) -> bool:
    """Return whether `conform` would accept the DataFrame and leave it unchanged."""
    fields = _index_fields_by_standard_name(df.schema)
    expected = _resolve_column_types(fields, FIXED_TYPES)
    return (
        REQUIRED_COLUMNS.keys() <= fields.keys()
        and df.dtypes[: len(expected)] == expected
    )


def cast_columns(df: DataFrame, types: Columns) -> DataFrame:
    """Cast the columns in `types` as `conform` does, matching names case-insensitively."""
    if types.items() <= dict(df.dtypes).items():
        return df
    targets = {name.lower(): (name, dtype) for name, dtype in types.items()}
    exprs = []
    for field in df.schema:
        name, dtype = targets.get(
            field.name.lower(), (field.name, field.dataType.simpleString())
        )
        exprs.append(f"{_try_cast_expr(field, dtype)} AS {quoted(name)}")
    return df.selectExpr(*exprs)


def cast_and_fill_columns(df: DataFrame, types: Columns) -> DataFrame:
    """Apply `cast_columns` and add any missing columns as typed nulls."""
    typed_df = cast_columns(df, types)
    missing = [name for name in types if name not in typed_df.columns]
    return typed_df.withColumns(
        {name: F.lit(None).cast(types[name]) for name in missing}
    )


def union_widened(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, widening each column to a common type."""
    dfs = list(dfs)
    types = merge_schemas(*(dict(df.dtypes) for df in dfs))
    return union_all(cast_columns(df, types) for df in dfs)


def is_lossy_cast(schema: StructType, name: str) -> Column:
    """Return a predicate for non-null values that cannot be cast to the column's standard type."""
    field = _index_fields_by_standard_name(schema)[name]
    cast_expr = _try_cast_expr(field, TRIP_COLUMNS[name])
    return F.expr(f"{quoted(field.name)} IS NOT NULL AND {cast_expr} IS NULL")


def union_deliveries(
    deliveries: Mapping[str, DataFrame], types: Columns = FIXED_TYPES
) -> DataFrame:
    """Conform and union the named deliveries, filling missing columns with nulls."""
    union_df = union_widened(
        conform(deliveries[name], name, types) for name in sorted(deliveries)
    )
    standard_columns = [name for name in TRIP_COLUMNS if name in union_df.columns]
    extra_columns = [name for name in union_df.columns if name not in TRIP_COLUMNS]
    return union_df.select(*standard_columns, *map(quoted, extra_columns))


def _index_fields_by_standard_name(schema: StructType) -> dict[str, StructField]:
    return {
        _STANDARD_NAMES.get(field.name.lower(), field.name): field for field in schema
    }


def _resolve_column_types(
    fields: Mapping[str, StructField], types: Columns
) -> list[tuple[str, str]]:
    """Return ordered (name, type) pairs for the standard fields, with overrides from `types`."""
    present = (name for name in TRIP_COLUMNS if name in fields)
    return [
        (name, types.get(name) or fields[name].dataType.simpleString())
        for name in present
    ]


def _try_cast_expr(field: StructField, dtype: str) -> str:
    """Build SQL that casts a field to `dtype`, yielding null for values that do not fit."""
    expr = quoted(field.name)
    if dtype in INTEGER_DIGITS and isinstance(field.dataType, FractionalType):
        # A plain cast would truncate 1.5 to a valid code and clamp 2^63 into range.
        expr = f"if({expr} % 1 = 0 AND {expr} < power(2, 63), {expr}, NULL)"
    if field.dataType.simpleString() != dtype:
        expr = f"try_cast({expr} AS {dtype})"
    return expr
