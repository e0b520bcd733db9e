"""Type widening for merging schemas without losing column values."""

import re

from farehouse.schema import Columns

# Decimal precision of each integer type, from narrowest to widest.
INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}
_FLOATS = ("float", "double")
_MAX_DECIMAL_DIGITS = 38


class ColumnTypeError(ValueError):
    """Raised when a column's existing and incoming types have no common wider type."""

    def __init__(self, column: str, known: str, incoming: str) -> None:
        super().__init__(
            f"column {column} is {known} so far and cannot take {incoming} values"
        )
        self.column = column


def merge_schemas(*schemas: Columns) -> dict[str, str]:
    """Merge schemas case-insensitively, widening types and keeping each name's first-seen casing.

    Raises `ColumnTypeError` if a column has incompatible types.
    """
    canonical_names: dict[str, str] = {}
    types: dict[str, str] = {}
    for schema in schemas:
        for name, dtype in schema.items():
            name = canonical_names.setdefault(name.lower(), name)
            wider_type = find_wider_type(types.get(name, dtype), dtype)
            if wider_type is None:
                raise ColumnTypeError(name, types[name], dtype)
            types[name] = wider_type
    return types


def find_wider_type(left: str, right: str) -> str | None:
    """Return the narrowest common type, or None. Floats mixed with other numerics become double."""
    if left == right or "void" in (left, right):
        return right if left == "void" else left
    if left in INTEGER_DIGITS and right in INTEGER_DIGITS:
        return max(left, right, key=INTEGER_DIGITS.get)
    digit_counts = [
        _get_digit_counts(dtype) for dtype in (left, right) if dtype not in _FLOATS
    ]
    if None in digit_counts:
        return None
    if len(digit_counts) < 2:
        return "double"
    int_digits, scale = map(max, *digit_counts)
    return (
        f"decimal({int_digits + scale},{scale})"
        if int_digits + scale <= _MAX_DECIMAL_DIGITS
        else None
    )


def _get_digit_counts(dtype: str) -> tuple[int, int] | None:
    """Return (integer digits, scale) for an integer or decimal type, otherwise None."""
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        precision, scale = map(int, decimal_match.groups())
        return precision - scale, scale
    return (INTEGER_DIGITS[dtype], 0) if dtype in INTEGER_DIGITS else None
