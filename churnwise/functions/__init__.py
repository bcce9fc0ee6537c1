"""Column-expression helpers shared by the operators (all JVM-side)."""

from churnwise.functions.columns import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    csv_fields,
    drop_suffix,
    flag,
    is_decimal,
    nan_to_null,
    parse_decimal,
    split_records,
    utc_monday,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_PATTERN",
    "csv_fields",
    "drop_suffix",
    "flag",
    "is_decimal",
    "nan_to_null",
    "parse_decimal",
    "split_records",
    "utc_monday",
]
