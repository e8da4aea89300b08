"""Category path parsing and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    format_string,
    isnan,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    when,
)

UNKNOWN = "unknown"


def split_category(path: Column | str = "category_code") -> dict[str, Column]:
    """Extract ``category`` and ``sub_category`` from the first two levels of a dot-separated path.

    A missing level is null and an empty level stays empty.
    """
    second_level = substring_index(substring_index(path, ".", 2), ".", -1)
    return {
        "category": substring_index(path, ".", 1),
        "sub_category": when(contains(path, lit(".")), second_level),
    }


def coalesce_unknown(text: Column | str) -> Column:
    return coalesce(text, lit(UNKNOWN))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. ``66.7%``."""
    return format_string("%.1f%%", fraction * 100)


def format_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal string, with a fractional part and no exponent."""
    text = value.cast("string")
    return (
        when(value.isNull() | isnan(value), "nan")
        .when(F.abs(value) == float("inf"), when(value > 0, "inf").otherwise("-inf"))
        .when(~text.contains("E"), text)
        .when(
            (F.abs(value) < 2.0**53) & (rint(value) == value),
            concat(value.cast("long"), lit(".0")),
        )
        .otherwise(
            concat(
                when(value < 0, "-").otherwise(""),
                _expand_scientific_notation(F.abs(value)),
            )
        )
    )


def _expand_scientific_notation(size: Column) -> Column:
    """Format a very large or very small positive number in plain decimal notation."""
    candidates = [format_string(f"%.{decimals}e", size) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(candidate.cast("double") == size, candidate) for candidate in candidates)
    )
    digits = regexp_replace(shortest, r"\.|0*e.*", "")
    decimal_pos = substring_index(shortest, "e", -1).cast("int") + 1
    zero = lit("0")
    return (
        when(decimal_pos <= 0, concat(lit("0."), repeat(zero, -decimal_pos), digits))
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, zero), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
