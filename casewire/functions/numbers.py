"""Sums, ratios and strict number parsing. None of these functions raises on malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    shiftright,
    sort_array,
    substring_index,
    try_divide,
    when,
)

# Placeholders that publishers use for missing numeric values.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when all values are null."""
    return coalesce(F.sum(column), lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return try_divide(part, total) * 100


def positive_or_null(value: Column) -> Column:
    """Return the value if positive, otherwise null. Use for divisors that must be positive."""
    return when(value > 0, value)


def per_100k(cases: Column, population: Column) -> Column:
    """Return cases per 100,000 inhabitants, or null if the population is not positive."""
    return cases / positive_or_null(population) * 100_000


def meets_incidence_threshold(
    cases: Column, population: Column, threshold: Column | int
) -> Column:
    """Check if incidence meets an integer threshold, using exact decimals to avoid overflow."""
    return (
        cases.cast("decimal(20, 0)") * 100_000
        >= population.cast("decimal(20, 0)") * threshold
    )


def parse_id(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; otherwise return null."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse an integer like `parse_id`, also accepting the `42.0` form from spreadsheet exports."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(r"\A-?\d+(?:\.0+)?\z"), digits.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; otherwise return null."""
    number_pattern = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
    return when(text.rlike(number_pattern), text.try_cast("double"))


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""
    ordered = sort_array(values)
    size = F.size(values)
    lower = get(ordered, shiftright(size - 1, 1))
    upper = get(ordered, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
