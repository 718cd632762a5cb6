"""Parse CSV lines into cells when the column count is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and non-recursive regardless of cell length.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'

# Limits for the fast path, which uses Spark's CSV parser. It raises on more than 20,480 cells.
_QUICK_CELLS, _QUICK_BYTES = 20, 20_000
_END_SENTINEL = "<end>"


def parse_csv_line(line: Column) -> Column:
    """Parse a line into cells, with empty cells as null. Return null if quoting is malformed."""

    def parse_cell(cell: Column) -> Column:
        unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return (
            when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), unquoted)
            .otherwise(cell)
        )

    terminated_line = concat(line, lit(","))
    cells = transform(
        regexp_extract_all(terminated_line, lit(f"({_CELL_PATTERN}),")), parse_cell
    )
    return when(terminated_line.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)*+\z"), cells)


def with_cells(lines: DataFrame, line: str) -> DataFrame:
    """Add `cells`, equivalent to `parse_csv_line` but nearly twice as fast on typical lines.

    Spark's CSV parser is fast but permissive: it accepts truncated lines and does not report the
    cell count. A sentinel is therefore appended after the last cell, and the result is accepted
    only if joining the cells before it reproduces the line, ignoring quotes. Other lines fall
    back to `parse_csv_line`.
    """
    field_names = [f"c{index}" for index in range(_QUICK_CELLS)]
    line_with_sentinel = when(
        octet_length(line) < _QUICK_BYTES, concat(line, lit(f",{_END_SENTINEL}"))
    )
    parsed = from_csv(
        line_with_sentinel,
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"'},
    )
    cell_count = array_position("cells", _END_SENTINEL) - 1
    matches_line = array_join("cells", ",", null_replacement="") == replace(
        line, lit('"')
    )
    return (
        lines.withColumn("cells", parsed)
        .withColumn("cells", array("cells.*"))
        .withColumn(
            "cells", when(cell_count > 0, F.slice("cells", 1, cell_count.cast("int")))
        )
        .withColumn(
            "cells",
            when(matches_line, col("cells")).otherwise(parse_csv_line(col(line))),
        )
    )
