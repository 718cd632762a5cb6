import csv
import io
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from casewire.sources.csv_lines import parse_csv_line, with_cells
from tests.support import make_df, rows


def split(spark, lines):
    lines_df = make_df(spark, "n int, line string", list(enumerate(lines)))
    return [cells for _, cells in rows(with_cells(lines_df, "line"), "n", "cells")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"➨#\\\r\n😀'), min_size=1), min_size=10))
def test_csv_writer_output_round_trips(spark, quoting, records):
    def to_csv_line(cells):
        out = io.StringIO()
        csv.writer(out, quoting=quoting).writerow(cells)
        return out.getvalue().removesuffix("\r\n")

    expected = [[cell or None for cell in cells] for cells in records]
    assert split(spark, map(to_csv_line, records)) == expected


def test_malformed_wide_and_very_long_lines(spark):
    cases = {
        'a,"cut': None,
        'a,"b"c': None,
        '"a""': None,
        '5" nail,b': ['5" nail', "b"],
    }
    cases |= {"," * (width - 1): [None] * width for width in range(17, 24)}
    cases['"' + 'x""' * 200_000 + '"' + ",y" * 50_000] = ['x"' * 200_000] + [
        "y"
    ] * 50_000
    assert split(spark, cases) == list(cases.values())


def test_fast_path_matches_strict_parser_on_all_short_lines(spark):
    alphabets = {8: 'a," ', 4: [*'a,"\t#\\\r\n\0\ufeff\uffff', "<end>"]}
    lines = [
        ("".join(fragments),)
        for max_length, alphabet in alphabets.items()
        for length in range(max_length + 1)
        for fragments in product(alphabet, repeat=length)
    ]
    parsed = with_cells(make_df(spark, "line string", lines).repartition(8), "line")
    assert (
        parsed.where(~col("cells").eqNullSafe(parse_csv_line(col("line")))).take(5)
        == []
    )
