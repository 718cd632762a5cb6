"""Helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewire.sources.tables import TABLES


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples in column order or dicts that may omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def rows(result, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    selected = result.select(*columns) if columns else result
    return sort_records(map(tuple, selected.collect()))


def sort_records(records):
    return sorted(records, key=lambda record: [(v is not None, v) for v in record])


def write_data_folder(folder, tables):
    """Write one Parquet file per source table; omitted tables are written empty."""
    for name, schema in TABLES.items():
        parquet.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder, name, content):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def files_below(folder):
    """Map each file under the folder to its mtime, to verify that a job modified nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def physical_plan(result):
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_table(result, expected):
    """Assert equal column names, types and rows, ignoring order, with a 1e-9 float tolerance."""
    actual = result.toArrow()
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    columns = sorted(
        actual.column_names, key=lambda n: pa.types.is_floating(actual[n].type)
    )
    actual_rows, expected_rows = (
        sort_records(zip(*(t[n].to_pylist() for n in columns)))
        for t in (actual, expected)
    )
    if len(actual_rows) != len(expected_rows):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{columns}: surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
        )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_close, left, right)
        ), f"{columns}: {left} is not {right}"


def _values_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value, preserving input order."""
    input_df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        result for _, result in rows(input_df.select("n", column_fn(input_df.value)))
    ]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def inject_failure(monkeypatch, target, name, after=False):
    """Patch a function to raise SimulatedCrash, either instead of running or after it returns."""
    original = getattr(target, name)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    monkeypatch.setattr(target, name, crash)
