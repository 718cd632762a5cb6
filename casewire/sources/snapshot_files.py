"""Read landed snapshots: one CSV with a header per day and folder, named `MM-dd-yyyy.csv`.

Publishers reorder, add and rename columns without notice. Spark's CSV reader applies a schema by
position and would silently swap values, so all files are read as text in a single splittable scan
and each line is mapped to columns using its own file's header. Files are discovered by listing,
which also detects empty files, and header extraction reads only the first line of each file.
"""

import io
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from casewire.errors import MissingColumnError, MissingDayError
from casewire.functions.dates import file_date, file_name
from casewire.functions.numbers import MISSING_TOKENS, parse_count, parse_double
from casewire.functions.text import delimited_records
from casewire.operators.compare import require_days
from casewire.operators.skew import salted_join
from casewire.schemas import COUNTS
from casewire.sources.csv_lines import parse_csv_line, with_cells
from casewire.sources.tables import landing_reader
from casewire.workspace.folders import Folder
from casewire.workspace.scratch import materialize
from casewire.workspace.task_files import TaskFolder

# The header names that every snapshot file must have, in their usual order.
REQUIRED_HEADERS = (
    "FIPS",
    "Admin2",
    "Province_State",
    "Country_Region",
    "Last_Update",
    "Lat",
    "Long_",
    "Confirmed",
    "Deaths",
    "Recovered",
    "Active",
    "Combined_Key",
    "Incident_Rate",
    "Case_Fatality_Ratio",
)
ALL_COLUMNS = tuple(name.lower() for name in REQUIRED_HEADERS)
_DOUBLE_COLUMNS = ("lat", "long_", "incident_rate", "case_fatality_ratio")


class LandedFiles(NamedTuple):
    """Unparsed file headers and lines, with `source` as the join key."""

    headers: DataFrame  # source, file_path, header: one row per file
    lines: DataFrame  # source, line_text: every non-empty line, including the header


class ParsedSnapshots(NamedTuple):
    """Valid snapshot rows, along with the rejected files and lines."""

    rows: DataFrame  # schemas.INGESTED_SNAPSHOTS
    rejects: DataFrame  # schemas.REJECTS


def scan_snapshots(
    spark: SparkSession, root: str, days: Sequence[date], multi_line: bool = False
) -> ParsedSnapshots:
    """Read snapshots for `days` recursively from `root`; raise on a missing day or invalid file."""
    return parse_files(read_files(spark, root, days, multi_line), required_days=days)


def read_files(
    spark: SparkSession, root: str, days: Sequence[date] = (), multi_line: bool = False
) -> LandedFiles:
    """Read the files under `root`. If `days` is given, only files for those days are opened.

    `multi_line` allows line breaks inside quotes. It is disabled by default because each file must
    then fit in a single task, and an unclosed quote corrupts the lines that follow it.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if days:
        names = ",".join(map(file_name, days))
        reader = reader.option("pathGlobFilter", f"{{{names}}}")
    text_df = reader.text(root, wholetext=multi_line, lineSep="\n")
    headers_df = _read_headers(spark, root, _list_input_files(text_df))
    if multi_line:
        records = delimited_records(concat("value", lit("\n")))
        text_df = text_df.select("_metadata", explode(records).alias("value"))
    return LandedFiles(headers_df, _with_source_path(text_df).where("line_text <> ''"))


def stream_text(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from files landing under `root`. Pass each micro-batch to `files_from_text`."""
    return _with_source_path(landing_reader(spark).text(root, lineSep="\n"))


def files_from_text(batch_df: DataFrame, root: str) -> LandedFiles:
    """Build `LandedFiles` from a `stream_text` micro-batch.

    Empty files never appear in a micro-batch, so any currently under `root` are also included.
    """
    spark = batch_df.sparkSession
    landed_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    non_empty_df = landed_df.select(col("_metadata.file_path"), lit(False))
    source_rows = (
        batch_df.select("source", lit(True)).union(non_empty_df).distinct().collect()
    )
    batch_sources = {source for source, in_batch in source_rows if in_batch}
    empty_sources = _list_input_files(landed_df).difference(
        source for source, _ in source_rows
    )
    return LandedFiles(
        _read_headers(spark, root, batch_sources | empty_sources),
        batch_df.where("line_text <> ''"),
    )


def files_from_archive(snapshot_lines: DataFrame) -> LandedFiles:
    """Build `LandedFiles` from an archive table of numbered lines, where line 0 is the header."""
    lines_df = snapshot_lines.withColumnRenamed("file_path", "source")
    first_lines_df = lines_df.where("line_no = 0").select(
        "source", col("line_text").alias("header")
    )
    headers_df = (
        lines_df.select("source").distinct().join(first_lines_df, "source", "left")
    )
    return LandedFiles(
        headers_df.withColumn("file_path", col("source")),
        lines_df.where("line_text <> ''").select("source", "line_text"),
    )


def audit_files(files: LandedFiles) -> DataFrame:
    """Return each file's date, missing columns, extra column count, data line count and status."""
    line_counts_df = files.lines.groupBy("source").agg(count("*").alias("lines"))
    header_lines = when(col("header") != "", 1).otherwise(0)
    return (
        _check_headers(files.headers)
        .join(line_counts_df, "source", "left")
        .select(
            "file_path",
            "report_date",
            "missing_columns",
            "extra_columns",
            (coalesce("lines", lit(0)) - header_lines).alias("data_lines"),
            "accepted",
        )
    )


def parse_files(
    files: LandedFiles,
    required_days: Sequence[date] = (),
    columns: Sequence[str] = ALL_COLUMNS,
) -> ParsedSnapshots:
    """Parse each line of the accepted files once, producing both typed rows and rejects.

    Invalid files go to the rejects along with malformed lines. For `required_days`, an invalid file
    or a day with no rows raises instead, since an incomplete total would look like a drop in cases.
    Selecting fewer `columns` reduces work. Count columns are always parsed to validate each line.
    """
    checked_df = materialize(_check_headers(files.headers))
    if required_days:
        _require_files(checked_df, required_days)
    parsed_df = materialize(
        _parse_lines(files.lines, checked_df.where("accepted"), columns)
    )
    valid_df = parsed_df.where("reason IS NULL").drop("reason", "line_text")
    if required_days:
        require_days(valid_df, required_days)

    reject_reason = when(col("report_date").isNull(), "bad_file_name").otherwise(
        concat(lit("missing_columns:"), "missing_columns")
    )
    bad_files_df = checked_df.where("NOT accepted").select(
        "file_path", reject_reason, "header", lit(1)
    )
    # Don't count the first occurrence of a file's header as a reject.
    reject_count = count("*") - (col("reason") == "repeated_header").cast("int")
    bad_line_groups = parsed_df.where("reason IS NOT NULL").groupBy(
        "file_path", "reason", "line_text"
    )
    rejects_df = bad_files_df.union(bad_line_groups.agg(reject_count)).toDF(
        "source", "reason", "payload", "copies"
    )
    return ParsedSnapshots(valid_df, rejects_df.where("copies > 0"))


def _list_input_files(df: DataFrame) -> set[str]:
    """Return the input file URIs, including empty files, normalized to match `_metadata`."""
    return {uri.replace(":///", ":/", 1) for uri in df.inputFiles()}


def _read_headers(
    spark: SparkSession, root: str, sources: Collection[str]
) -> DataFrame:
    """Return each file's `source`, `file_path` relative to `root`, and first line as `header`."""
    folder = Folder(spark, root)
    uri, depth = folder.uri, folder.depth

    def read_first_line(task_folder: TaskFolder, path: str) -> str:
        with io.BufferedReader(task_folder.open(path)) as reader:
            line = reader.readline().decode(errors="replace")
        return line.removesuffix("\n").removesuffix("\r")

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for batch in batches:
            headers = [
                read_first_line(task_folder, path)
                for path in batch["file_path"].to_pylist()
            ]
            yield batch.append_column("header", pa.array(headers, pa.string()))

    paths = [
        unquote(urlsplit(source).path.split("/", depth + 1)[-1]) for source in sources
    ]
    columns = [pa.array(values, pa.string()) for values in (list(sources), paths)]
    listing_df = spark.createDataFrame(pa.table(columns, ["source", "file_path"]))
    return listing_df.mapInArrow(
        add_headers, "source string, file_path string, header string"
    )


def _with_source_path(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS source",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _check_headers(headers_df: DataFrame) -> DataFrame:
    """Validate each file's name and header, and find the `positions` of the required columns."""
    required = lit(list(REQUIRED_HEADERS))
    header = regexp_replace("header", r"\A\uFEFF", "")
    names = coalesce(when(header != "", parse_csv_line(header)), array())
    matched_names = F.filter("names", lambda name: array_contains(required, name))
    return (
        headers_df.withColumns(
            {"report_date": file_date(col("file_path")), "names": names}
        )
        .withColumns(
            {
                "missing_columns": array_join(array_except(required, "names"), ","),
                "extra_columns": (size("names") - size(matched_names)).cast("bigint"),
                "width": size("names"),
                "positions": transform(
                    required,
                    lambda name: (array_position("names", name) - 1).cast("int"),
                ),
            }
        )
        .withColumn(
            "accepted", expr("report_date IS NOT NULL AND missing_columns = ''")
        )
        .drop("names")
    )


def _require_files(checked_df: DataFrame, days: Sequence[date]) -> None:
    file_error = when(
        ~col("accepted"), struct("file_path", "missing_columns", "header")
    )
    files_by_day = checked_df.where(col("report_date").isin(*days)).groupBy(
        "report_date"
    )
    errors_by_day = dict(files_by_day.agg(F.min(file_error)).collect())
    for day in days:
        if day not in errors_by_day:
            raise MissingDayError(f"no snapshot file for {day}")
        if errors_by_day[day]:
            path, columns, header = errors_by_day[day]
            if not header:
                raise MissingDayError(
                    f"{path} is empty or has no header, and lacks {columns}"
                )
            raise MissingColumnError(f"{path} lacks {columns}")


def _parse_lines(
    lines_df: DataFrame, accepted_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse lines into typed columns. Headers and bad lines keep their text and get a `reason`."""
    selected_columns = [
        name for name in ALL_COLUMNS if name in columns or name in COUNTS
    ]
    raw_values = {
        name: expr(f"get(cells, positions[{ALL_COLUMNS.index(name)}])")
        for name in selected_columns
    }
    counts = {name: parse_count(raw_values[name]) for name in COUNTS}
    doubles = {
        name: parse_double(raw_values[name])
        for name in _DOUBLE_COLUMNS
        if name in selected_columns
    }
    parse_failures = (
        col(name).isNull() & ~raw_values[name].isin(*MISSING_TOKENS) for name in COUNTS
    )
    reject_reason = (
        when(col("line_text") == col("header"), "repeated_header")
        .when(col("cells").isNull(), "unclosed_quote")
        .when(size("cells") > col("width"), "surplus_cells")
        .when(reduce(or_, parse_failures), "bad_count")
    )
    return (
        salted_join(lines_df, accepted_df, "source")
        .transform(with_cells, "line_text")
        .withColumns(raw_values | counts | doubles)
        .withColumn("reason", reject_reason)
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .select("file_path", "report_date", *selected_columns, "reason", "line_text")
    )
