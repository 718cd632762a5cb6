"""Replay archived input in its original format, to dry-run a job or rebuild its tables.

Rows are written back out as files and batches without changing their values.
"""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    format_string,
    lit,
    pmod,
    rand,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from casewire.functions.dates import file_date, file_name
from casewire.sources.snapshot_files import LandedFiles, read_files
from casewire.workspace.folders import Folder
from casewire.workspace.scratch import new_scratch_folder
from casewire.workspace.task_files import TaskFolder


def restore_snapshot_files(
    snapshot_lines: DataFrame,
    batches: int = 1,
    lines_per_piece: int = 50_000,
    days: Collection[date] = (),
) -> list[str]:
    """Write archived lines as CSV files across `batches` folders and return the folder paths.

    Each file is written by a single task, so large files are split into chunks. Each chunk has the
    same file name and header and its own folder; together they form the day's original snapshot.
    Folder names use a hash of the archived path, so any path can be restored. If `days` is given,
    only the files named for those dates are written.
    """
    if days:
        name = substring_index("file_path", "/", -1)
        snapshot_lines = snapshot_lines.where(
            name.isin([file_name(day) for day in days])
        )
    root = new_scratch_folder(snapshot_lines.sparkSession, "snapshot-files")
    lines = snapshot_lines.withColumn("piece", floor(col("line_no") / lines_per_piece))
    headers = (
        lines.select("file_path", "piece")
        .distinct()
        .join(snapshot_lines.where("line_no = 0").drop("line_no"), "file_path", "left")
    )
    # Headers have a null `line_no` after the union, so they sort first.
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    batch_index = pmod(xxhash64("file_path"), lit(batches))
    name = format_string(
        "%d/%d-%s/%s", batch_index, "piece", _file_path_hash(), _safe_file_name()
    )

    def write_partition(chunks: Iterator[Row]) -> None:
        target = TaskFolder(root)
        for chunk_path, content in chunks:
            with target.create(chunk_path) as out:
                out.write(f"{content}\n".encode())

    (
        headers.unionByName(lines.where("line_no <> 0"), allowMissingColumns=True)
        .groupBy("file_path", "piece")
        .agg(array_join(sorted_lines, "\n", null_replacement="").alias("content"))
        .select(name, "content")
        .foreachPartition(write_partition)
    )
    return _ensure_batch_folders(snapshot_lines.sparkSession, f"{root}/", batches)


def replay_snapshot_files(snapshot_lines: DataFrame) -> LandedFiles:
    """Restore the files and read them back, mapping each to its original archived path."""
    [folder] = restore_snapshot_files(snapshot_lines)
    files = read_files(snapshot_lines.sparkSession, folder)
    paths = (
        snapshot_lines.select("file_path")
        .distinct()
        .withColumn("digest", _file_path_hash())
    )
    digest = regexp_extract("file_path", r"([0-9a-f]{64})/", 1).alias("digest")
    headers = (
        files.headers.select("source", "header", digest)
        .join(paths, "digest")
        .drop("digest")
    )
    return files._replace(headers=headers)


def restore_responses(poll_responses: DataFrame, batches: int = 1) -> list[str]:
    """Write archived responses as JSON Lines in `batches` folders and return the folder paths."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return write_random_batches(
        poll_responses, batches, format="json", timestampNTZFormat=timestamp_format
    )


def write_random_batches(df: DataFrame, batches: int = 2, **options: str) -> list[str]:
    """Randomly partition rows into batch folders, as Parquet unless overridden in `options`.

    This produces many late rows and cross-batch duplicates, the hard cases for an incremental job.
    """
    root = new_scratch_folder(df.sparkSession, "batches")
    batched_df = df.withColumn("batch", floor(rand(seed=0) * batches))
    batched_df.write.save(root, partitionBy="batch", **{"format": "parquet", **options})
    return _ensure_batch_folders(df.sparkSession, f"{root}/batch=", batches)


def _ensure_batch_folders(spark: SparkSession, prefix: str, batches: int) -> list[str]:
    """Return all batch folder paths, creating an empty folder for any batch with no rows."""
    folders = [f"{prefix}{batch_index}" for batch_index in range(batches)]
    for folder in folders:
        Folder(spark, folder).create()
    return folders


def _file_path_hash() -> Column:
    return sha2("file_path", 256)


def _safe_file_name() -> Column:
    """Return the file name if it encodes a date, otherwise "undated".

    Other names carry no useful information and could be too long or treated as hidden files.
    """
    is_dated = file_date(col("file_path")).isNotNull()
    return when(is_dated, substring_index("file_path", "/", -1)).otherwise("undated")
