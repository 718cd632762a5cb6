"""Count tokens per document in flat token files that have no index.

The files are split into blocks, and each task scans its blocks for the end-of-document id. A prefix
scan over per-block summaries then gives each block the number of preceding documents and the offset
of the previous separator, so documents can span any number of blocks and files.
Token data is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from casewire.errors import InputError
from casewire.llm.arrays import list_array
from casewire.workspace.folders import Folder, list_files
from casewire.workspace.scratch import materialize
from casewire.workspace.task_files import TaskFolder

_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: np.dtype | str = "<u2",
    block_tokens: int = 1 << 22,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return one row per document in the files under `path`, read as one stream in filename order.

    The columns are `document` (zero-based index), `file` (where the document ends), `start` (global
    token offset, including separators), `n_tokens` (excluding the separator) and `terminated`.
    Consecutive separators produce a document with 0 tokens. Tokens after the last separator form a
    document with `terminated` set to false. Empty files and empty folders produce no rows. Raises
    `InputError` if a file ends in the middle of a token id.
    """
    dtype = np.dtype(dtype)
    folder = Folder(spark, path)
    files = materialize(list_files(spark, path, pattern))
    truncated_file, total_bytes = files.agg(
        F.min(when(col("bytes") % dtype.itemsize != 0, col("file"))), F.sum("bytes")
    ).first()
    if truncated_file is not None:
        raise InputError(
            f"{truncated_file} does not hold whole ids of {dtype.itemsize} bytes"
        )
    total_tokens = (total_bytes or 0) // dtype.itemsize

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        total_tokens // (block_tokens * _BLOCKS_PER_TASK),
    )
    blocks = _split_into_blocks(files, dtype.itemsize, block_tokens).repartition(
        n_tasks, "file", "first"
    )
    blocks_with_offsets = _add_global_offsets(
        materialize(_find_separators(blocks, folder.uri, end_id, dtype))
    )

    # Treat the end of the stream as an implicit separator if the last document is unterminated.
    last_end = coalesce(try_element_at("ends", lit(-1)), lit(-1))
    is_unterminated = (col("base") + col("size") == total_tokens) & (
        last_end < col("size") - 1
    )
    ends = when(is_unterminated, array_append("ends", col("size"))).otherwise(
        col("ends")
    )

    def build_document(end: Column, index: Column) -> Column:
        start = coalesce(col("base") + get("ends", index - 1), "previous_end") + 1
        return struct(
            (col("documents_before") + index).alias("document"),
            col("file"),
            start.alias("start"),
            (col("base") + end - start).alias("n_tokens"),
            (end < col("size")).alias("terminated"),
        )

    return blocks_with_offsets.withColumn("ends", ends).select(
        inline(transform("ends", build_document))
    )


def _split_into_blocks(
    files: DataFrame, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Return one row per block: `file`, `first` (token offset in the file) and `size`."""
    n_tokens = expr(f"bytes DIV {bytes_per_token}")
    block_starts = explode(sequence(lit(0), n_tokens - 1, lit(block_tokens)))
    size = least(n_tokens - col("first"), lit(block_tokens)).alias("size")
    return (
        files.where("bytes > 0")
        .withColumn("first", block_starts)
        .select("file", "first", size)
    )


def _find_separators(
    blocks: DataFrame, uri: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Add `ends`, the separator offsets within each block."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, itemsize = TaskFolder(uri), dtype.itemsize
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                with folder.open(block["file"]) as source:
                    buffer = source.read_at(
                        block["size"] * itemsize, block["first"] * itemsize
                    )
                ends = np.flatnonzero(
                    np.frombuffer(buffer, dtype, block["size"]) == end_id
                )
                yield batch.slice(i, 1).append_column(
                    "ends", list_array(ends, [0, len(ends)])
                )

    return blocks.mapInArrow(
        scan_blocks, "file string, first bigint, size bigint, ends array<bigint>"
    )


def _add_global_offsets(blocks: DataFrame) -> DataFrame:
    """Add `base` (the block's global offset), `documents_before` and `previous_end` (-1 if none).

    Uses a two-level prefix scan: over the blocks within each file, then over per-file summaries.
    """
    summaries = blocks.select(
        "file",
        "first",
        "size",
        F.size("ends").cast("bigint").alias("n_ends"),
        (col("first") + try_element_at("ends", lit(-1))).alias("last_end"),
    )
    preceding_blocks = _preceding_rows(Window.partitionBy("file").orderBy("first"))
    within_file = summaries.select(
        "file",
        "first",
        _sum_over("n_ends", preceding_blocks).alias("ends_in_file"),
        F.max("last_end").over(preceding_blocks).alias("end_in_file"),
    )
    preceding_files = _preceding_rows(Window.orderBy("file"))
    across_files = (
        summaries.groupBy("file")
        .agg(F.sum("size"), F.sum("n_ends"), F.max("last_end"))
        .toDF("file", "size", "n_ends", "last")
        .withColumn("file_base", _sum_over("size", preceding_files))
        .select(
            "file",
            "file_base",
            _sum_over("n_ends", preceding_files).alias("ends_before_file"),
            F.max(col("file_base") + col("last"))
            .over(preceding_files)
            .alias("end_before_file"),
        )
    )
    previous_end = expr("coalesce(file_base + end_in_file, end_before_file, -1)")
    global_offsets = within_file.join(across_files, "file").select(
        "file",
        "first",
        (col("file_base") + col("first")).alias("base"),
        (col("ends_before_file") + col("ends_in_file")).alias("documents_before"),
        previous_end.alias("previous_end"),
    )
    return blocks.join(global_offsets, ["file", "first"])


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))
