"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark tokenizes the documents and counts pieces by length. That histogram has at most `capacity`
rows and covers the whole corpus, so a single global plan is built (`bin_plan`) and no space is
wasted at partition boundaries. Each piece is then placed by its rank among pieces of equal length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from casewire.llm.arrays import to_binary_array, sizes_to_offsets
from casewire.llm.bin_plan import best_fit_decreasing, reduce_instance
from casewire.llm.byte_bpe import ByteBpe
from casewire.llm.corpus import doc_id, get_temp_column_name, text_or_empty
from casewire.llm.numbering import add_group_row_number
from casewire.workspace.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "offset",
)


def pack_documents(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = 1024, keep_ids: bool = True
) -> DataFrame:
    """Run `split_into_pieces`, then `pack_pieces`. If `keep_ids` is false, no token ids are shuffled."""
    pieces = split_into_pieces(docs, tokenizer, capacity)
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def split_into_pieces(docs: DataFrame, tokenizer: ByteBpe, capacity: int) -> DataFrame:
    """Tokenize each document and split its ids, including the EOS id, into pieces of `capacity`.

    The first piece may be shorter. Returns `doc_id`, `piece` (zero-based), `start` (token offset in
    the document), `length`, `ids_crc32` (over the ids as little-endian 32-bit integers) and `ids`
    (packed as `tokenizer.dtype`). An empty or null text yields one piece containing only the EOS id.
    Input rows are not deduplicated.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer.encode_batches(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(batch)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(n_pieces)[doc_index]
            )
            start = np.maximum(
                np.diff(offsets)[doc_index]
                - (n_pieces[doc_index] - piece_index) * capacity,
                0,
            )
            bounds = np.append(offsets[doc_index] + start, len(ids))
            checksums = map(zlib.crc32, np.split(ids.astype("<u4"), bounds[1:-1]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": np.diff(bounds),
                    "ids_crc32": np.fromiter(checksums, np.int64),
                    "ids": to_binary_array(ids, bounds * ids.itemsize),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        split_batches, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id`, `offset` and `dominant` to rows of `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously. `dominant` marks those that the
    Martello-Toth reduction proved optimal; the rest come from best-fit decreasing. Pieces of equal
    length are assigned by a hash of their key, so the result does not depend on the partitioning.
    Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    rank_col = get_temp_column_name(pieces, "rank")
    run_col = get_temp_column_name(pieces, "run")
    ranked_df = add_group_row_number(pieces, "length", ["doc_id", "piece"], rank_col)
    runs_df = _plan_runs(pieces.sparkSession, length_counts, capacity).select(
        struct("*").alias(run_col)
    )
    run, length = col(run_col), col("length")
    index_in_run = col(rank_col) - run.first_rank
    join_condition = (
        (length == run.length) & (index_in_run >= 0) & (col(rank_col) < run.end_rank)
    )
    placement_cols = {
        "sequence_id": run.first_sequence
        + call_function("div", index_in_run, run.per_sequence),
        "offset": run.offset + index_in_run % run.per_sequence * length,
        "dominant": run.dominant,
    }
    packed_df = ranked_df.join(broadcast(runs_df), join_condition).withColumns(
        placement_cols
    )
    return packed_df.select(
        *(f"`{name}`" for name in pieces.drop(*placement_cols).columns), *placement_cols
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered `doc_ids` and `lengths` and concatenated `ids`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _plan_runs(
    spark: SparkSession, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Build the plan that maps rank ranges of each piece length to sequences.

    Each length adds at most three groups of identical sequences, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the row count is bounded regardless of corpus size.
    """
    dominant_bins, remaining_counts = reduce_instance(length_counts, capacity)
    runs = []
    assigned_counts = Counter()
    sequence_id = 0
    for index, bin_group in enumerate(
        dominant_bins + best_fit_decreasing(remaining_counts, capacity)
    ):
        offset = 0
        for length, per_sequence in bin_group.content:
            end_rank = assigned_counts[length] + per_sequence * bin_group.copies
            values = (
                length,
                assigned_counts[length],
                end_rank,
                sequence_id,
                per_sequence,
                offset,
            )
            runs.append(
                {
                    **dict(zip(_RUN_FIELDS, values)),
                    "dominant": index < len(dominant_bins),
                }
            )
            assigned_counts[length] = end_rank
            offset += per_sequence * length
        sequence_id += bin_group.copies
    schema = pa.schema(
        [*((name, pa.int64()) for name in _RUN_FIELDS), ("dominant", pa.bool_())]
    )
    return spark.createDataFrame(pa.Table.from_pylist(runs, schema))
