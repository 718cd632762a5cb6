"""Segment words into SentencePiece ids using joins, aggregations and higher-order functions.

Every substring up to the maximum piece length is joined to the piece table. A word's matches are
the edges of its lattice, and a Viterbi fold finds the best path through them. Single characters are
always edges, so they are left implicit.

For a unigram model, the best path has the highest total score. A BPE model's scores only encode
merge order, so summing them would give different ids from those the model was trained with. For
BPE, the fold instead rejects adjacent pieces if BPE would have merged across their boundary.
Exactly one path has no such boundary (Berglund and van der Merwe, 2023): the BPE segmentation.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from casewire.llm import piece_model
from casewire.llm.corpus import let
from casewire.llm.piece_model import PieceModel
from casewire.workspace.scratch import materialize

# For aggregation, each edge's stop, start and id are packed into one integer, this many bits each.
_FIELD_BITS = 21


def segment_words(
    words: DataFrame, model: PieceModel, max_word_length: int = 256
) -> DataFrame:
    """Return `word` and `ids` for distinct, normalized words of 1 to `max_word_length` characters.

    A fold copies its accumulator at every step, so its cost is quadratic in the word length.
    No shuffle is needed if `words` is partitioned by `word`. The piece table is broadcast to every
    task; its size depends only on the model.
    """
    pieces = materialize(words.sparkSession.createDataFrame(model.piece_table()))
    compute_backpointers = _bpe_backpointers if model.is_bpe else _viterbi_backpointers

    def find_best_path(edges: Column) -> Column:
        return let(
            compute_backpointers(edges),
            lambda backpointers: _backtrack(backpointers, edges, col("word"), model),
        )

    edges = transform(
        "edges", lambda packed, index: _unpack_edge(packed, index, col("pieces"))
    )
    pieces_by_id = pieces.agg(
        sort_array(collect_list(struct("id", "gain", "seams")))
    ).scalar()
    # Subqueries are not allowed inside a lambda, but Spark inlines one that is referenced only once.
    lattices = _build_lattices(
        words, pieces, model.longest, max_word_length
    ).withColumn("pieces", pieces_by_id)
    return lattices.select("word", let(edges, find_best_path).alias("ids"))


def _build_lattices(
    words: DataFrame, pieces: DataFrame, max_piece_length: int, max_word_length: int
) -> DataFrame:
    """Return each `word` with its packed multi-character `edges`, sorted by stop, then longest first."""
    length = F.length("word")
    start = col("start")
    size = col("size")
    starts = when(length.between(1, max_word_length), sequence(lit(0), length - 1))
    sizes = sequence(lit(1), least(length - start, lit(max_piece_length)))
    packed_span = shiftleft((start + size).cast("bigint"), _FIELD_BITS) + start
    packed_edge = shiftleft(packed_span, _FIELD_BITS) + col("id")
    return (
        words.select("word", explode(starts).alias("start"))
        .withColumn("size", explode(sizes))
        .withColumn("piece", substring("word", start + 1, size))
        .join(broadcast(pieces.where("length(piece) > 1")), "piece", "left")
        # Keep the first character's row so that words with no edges are not dropped.
        .where("id IS NOT NULL OR start + size = 1")
        .select("word", packed_edge.alias("edge"))
        .groupBy("word")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


def _unpack_edge(packed: Column, index: Column, pieces: Column) -> Column:
    mask = 2**_FIELD_BITS - 1
    return struct(
        shiftright(packed, 2 * _FIELD_BITS).cast("int").alias("stop"),
        shiftright(packed, _FIELD_BITS).bitwiseAND(mask).cast("int").alias("start"),
        pieces[packed.bitwiseAND(mask)].alias("piece"),
        index.alias("place"),
    )


def _viterbi_backpointers(edges: Column) -> Column:
    """Return, for each character position, the index of the last edge on the best path to it.

    Null denotes a single-character edge. Edges are weighted by their `gain` over single characters,
    so the best score at a position is the running maximum. Ties go to the longest edge.
    """

    def make_state(scores: Column, backpointers: Column) -> Column:
        return struct(scores.alias("totals"), backpointers.alias("last"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        def get_best_score(position: Column) -> Column:
            return coalesce(array_max(F.slice(acc.totals, 1, position)), lit(0.0))

        def set_at_stop(values: Column, value: Column) -> Column:
            return array_insert(F.slice(values, 1, edge.stop - 1), edge.stop, value)

        score = get_best_score(edge.start) + edge.piece.gain
        best_score = get_best_score(edge.stop)
        is_better = when(F.size(acc.last) == edge.stop, score > best_score).otherwise(
            score >= best_score
        )
        updated_state = make_state(
            set_at_stop(acc.totals, score), set_at_stop(acc.last, edge.place)
        )
        return when(is_better, updated_state).otherwise(acc)

    initial_state = make_state(
        array().cast("array<double>"), array().cast("array<int>")
    )
    return aggregate(edges, initial_state, relax_edge).last


def _bpe_backpointers(edges: Column) -> Column:
    """Like `_viterbi_backpointers`, but select the path whose boundaries no BPE merge crosses."""

    def fold_edges(stops: Column) -> Column:
        def relax_edge(backpointers: Column, edge: Column) -> Column:
            first_index = greatest(
                array_position(stops, edge.start + 1).cast("int"), lit(1)
            )
            candidate_merges = F.slice(edges, first_index, edge.place - first_index + 1)
            left = get(edges, get(backpointers, edge.start - 1))
            has_crossing_merge = exists(
                candidate_merges,
                lambda merge: _merges_across_boundary(merge, left, edge),
            )
            should_skip = (F.size(backpointers) == edge.stop) | (
                (edge.start > 0) & has_crossing_merge
            )
            return when(should_skip, backpointers).otherwise(
                array_insert(backpointers, edge.stop, edge.place)
            )

        return aggregate(edges, array().cast("array<int>"), relax_edge)

    return let(edges.stop, fold_edges)


def _merges_across_boundary(merge: Column, left: Column, right: Column) -> Column:
    """Check whether BPE would form `merge` from a suffix of `left` and a prefix of `right`.

    This happens if both parts exist at the same time and the merge takes priority over some merge
    that each side applies meanwhile. Equal ranks merge left to right. A null `left` denotes a single
    character.
    """

    def get_rank(edge: Column, part_length: Column, field_offset: int) -> Column:
        return edge.piece.seams[4 * part_length + (field_offset - 4)]

    boundary = right.start
    merge_rank = element_at(merge.piece.seams, -1)
    suffix_length = boundary - merge.start
    prefix_length = merge.stop - boundary
    suffix_formation_rank = get_rank(left, suffix_length, piece_model.TAIL_FORMED)
    suffix_lifetime_rank = get_rank(left, suffix_length, piece_model.TAIL_LASTS)
    prefix_formation_rank = get_rank(right, prefix_length, piece_model.HEAD_FORMED)
    prefix_lifetime_rank = get_rank(right, prefix_length, piece_model.HEAD_LASTS)
    is_suffix_ready = suffix_formation_rank <= greatest(
        prefix_formation_rank, prefix_lifetime_rank
    )
    is_prefix_ready = prefix_formation_rank < greatest(
        suffix_formation_rank, suffix_lifetime_rank
    )
    can_merge_suffix = (
        when(left.isNull(), suffix_length == 1)
        .when(
            merge.start >= left.start,
            (merge_rank < suffix_lifetime_rank) & is_suffix_ready & is_prefix_ready,
        )
        .otherwise(False)
    )
    spans_boundary = (merge.start < boundary) & (merge.stop > boundary)
    return when(
        spans_boundary, (merge_rank <= prefix_lifetime_rank) & can_merge_suffix
    ).otherwise(False)


def _backtrack(
    backpointers: Column, edges: Column, word: Column, model: PieceModel
) -> Column:
    """Follow the backpointers from the end of the word and return the ids on the best path."""

    def get_incoming_edge(position: Column) -> Column:
        return get(edges, get(backpointers, position - 1))

    def step_back(stops: Column, position: Column) -> Column:
        previous_stop = coalesce(get_incoming_edge(position).start, position - 1)
        return when(
            position == stops[0], array_insert(stops, 1, previous_stop)
        ).otherwise(stops)

    def get_edge_ids(stop: Column) -> Column:
        piece_id = get_incoming_edge(stop).piece.id
        char_ids = _character_ids(substring(word, stop, 1), model)
        return when(piece_id.isNotNull(), array(piece_id)).otherwise(char_ids)

    stops = aggregate(
        sequence(F.length(word), lit(1)), array(F.length(word)), step_back
    )
    return flatten(transform(array_remove(stops, 0), get_edge_ids))


def _character_ids(character: Column, model: PieceModel) -> Column:
    """Return a character's id, falling back to its byte ids if supported, or else the unknown id."""
    char_id = from_json(lit(json.dumps(model.character_ids())), "map<string, int>")[
        character
    ]
    fallback_ids = lit([model.unknown_id])
    if (first_byte_id := model.first_byte_id) is not None:
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        fallback_ids = transform(
            hex_bytes,
            lambda hex_byte: first_byte_id + conv(hex_byte, 16, 10).cast("int"),
        )
    return when(char_id.isNotNull(), array(char_id)).otherwise(fallback_ids)
