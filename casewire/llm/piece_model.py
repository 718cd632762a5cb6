"""Load a SentencePiece model file into the lookup tables used by the relational encoder."""

from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARKER = "▁"
NO_MERGE_RANK = 2**31 - 1
# Offsets of the four ranks that `seams` stores for each prefix (head) and suffix (tail) length.
HEAD_FORMED, HEAD_LASTS, TAIL_FORMED, TAIL_LASTS = range(4)

_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "id": pa.int32(),
        "gain": pa.float64(),
        "seams": pa.list_(pa.int32()),
        "piece": pa.string(),
    }
)
_PieceType = ModelProto.SentencePiece
# A unigram model scores an unknown character this much lower than its rarest piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram or BPE model without user-defined pieces, read from a local file."""

    def __init__(self, path: str):
        self.serialized = Path(path).read_bytes()
        self._proto = proto = ModelProto.FromString(self.serialized)
        model_type = proto.trainer_spec.model_type
        has_unsupported_pieces = any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in proto.pieces
        )
        if has_unsupported_pieces or model_type not in (
            TrainerSpec.UNIGRAM,
            TrainerSpec.BPE,
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        self.is_bpe = model_type == TrainerSpec.BPE
        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self.unknown_id = proto.trainer_spec.unk_id
        self.id_dtype = np.dtype(">u2" if len(proto.pieces) <= 2**16 else ">u4")
        indexed_pieces = list(enumerate(proto.pieces))
        self._ids = {
            entry.piece: piece_id
            for piece_id, entry in indexed_pieces
            if entry.type == _PieceType.NORMAL
        }
        self._scores = {
            piece: proto.pieces[piece_id].score for piece, piece_id in self._ids.items()
        }
        self.longest = max(map(len, self._ids))
        # If the model uses byte fallback, its 256 byte pieces have consecutive ids.
        self.first_byte_id = next(
            (
                piece_id
                for piece_id, entry in indexed_pieces
                if entry.type == _PieceType.BYTE
            ),
            None,
        )

    def piece_table(self) -> pa.Table:
        """Return one row per `id`, with `piece` set only if it is reachable during encoding.

        BPE models populate `seams`. Unigram models populate `gain`, the piece's score minus the sum
        of its characters' scores.
        """
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*self._scores.values()})[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in self._scores.items()}
        unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

        def build_row(piece_id: int, piece: str) -> dict:
            if self._ids.get(piece) != piece_id:
                return {"id": piece_id}
            if self.is_bpe:
                boundary_ranks = seams(piece, ranks)
                return {
                    "id": piece_id,
                    "piece": boundary_ranks and piece,
                    "seams": boundary_ranks,
                }
            char_score_sum = sum(
                self._scores.get(character, unknown_score) for character in piece
            )
            return {
                "id": piece_id,
                "piece": piece,
                "gain": self._scores[piece] - char_score_sum,
            }

        rows = [
            build_row(piece_id, entry.piece)
            for piece_id, entry in enumerate(self._proto.pieces)
        ]
        return pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)

    def character_ids(self) -> dict[str, int]:
        """Map each single-character piece to its id."""
        return {
            piece: piece_id for piece, piece_id in self._ids.items() if len(piece) == 1
        }

    def word_borders(self) -> np.ndarray:
        """Return a mask of the byte pairs that form a character boundary no piece spans."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        spanned_pairs = {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }
        is_boundary[tuple(np.array([*spanned_pairs], int).reshape(-1, 2).T)] = False
        return is_boundary

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id."""

        def decode_piece(entry: ModelProto.SentencePiece) -> bytes:
            if entry.type == _PieceType.BYTE:
                return bytes([int(entry.piece[1:-1], 16)])
            if entry.type == _PieceType.UNKNOWN:
                return self._proto.trainer_spec.unk_surface.encode()
            return (
                b""
                if entry.type == _PieceType.CONTROL
                else entry.piece.replace(SPACE_MARKER, " ").encode()
            )

        return [decode_piece(entry) for entry in self._proto.pieces]

    def opens_with_space(self) -> np.ndarray:
        """Return a mask of the ids that can carry the dummy prefix space added during encoding."""
        return np.array(
            [
                self.adds_space and p.piece.startswith(SPACE_MARKER)
                for p in self._proto.pieces
            ]
        )

    def without_normalizer(self) -> bytes:
        """Serialize the model with normalization disabled, for encoding chunks of normalized text."""
        proto = ModelProto.FromString(self.serialized)
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        return proto.SerializeToString()


def seams(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merge ranks at both ends of a piece, or None if the piece is unreachable.

    As characters are merged, lowest rank first, the first part (prefix) and last part (suffix) grow.
    Four ranks are stored per length, two each for the prefix and the suffix: the highest rank applied
    up to the part's *formation*, and the highest rank applied during its *lifetime*. Both are -1 for
    a length that never occurs, and the complete piece has a lifetime rank of `NO_MERGE_RANK`. The
    last element is the piece's own rank.
    """
    boundary_ranks = [-1] * (4 * len(piece))
    parts, max_rank = list(piece), -1
    while len(parts) > 1:
        rank, index = min(
            (ranks.get(a + b, NO_MERGE_RANK), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank == NO_MERGE_RANK:
            return None
        max_rank = max(max_rank, rank)
        for part, lifetime_offset in ((parts[0], HEAD_LASTS), (parts[-1], TAIL_LASTS)):
            slot = 4 * (len(part) - 1) + lifetime_offset
            boundary_ranks[slot] = max(boundary_ranks[slot], rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
        for end_index, formation_offset in (
            (0, HEAD_FORMED),
            (len(parts) - 1, TAIL_FORMED),
        ):
            if index == end_index:
                boundary_ranks[4 * (len(parts[index]) - 1) + formation_offset] = (
                    max_rank
                )
    boundary_ranks[-4 + HEAD_LASTS] = boundary_ranks[-4 + TAIL_LASTS] = NO_MERGE_RANK
    return [*boundary_ranks, ranks[piece]]
