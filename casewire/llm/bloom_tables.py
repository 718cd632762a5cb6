"""Batched invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A table has three rows of `width` cells, and each key hashes to one cell per row. A cell stores its
key count, the XOR of its keys and the XOR of their checksums. Subtracting two tables cancels any
number of shared keys. Decoding works by *peeling*: recover the key from a cell that holds only
one, then remove it from its other cells, which may leave more single-key cells.
"""

from typing import NamedTuple

import numpy as np

from casewire.llm.arrays import mix_hash64

N_ROWS = 3
CELL_DTYPE = np.dtype([("keys", "<i8"), ("checks", "<u4"), ("count", "<i4")])


class Keys(NamedTuple):
    """Parallel arrays of table indices, keys and signs (+1 or -1)."""

    table: np.ndarray
    key: np.ndarray
    sign: np.ndarray

    def where(self, mask: np.ndarray) -> "Keys":
        return Keys(*(field[mask] for field in self))

    @staticmethod
    def joined(parts: list["Keys"]) -> "Keys":
        return Keys(*map(np.concatenate, zip(*parts)))


def build(keys: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Build one table per segment of distinct keys, as cells of shape (tables, `N_ROWS`, `width`)."""
    tables = np.zeros((len(offsets) - 1, N_ROWS, width), CELL_DTYPE)
    table_idx = np.repeat(np.arange(len(tables)), np.diff(offsets))
    _add(tables, Keys(table_idx, keys, np.ones(len(keys), np.int32)))
    return tables


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return difference tables: keys only in `left` count +1, and keys only in `right` count -1."""
    difference = left.copy()
    difference["keys"] ^= right["keys"]
    difference["checks"] ^= right["checks"]
    difference["count"] -= right["count"]
    return difference


def peel(tables: np.ndarray) -> tuple[Keys, np.ndarray]:
    """Decode tables in place. Return the keys of fully decoded tables and a mask of those tables."""
    recovered: list[Keys] = []
    # Each pass that recovers a key permanently empties a cell, which bounds the number of passes.
    for _ in range(N_ROWS * tables.shape[2]):
        # A key occupies one cell per row, so processing row by row never removes it twice.
        for row in range(N_ROWS):
            table_idx, bucket = np.nonzero(np.abs(tables["count"][:, row]) == 1)
            cells = tables[table_idx, row, bucket]
            has_single_key = cells["checks"] == _checksum(cells["keys"])
            recovered.append(
                Keys(table_idx, cells["keys"], cells["count"]).where(has_single_key)
            )
            _add(tables, recovered[-1]._replace(sign=-recovered[-1].sign))
        if not any(len(keys.key) for keys in recovered[-N_ROWS:]):
            break
    is_decoded = ~tables.view(np.int64).any(axis=(1, 2))
    keys = Keys.joined(recovered)
    return keys.where(is_decoded[keys.table]), is_decoded


def _add(tables: np.ndarray, keys: Keys) -> None:
    width = tables.shape[2]
    cells = tables.reshape(-1)
    checksums = _checksum(keys.key)
    for row in range(N_ROWS):
        # Include the width in the seed so that a retry at another size uses independent hashes.
        bucket = (mix_hash64(keys.key, width * N_ROWS + row) % np.uint64(width)).astype(
            np.int64
        )
        cell_idx = (keys.table * N_ROWS + row) * width + bucket
        np.bitwise_xor.at(cells["keys"], cell_idx, keys.key)
        np.bitwise_xor.at(cells["checks"], cell_idx, checksums)
        np.add.at(cells["count"], cell_idx, keys.sign)


def _checksum(keys: np.ndarray) -> np.ndarray:
    return mix_hash64(keys, 0).astype(np.uint32)
