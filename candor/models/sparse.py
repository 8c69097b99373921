"""Blocks of sparse feature vectors, represented as NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slot (feature index) populated in at least this fraction of rows is cheaper to multiply densely.
DENSITY_THRESHOLD = 1 / 24
# The equivalent threshold on the fraction of row pairs sharing a slot, used when both sides are known up front.
PAIR_DENSITY_THRESHOLD = 1 / 300

# Dot product tiles are sized to fit in the CPU cache. Posting lists are copied in cache-line-sized chunks.
TILE_ROWS = 96
TILE_COLUMNS = 1_024
POSTINGS_PER_CHUNK = 8


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ... start + length - 1``."""
    return np.repeat(starts - _lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def _scatter(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a dense matrix from coordinate (COO) entries, summing duplicates."""
    flat = np.bincount(rows * shape[1] + columns, values, minlength=shape[0] * shape[1])
    return flat.astype(np.float64, copy=False).reshape(shape)


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix. Row ``i`` holds the entries in ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> SparseRows:
        """Create sparse rows from the ``slots`` and ``weights`` list columns of an Arrow table."""
        return cls(
            _lengths_to_offsets(np.asarray(pc.list_value_length(table["slots"]))),
            np.asarray(pc.list_flatten(table["slots"]), dtype=np.int64),
            np.asarray(pc.list_flatten(table["weights"]), dtype=np.float64),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    @cached_property
    def distinct_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted unique slots and each entry's index into them."""
        return np.unique(self.slots, return_inverse=True)

    def take(self, row_idx: np.ndarray) -> SparseRows:
        """Return the rows at the given indices, in that order."""
        lengths = self.starts[row_idx + 1] - self.starts[row_idx]
        entry_idx = _concat_ranges(self.starts[row_idx], lengths)
        return SparseRows(
            _lengths_to_offsets(lengths), self.slots[entry_idx], self.weights[entry_idx]
        )

    def below(self, slot_limit: int) -> SparseRows:
        """Keep only the entries whose slot is less than ``slot_limit``."""
        mask = self.slots < slot_limit
        return SparseRows(
            _lengths_to_offsets(mask)[self.starts], self.slots[mask], self.weights[mask]
        )

    def within(self, slot_idx: np.ndarray) -> SparseRows:
        """Keep only the slots at the given indices of ``distinct_slots``, reindexed in that order."""
        slots, inverse = self.distinct_slots
        slot_map = np.full(len(slots), -1)
        slot_map[slot_idx] = np.arange(len(slot_idx))
        new_slots = slot_map[inverse]
        mask = new_slots >= 0
        return SparseRows(
            _lengths_to_offsets(mask)[self.starts], new_slots[mask], self.weights[mask]
        )

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.owners(), self.weights**2, minlength=len(self))

    def squared_distances(self, other: SparseRows) -> np.ndarray:
        """Return the squared Euclidean distance between each row and the corresponding row of ``other``."""
        slots, col_idx = np.unique(
            np.concatenate([self.slots, other.slots]), return_inverse=True
        )
        row_idx = np.concatenate([self.owners(), other.owners()])
        _, first_idx, cell_idx = np.unique(
            row_idx * len(slots) + col_idx, return_index=True, return_inverse=True
        )
        differences = np.bincount(
            cell_idx, np.concatenate([self.weights, -other.weights])
        )
        return np.bincount(row_idx[first_idx], differences**2, minlength=len(self))

    def weighted_sum(self, coefficients: np.ndarray) -> SparseRows:
        """Return the sum of all rows, weighted by ``coefficients``, as a single row."""
        slots, col_idx = np.unique(self.slots, return_inverse=True)
        weights = np.bincount(
            col_idx, self.weights * coefficients[self.owners()], minlength=len(slots)
        )
        return SparseRows(np.array([0, len(slots)]), slots, weights)


class DotIndex:
    """An inverted index of rows by slot, for computing dot products with many other rows.

    Review vectors combine a few hundred frequent slots with a long tail of rare terms.
    Frequent slots use a single dense matrix product, and the tail uses posting lists.
    """

    def __init__(self, rows: SparseRows):
        self.size = len(rows)
        self.slots, col_idx, slot_counts = np.unique(
            rows.slots, return_inverse=True, return_counts=True
        )
        self.is_dense = slot_counts > max(1, self.size * DENSITY_THRESHOLD)
        self.dense_column = np.cumsum(self.is_dense) - 1

        row_idx = rows.owners()
        dense_mask = self.is_dense[col_idx]
        shape = (int(self.is_dense.sum()), self.size)
        self.dense = _scatter(
            self.dense_column[col_idx[dense_mask]],
            row_idx[dense_mask],
            rows.weights[dense_mask],
            shape,
        )

        slot_order = np.argsort(col_idx[~dense_mask], kind="stable")
        self.posting_lengths = np.where(self.is_dense, 0, slot_counts)
        self.posting_starts = _lengths_to_offsets(self.posting_lengths)
        self.posting_rows = row_idx[~dense_mask][slot_order]
        self.posting_weights = rows.weights[~dense_mask][slot_order]

    def dots(self, queries: SparseRows, rows_per_strip: int) -> Iterator[np.ndarray]:
        """Yield the dot product matrix, one row per query, in strips of up to ``rows_per_strip`` rows."""
        slots, inverse = queries.distinct_slots
        col_idx = np.searchsorted(self.slots, slots)
        shared_mask = col_idx < len(self.slots)
        shared_mask[shared_mask] = (
            self.slots[col_idx[shared_mask]] == slots[shared_mask]
        )
        dense_mask = shared_mask.copy()
        dense_mask[shared_mask] = self.is_dense[col_idx[shared_mask]]

        def select_entries(slot_mask: np.ndarray) -> tuple[np.ndarray, ...]:
            """Return the strip offsets, strip-local rows, columns and weights of the entries in the selected slots."""
            entry_idx = np.flatnonzero(slot_mask[inverse])
            offsets = np.append(
                np.searchsorted(entry_idx, queries.starts[:-1:rows_per_strip]),
                len(entry_idx),
            )
            return (
                offsets,
                local_rows[entry_idx],
                col_idx[inverse[entry_idx]],
                queries.weights[entry_idx],
            )

        local_rows = np.repeat(
            np.arange(len(queries)) % rows_per_strip, np.diff(queries.starts)
        )
        dense_offsets, dense_rows, dense_cols, dense_weights = select_entries(
            dense_mask
        )
        sparse_offsets, sparse_rows, sparse_cols, sparse_weights = select_entries(
            shared_mask & ~dense_mask
        )
        dense_cols = self.dense_column[dense_cols]
        starts = self.posting_starts[sparse_cols]
        lengths = self.posting_lengths[sparse_cols]

        for strip_idx, row_start in enumerate(range(0, len(queries), rows_per_strip)):
            dense_span = slice(*dense_offsets[strip_idx : strip_idx + 2])
            sparse_span = slice(*sparse_offsets[strip_idx : strip_idx + 2])
            shape = (min(rows_per_strip, len(queries) - row_start), len(self.dense))
            query_matrix = _scatter(
                dense_rows[dense_span],
                dense_cols[dense_span],
                dense_weights[dense_span],
                shape,
            )
            products = query_matrix @ self.dense
            postings = _concat_ranges(starts[sparse_span], lengths[sparse_span])
            flat_idx = (sparse_rows[sparse_span] * self.size).repeat(
                lengths[sparse_span]
            ) + self.posting_rows[postings]
            values = (
                sparse_weights[sparse_span].repeat(lengths[sparse_span])
                * self.posting_weights[postings]
            )
            np.add.at(products.reshape(-1), flat_idx, values)
            yield products


def iter_dot_product_tiles(
    left: SparseRows, right: SparseRows
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield all pairwise dot products of two large blocks as ``(left_slice, right_slice, tile)``.

    The buffer is reused, so each tile overwrites the previous one. Unlike in a ``DotIndex``, the slots of
    both sides are matched once, and slots present on only one side add no further cost.
    """
    (left_slots, left_inverse), (right_slots, right_inverse) = (
        left.distinct_slots,
        right.distinct_slots,
    )
    _, left_idx, right_idx = np.intersect1d(
        left_slots, right_slots, assume_unique=True, return_indices=True
    )
    pair_counts = (
        np.bincount(left_inverse)[left_idx] * np.bincount(right_inverse)[right_idx]
    )
    is_dense = pair_counts > PAIR_DENSITY_THRESHOLD * len(left) * len(right)
    left_dense = left.within(left_idx[is_dense])
    left_sparse = left.within(left_idx[~is_dense])
    right_dense = right.within(right_idx[is_dense])
    right_sparse = right.within(right_idx[~is_dense])
    dense_rows = left_dense.owners() % TILE_ROWS
    sparse_rows = left_sparse.owners() % TILE_ROWS

    for col_start in range(0, len(right), TILE_COLUMNS):
        col_idx = np.arange(col_start, min(col_start + TILE_COLUMNS, len(right)))
        block = right_dense.take(col_idx)
        buffer = np.empty((TILE_ROWS, len(col_idx)))
        right_matrix = _scatter(
            block.slots, block.owners(), block.weights, (is_dense.sum(), len(col_idx))
        )
        chunk_starts, chunk_counts, chunk_rows, chunk_weights = _build_postings(
            right_sparse.take(col_idx), (~is_dense).sum()
        )

        for row_start in range(0, len(left), TILE_ROWS):
            row_end = min(row_start + TILE_ROWS, len(left))
            span = slice(left_dense.starts[row_start], left_dense.starts[row_end])
            tile = buffer[: row_end - row_start]
            left_matrix = _scatter(
                dense_rows[span],
                left_dense.slots[span],
                left_dense.weights[span],
                (len(tile), len(right_matrix)),
            )
            np.matmul(left_matrix, right_matrix, out=tile)

            span = slice(left_sparse.starts[row_start], left_sparse.starts[row_end])
            counts = chunk_counts[left_sparse.slots[span]]
            chunks = _concat_ranges(chunk_starts[left_sparse.slots[span]], counts)
            lengths = counts * POSTINGS_PER_CHUNK
            flat_idx = chunk_rows.take(chunks, axis=0).ravel()
            values = chunk_weights.take(chunks, axis=0).ravel()
            flat_idx += (sparse_rows[span] * len(col_idx)).repeat(lengths)
            values *= left_sparse.weights[span].repeat(lengths)
            np.add.at(tile.reshape(-1), flat_idx, values)
            yield slice(row_start, row_end), slice(
                col_start, col_start + len(col_idx)
            ), tile


def _build_postings(rows: SparseRows, num_slots: int) -> tuple[np.ndarray, ...]:
    """Return each slot's chunk offset and chunk count, and each chunk's zero-padded row indices and weights."""
    slot_counts = np.bincount(rows.slots, minlength=num_slots)
    slot_order = np.argsort(rows.slots, kind="stable")
    chunk_counts = -(-slot_counts // POSTINGS_PER_CHUNK)
    chunk_starts = _lengths_to_offsets(chunk_counts)
    flat_idx = _concat_ranges(chunk_starts[:-1] * POSTINGS_PER_CHUNK, slot_counts)
    chunk_rows, chunk_weights = (
        np.zeros((chunk_starts[-1], POSTINGS_PER_CHUNK), dtype)
        for dtype in (np.int64, np.float64)
    )
    chunk_rows.put(flat_idx, rows.owners()[slot_order])
    chunk_weights.put(flat_idx, rows.weights[slot_order])
    return chunk_starts, chunk_counts, chunk_rows, chunk_weights
