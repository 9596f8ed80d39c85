"""Checks and arithmetic on ``array<float>`` columns, and their Arrow batches as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.schemas import EMBEDDING_DIM

Rows = TypeVar("Rows", np.ndarray, pa.Array, pa.RecordBatch)

# Bounds memory use: validation, packing and unpacking each make several copies of their input.
_ROWS_PER_CHUNK = 2_048


def is_valid_vector(column: str, width: int = EMBEDDING_DIM) -> Column:
    """Check whether the vector has exactly ``width`` elements, all finite. Never returns null.

    These array functions support codegen, unlike higher-order functions. Null elements are
    rejected because ``array_contains`` returns null if there is no match and an element is null.
    """
    return F.expr(f"""(size({column}) = {width}
            AND NOT array_contains({column}, float('NaN'))
            AND array_min({column}) > float('-Infinity')
            AND array_max({column}) < float('Infinity')) IS TRUE""")


def is_nonzero_vector(column: str, width: int = EMBEDDING_DIM) -> Column:
    """Check whether the vector is valid and nonzero, as required for cosine similarity."""
    is_nonzero = F.expr(f"array_max({column}) != 0 OR array_min({column}) != 0")
    return is_valid_vector(column, width) & is_nonzero


def length(column: str) -> Column:
    """Compute the vector's L2 norm in double precision."""
    return F.expr(f"sqrt(aggregate({column}, 0D, (total, x) -> total + double(x) * x))")


def extract_valid_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int = EMBEDDING_DIM
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask for an Arrow batch and a matrix of its valid vectors.

    Applies the ``is_valid_vector`` check within a task. Also accepts ``packed`` vectors.
    """
    if isinstance(vectors, pa.ChunkedArray):
        if len(vectors) > _ROWS_PER_CHUNK:
            return _extract_valid_vectors_chunked(vectors, width)
        vectors = vectors.combine_chunks()
    if not pa.types.is_nested(vectors.type):
        return np.asarray(vectors.is_valid()), unpack(vectors.drop_null(), width)
    is_valid = vectors.value_lengths().fill_null(0).to_numpy() == width
    candidates = vectors if is_valid.all() else vectors.filter(is_valid)
    matrix = candidates.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    is_valid[is_valid.copy()] = is_finite = np.isfinite(matrix).all(axis=1)
    return is_valid, matrix if is_finite.all() else matrix[is_finite]


def _extract_valid_vectors_chunked(
    vectors: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    masks, matrix, n_valid = [], None, 0
    for chunk in iter_batch_slices(vectors.chunks, _ROWS_PER_CHUNK):
        is_valid, valid_rows = extract_valid_vectors(chunk, width)
        matrix = (
            np.empty((len(vectors), width), valid_rows.dtype)
            if matrix is None
            else matrix
        )
        matrix[n_valid : n_valid + len(valid_rows)] = valid_rows
        n_valid += len(valid_rows)
        masks.append(is_valid)
    return np.concatenate(masks), matrix[:n_valid]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow batch of equal-width vectors to a matrix, one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow vectors, inserting nulls where ``is_valid`` is false."""
    if is_valid is None:
        is_valid = np.ones(len(matrix), dtype=bool)
    offsets = (
        np.concatenate([[0], np.cumsum(is_valid)]).astype(np.int32) * matrix.shape[1]
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(~is_valid)
    )


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as a bitmask of its nonzero positions followed by their values.

    Spark caches, sorts and transfers binary much faster than arrays, and sparse rows get smaller.
    """
    values = matrix.astype(np.float32, copy=False)
    padded = np.pad(values != 0, ((0, 0), (0, -values.shape[1] % 32)))
    masks = np.packbits(padded, axis=1).view(np.uint32)
    is_stored = np.hstack([np.ones(masks.shape, bool), values != 0])
    data = np.hstack([masks, values.view(np.uint32)])[is_stored]
    offsets = 4 * np.append(0, is_stored.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack(vectors: pa.Array, width: int) -> np.ndarray:
    """Deserialize the output of ``pack`` into a float32 matrix."""
    if not len(vectors := vectors.cast(pa.binary())):
        return np.empty((0, width), np.float32)
    _, offsets, data = vectors.buffers()
    starts = np.frombuffer(offsets, np.int32, len(vectors) + 1, 4 * vectors.offset) // 4
    data = np.frombuffer(data, np.uint32, starts[-1])
    mask_size = -(-width // 32)
    masks = data[starts[:-1, None] + np.arange(mask_size)]
    is_stored = np.ones((len(vectors), mask_size + width), bool)
    is_stored[:, mask_size:] = np.unpackbits(masks.view(np.uint8), axis=1, count=width)
    rows = np.zeros(is_stored.shape, np.uint32)
    rows[is_stored] = data[starts[0] :]
    return rows.view(np.float32)[:, mask_size:]


def packed(column: str, width: int = EMBEDDING_DIM) -> Column:
    """Serialize a vector column with ``pack``, returning null for invalid vectors."""

    @F.arrow_udf("binary")
    def pack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in iter_batch_slices(batches, _ROWS_PER_CHUNK):
            is_valid, matrix = extract_valid_vectors(vectors, width)
            yield pack(matrix).take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return pack_batches(column)


class SparseRows:
    """A compressed sparse row (CSR) matrix. Indexing returns the selected rows in dense form."""

    def __init__(self, matrices: Iterable[np.ndarray], width: int):
        chunks = []
        for matrix in chain([np.empty((0, width), np.float32)], matrices):
            column_indices = np.nonzero(is_nonzero := matrix != 0)[1].astype(np.int32)
            chunks.append((is_nonzero.sum(axis=1), column_indices, matrix[is_nonzero]))
        self.sizes, self.positions, self.values = map(np.concatenate, zip(*chunks))
        self.ends, self.width = self.sizes.cumsum(), width

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes[rows]
        matrix = np.zeros((len(rows), self.width), self.values.dtype)
        indices = np.repeat(self.ends[rows] - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )
        matrix[np.repeat(np.arange(len(rows)), sizes), self.positions[indices]] = (
            self.values[indices]
        )
        return matrix

    def lengths(self) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.sqrt(
            np.bincount(
                row_indices, self.values.astype(np.float64) ** 2, len(self.sizes)
            )
        )


def iter_slices(rows: Rows, size: int) -> Iterator[Rows]:
    """Yield zero-copy slices of at most ``size`` rows."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def iter_batch_slices(batches: Iterable[Rows], size: int) -> Iterator[Rows]:
    """Split each batch into slices of at most ``size`` rows."""
    return (chunk for batch in batches for chunk in iter_slices(batch, size))


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products in double precision.

    Unlike matrix multiplication, the result does not depend on a row's position in the batch, so
    identical vectors get exactly the same score.
    """
    return np.multiply(left, right, dtype=np.float64).sum(axis=1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    norms[norms == 0] = 1
    return np.divide(
        matrix, norms[:, None], out=np.empty_like(matrix), casting="same_kind"
    )


def sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum matrix rows by zero-based group ID."""
    order = np.argsort(group_ids, kind="stable")
    starts = np.searchsorted(group_ids[order], np.arange(n_groups + 1))
    sums = np.zeros((n_groups, matrix.shape[1]), matrix.dtype)
    sums[group_ids] = matrix
    for group_id in np.flatnonzero(np.diff(starts) > 1):
        sums[group_id] = matrix[order[starts[group_id] : starts[group_id + 1]]].sum(
            axis=0
        )
    return sums


def inner_product(left: str, right: str, width: int = EMBEDDING_DIM) -> Column:
    """Return the inner product of two columns, or null if either vector is invalid."""
    return _make_pairwise_udf(row_products, width)(left, right)


def cosine(left: str, right: str, width: int = EMBEDDING_DIM) -> Column:
    """Return the cosine similarity of two columns, or null if either vector is invalid or zero."""

    def compute_cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return row_products(a, b) / (
                np.sqrt(row_products(a, a)) * np.sqrt(row_products(b, b))
            )

    return _make_pairwise_udf(compute_cosine_similarity, width)(left, right)


def _make_pairwise_udf(
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int
):
    @F.arrow_udf("double")
    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        (a_mask, a), (b_mask, b) = extract_valid_vectors(
            left, width
        ), extract_valid_vectors(right, width)
        scores = np.full(len(left), np.nan)
        scores[a_mask & b_mask] = metric(a[b_mask[a_mask]], b[a_mask[b_mask]])
        return pa.array(scores, mask=np.isnan(scores))

    return score_pairs
