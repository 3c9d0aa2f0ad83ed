"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The whole vectors of a list column, one matrix per vector length.

    Yields (positions in the column, rows in double precision). Null and empty
    vectors, and those with a null or non-finite component, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    for n in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == n)
        found = flat[starts[rows][:, None] + np.arange(n)]
        whole = np.isfinite(found).all(axis=1)
        if whole.any():
            yield rows[whole], found[whole]


def unpacked(packed: pa.Array) -> np.ndarray:
    """Doubles stored as bytes, back in one matrix; all rows have one length."""
    data = b"".join(packed.to_pylist())
    return np.frombuffer(data, np.float64).reshape(len(packed), -1)
