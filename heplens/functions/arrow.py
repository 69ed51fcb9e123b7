"""Moving image tensors between Arrow list columns and NumPy.

Tensor columns are ``array<float>`` holding ``C*H*W`` values; their shape
travels in separate integer columns.  These helpers slice an Arrow batch into
per-row NumPy views without copying the values and rebuild the output list
column from one flat buffer.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def list_rows(arr: pa.Array, dtype=np.float32) -> list[np.ndarray | None]:
    """Per-row NumPy views of a list column (None for null rows)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = np.asarray(arr.offsets)
    values = arr.values.to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return [values[offsets[i]:offsets[i + 1]] if valid[i] else None for i in range(len(arr))]


def to_list_array(rows: Iterable[np.ndarray | None], value_type=pa.float32()) -> pa.Array:
    """Build a list column from per-row arrays (None becomes a null row)."""
    rows = list(rows)
    lengths = np.array([0 if r is None else r.size for r in rows], dtype=np.int64)
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(r).reshape(-1) for r in rows if r is not None]
    np_type = value_type.to_pandas_dtype()
    flat = np.concatenate(parts).astype(np_type, copy=False) if parts else np.zeros(0, np_type)
    mask = pa.array([r is None for r in rows], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(flat, type=value_type),
                                    mask=mask if any(r is None for r in rows) else None)
