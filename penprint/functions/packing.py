"""Serialize dense float64 rows as binary, so Spark handles each row as one value instead of hundreds."""

import numpy as np
import pyarrow as pa

DOUBLE = np.dtype("<f8")


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a single binary value."""
    n_rows, n_cols = matrix.shape
    data = pa.py_buffer(np.ascontiguousarray(matrix, DOUBLE))
    return pa.Array.from_buffers(
        pa.binary(n_cols * DOUBLE.itemsize), n_rows, [None, data]
    ).cast(pa.binary())


def unpack_rows(packed: pa.Array) -> pa.LargeListArray:
    """Unpack each binary value into a list of doubles without copying the data."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    starts = (
        np.frombuffer(offsets, np.int64, packed.offset + len(packed) + 1)[
            packed.offset :
        ]
        // DOUBLE.itemsize
    )
    return pa.LargeListArray.from_arrays(
        starts, np.frombuffer(data or b"", DOUBLE, starts[-1])
    )
