"""Helpers for resizing Arrow batches to bound task memory and for accessing them as NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``n_bytes``. Individual values are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], n_rows: int, together: str | None
) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of about ``n_rows`` rows.

    If the input is sorted by the integer key column ``together``, rows with the same key stay in one table.
    The caller must bound the number of rows per key.
    """
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while buffered.num_rows > n_rows:
            split_index = n_rows
            if together:
                keys = buffered[together].to_numpy()
                split_index = int(np.searchsorted(keys, keys[n_rows - 1], side="right"))
            if split_index == buffered.num_rows:
                break
            yield buffered.slice(0, split_index)
            buffered = buffered.slice(split_index)
    if buffered is not None and buffered.num_rows:
        yield buffered


def pack_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values``, padded with eight trailing zero bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def unpack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return the segments as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View :func:`pack_bytes` data so that element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
