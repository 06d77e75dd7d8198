"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size, so task memory scales with the longest text, not the batch size.
SLICE_BYTES = 1 << 20

# Number of keys a task buffers before emitting partial counts to Spark.
MAX_KEYS_PER_PARTIAL_COUNT = 1 << 22

_ESCAPE_BYTE = 255
_HEADER_FORMAT = "<BHQ"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hash-based ``np.unique`` on mostly unique integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices whose row sizes sum to about ``target_size``. Oversized rows are never split."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    for start, end in pairwise([*boundaries, len(rows)]):
        yield rows.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.Array | pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Split text arrays, or record batches with a ``text`` column, into slices of about ``target_bytes`` of text."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        yield from slice_by_size(batch, pc.binary_length(texts), target_bytes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of numbers into one binary value, which Spark treats as opaque bytes."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary_array(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary_array` into the original numbers and segment lengths."""
    data, offsets = get_bytes_and_offsets(values)
    numbers = np.frombuffer(data, dtype)
    return numbers, np.diff(offsets) // numbers.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per consecutive segment of values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def compress_symbols(symbols: np.ndarray) -> bytes:
    """Compress 16-bit symbols to near their entropy.

    The 255 most frequent symbols get one-byte codes. The rest are escaped and stored in full after the codes.
    """
    top_symbols = np.argsort(-np.bincount(symbols, minlength=_ESCAPE_BYTE))[
        :_ESCAPE_BYTE
    ].astype(np.uint16)
    code_table = np.full(1 << 16, _ESCAPE_BYTE, np.uint8)
    code_table[top_symbols] = np.arange(_ESCAPE_BYTE)
    codes = code_table[symbols]
    data = (
        codes.tobytes()
        + np.append(top_symbols, symbols[codes == _ESCAPE_BYTE])
        .view(np.uint8)
        .reshape(-1, 2)
        .T.tobytes()
    )
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress_symbols(payload: bytes, count: int) -> np.ndarray:
    """Decompress the output of :func:`compress_symbols` into the original ``count`` symbols."""
    data = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd"),
        np.uint8,
    )
    codes = data[:count]
    literals = data[count:].reshape(2, -1).T.flatten().view(np.uint16)
    symbols = literals.take(codes, mode="clip")
    symbols[codes == _ESCAPE_BYTE] = literals[_ESCAPE_BYTE:]
    return symbols


def compress_matrix(rows: np.ndarray | list[np.ndarray]) -> bytes:
    """Compress equal-length rows of 64-bit integers, split into byte planes so that small values compress well."""
    matrix = np.ascontiguousarray(rows, "<i8")
    byte_width = (int(matrix.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = matrix.reshape(-1, 1).view(np.uint8)[:, :byte_width].T.copy()
    return struct.pack(_HEADER_FORMAT, byte_width, *matrix.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_matrix(payload: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_matrix` into a matrix of the original rows."""
    byte_width, num_rows, num_cols = struct.unpack_from(_HEADER_FORMAT, payload)
    compressed = payload[struct.calcsize(_HEADER_FORMAT) :]
    planes = np.frombuffer(
        pa.decompress(compressed, byte_width * num_rows * num_cols, "zstd"), np.uint8
    )
    value_bytes = np.zeros((num_rows * num_cols, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(byte_width, -1)):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").reshape(num_rows, num_cols)


def iter_partial_counts(key_chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of 64-bit keys as record batches of ``key`` and ``count``, using bounded memory."""

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)),
            names=["key", "count"],
        )

    buffer, num_buffered = [], 0
    for chunk in key_chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= MAX_KEYS_PER_PARTIAL_COUNT:
            yield count_keys(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield count_keys(buffer)
