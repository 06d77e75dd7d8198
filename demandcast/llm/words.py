"""Vectorised word tokenisation and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_positions,
)

# Lookup tables for bytes.translate that map word bytes to 1 and delimiters to 0.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored in order as UTF-8 byte ranges. ``counts`` is the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> WordSpans:
        """Tokenise texts into maximal runs of word bytes. A null text has no words."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        data += b" " * 8  # Pad the buffer because words are read eight bytes at a time.
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.translate(word_byte_table), np.bool_), prepend=False
            )
        )
        starts = boundaries[::2].copy()
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            boundaries[1::2] - starts,
            np.diff(starts.searchsorted(offsets)),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, truncated to its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = mix64(self._octets(self.starts, lengths)) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            block_counts = (lengths[long_indices] - 1) // 8
            offsets = 8 * (segment_positions(block_counts) + 1)
            tail_blocks = self._octets(
                self.starts[long_indices].repeat(block_counts) + offsets,
                lengths[long_indices].repeat(block_counts) - offsets,
            )
            hashes[long_indices] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
                lengths_to_offsets(block_counts)[:-1],
            )
        return mix64(hashes)

    def byte_at(self, index: int) -> np.ndarray:
        """Return each word's byte at ``index``, clamped to the word's bounds. Negative indices count from the end."""
        clamped_index = (
            np.minimum(index, self.lengths - 1)
            if index >= 0
            else np.maximum(self.lengths + index, 0)
        )
        return self.data[self.starts + clamped_index]

    def framed(
        self, tokens: np.ndarray, prefix: Sequence[int], suffix: Sequence[int]
    ) -> np.ndarray:
        """Insert the ``prefix`` and ``suffix`` tokens around each text in ``tokens``, which has one entry per word."""
        offsets = lengths_to_offsets(self.counts)
        insert_positions = np.column_stack(
            [*[offsets[:-1]] * len(prefix), *[offsets[1:]] * len(suffix)]
        )
        return np.insert(
            tokens,
            insert_positions.ravel(),
            np.tile([*prefix, *suffix], len(self.counts)),
        )

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
