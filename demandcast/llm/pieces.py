"""SentencePiece encoding and decoding, as shuffle-free column operations.

Encoding never runs the BPE merge loop on the input text. It relies on two properties of BPE instead: dropping the last
token of an encoding gives the encoding of the remaining prefix, and a token sequence is a valid encoding if and only if
each adjacent pair encodes to itself. Every prefix therefore has a unique last token: of the Aho-Corasick matches ending
there, the one that is compatible with the last token of the preceding prefix. Backtracking through this dynamic
programming table gives the token ids.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from contextlib import closing
from functools import cache, lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    get_bytes_and_offsets,
    slice_by_size,
    iter_text_slices,
)
from demandcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from demandcast.llm.relations import sanitized_text, with_arrow_columns

# Size limit of each per-task LRU cache: encoded segments and pair compatibility checks.
MAX_CACHE_ENTRIES = 1 << 18

_NO_MERGE_SCORE = -math.inf
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(documents: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Add ``ids``, the token ids of each full text, exactly matching the sentencepiece library without sampling.

    A null or empty text gets only the EOS id. Every row is encoded independently, regardless of length, other columns
    or duplicates. An existing ``ids`` column is replaced, and empty input returns an empty DataFrame.
    """

    def encode_partition(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return ([ids] for ids in _encode_batches(arrays, model, add_end))

    return with_arrow_columns(
        documents, sanitized_text(), "ids array<int>", encode_partition
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text for each row's ``ids``, matching the sentencepiece library.

    Null or empty ids decode to an empty string, a null or out-of-range id to the unknown piece, and each byte piece
    that is not part of a valid UTF-8 character to U+FFFD. An existing ``decoded`` column is replaced.
    """

    def decode_partition(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        decoder = _Decoder(model)
        for id_lists in arrays:
            for chunk in slice_by_size(
                id_lists, pc.list_value_length(id_lists), 1 << 18
            ):
                yield [decoder.decode(chunk)]

    return with_arrow_columns(encoded, F.col("ids"), "decoded string", decode_partition)


def round_trip(
    documents: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def round_trip_partition(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        decoder = _Decoder(model)
        return (
            [ids, decoder.decode(ids)]
            for ids in _encode_batches(arrays, model, add_end)
        )

    return with_arrow_columns(
        documents,
        sanitized_text(),
        "ids array<int>, decoded string",
        round_trip_partition,
    )


def _encode_batches(
    arrays: Iterator[pa.Array], model: PieceModel, add_end: bool
) -> Iterator[pa.ListArray]:
    with closing(_Encoder(model)) as encoder:
        for texts in iter_text_slices(arrays):
            yield encoder.encode(texts, add_end)


class _Encoder:
    """Per-task BPE encoder that holds the Aho-Corasick automaton and caches."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.surfaces, model.kinds)))
        self.end_id = model.end_id
        self.ids = {
            surface.decode(): token_id
            for token_id, (surface, kind) in vocab
            if kind == NORMAL
        }
        self.byte_ids = {
            surface[0]: token_id for token_id, (surface, kind) in vocab if kind == BYTE
        }
        self.scores = {
            piece: model.scores[token_id] for piece, token_id in self.ids.items()
        }
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

        # If the byte pair at a character boundary occurs in no piece, no token spans it, so text can be split there.
        self.separable = np.ones((256, 256), np.bool_)
        self.separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.separable[pair] = False

        self.history = cache(self._history)
        self.compatible = lru_cache(MAX_CACHE_ENTRIES)(self._compatible)
        self.segment_ids = lru_cache(MAX_CACHE_ENTRIES)(self._segment_ids)

    def close(self) -> None:
        """Free the caches. They form a reference cycle with the encoder, so a reused worker would retain them."""
        del self.history, self.compatible, self.segment_ids

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Split the texts into independent segments, and encode each distinct segment once."""
        normalized = [
            text and " " + text.replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, offsets = get_bytes_and_offsets(pa.array(normalized, pa.large_string()))
        data = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[1:-1] = self.separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, np.diff(boundaries)).dictionary_encode()

        encoded_segments = list(
            map(self.segment_ids, segments.dictionary.to_numpy(zero_copy_only=False))
        )
        lengths = np.fromiter(map(len, encoded_segments), np.int64) // 4
        ids_by_segment = to_list_array(
            np.frombuffer(b"".join(encoded_segments), np.int32), lengths
        ).take(segments.indices)
        ids = ids_by_segment.flatten().to_numpy()
        id_offsets = ids_by_segment.offsets.to_numpy()[boundaries.searchsorted(offsets)]
        return to_list_array(
            np.insert(ids, id_offsets[1:], self.end_id) if add_end else ids,
            np.diff(id_offsets) + add_end,
        )

    def _segment_ids(self, segment_bytes: bytes) -> bytes:
        """Encode a segment by filling the last-token table and backtracking. Empty entries use byte fallback."""
        segment = segment_bytes.decode()
        is_compatible = self.compatible
        last_tokens = [""] * (
            len(segment) + 1
        )  # The extra entry is a sentinel for the empty prefix, at index -1.
        for end, piece in self.automaton.iter(segment):
            if not last_tokens[end] and is_compatible(
                last_tokens[end - len(piece)], piece
            ):
                last_tokens[end] = piece
        ids, end = array("i"), len(segment) - 1
        while end >= 0:
            if piece := last_tokens[end]:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    self.byte_ids[byte] for byte in reversed(segment[end].encode())
                )
            end -= len(piece) or 1
        return ids[::-1].tobytes()

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge score) for each step, or None if merges can't build a piece."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == _NO_MERGE_SCORE:
                return None
            steps.append((symbols[0], symbols[-1], scores[best_idx]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]

    def _compatible(self, left: str, right: str) -> bool:
        """Check that BPE builds both adjacent pieces with no merge across their boundary. Ties merge leftmost first."""
        right_steps = self.history(right)
        if not right_steps or not left:
            return bool(right_steps)
        left_steps = self.history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self.scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1


class _Decoder:
    """Per-task decoder. The second half of its surface lookup table holds each piece's start-of-text form."""

    def __init__(self, model: PieceModel):
        pieces = list(zip(model.surfaces, model.kinds))
        start_surfaces = [
            surface.removeprefix(b" ") if kind == NORMAL else surface
            for surface, kind in pieces
        ]
        self.surfaces = pa.array([*model.surfaces, *start_surfaces], pa.binary())
        self.kinds = np.array(model.kinds, np.int8)
        self.is_fragment = np.array(
            [kind == BYTE and not surface.isascii() for surface, kind in pieces]
        )
        self.unknown_id = model.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids by concatenating their surfaces."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, self.unknown_id)

        non_control_positions = np.append(
            np.flatnonzero(self.kinds[ids] != CONTROL), len(ids)
        )
        first_positions = non_control_positions[
            non_control_positions.searchsorted(offsets[:-1])
        ]
        lookup_indices = ids.copy()
        lookup_indices[first_positions[first_positions < offsets[1:]]] += len(
            self.kinds
        )
        surfaces = self.surfaces.take(lookup_indices)

        fragment_mask = self.is_fragment[ids]
        if fragment_mask.any():
            run_ids = (np.cumsum(~fragment_mask) + segment_ids(lengths))[fragment_mask]
            replacements = _join_fragments(
                run_ids.tolist(), surfaces.filter(fragment_mask).to_pylist()
            )
            surfaces = pc.replace_with_mask(
                surfaces, fragment_mask, pa.array(replacements, pa.binary())
            )
        return pc.binary_join(to_list_array(surfaces, lengths), b"").cast(pa.string())


def _join_fragments(run_ids: list[int], fragments: list[bytes]) -> Iterator[bytes]:
    """Yield each run of non-ASCII bytes as valid UTF-8 in its first position, and empty bytes in the remaining ones."""
    for _, run in groupby(zip(run_ids, fragments), key=lambda entry: entry[0]):
        data = b"".join(fragment for _, fragment in run)
        yield data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        ).encode()
        yield from [b""] * (len(data) - 1)
