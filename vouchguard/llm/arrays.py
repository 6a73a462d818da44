"""Vectorised operations on Arrow batches of text within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


class TextBuffer(NamedTuple):
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Segments(NamedTuple):
    """Dictionary-encoded words or lines, where ``codes`` index into a ``vocabulary`` of distinct values.

    The codes for text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def totals(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's segments, given one value per vocabulary entry."""
        return range_sums(np.asarray(vocab_values)[self.codes], self.offsets)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def range_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each range. Empty ranges sum to 0."""
    return np.diff(offsets_from_sizes(values)[offsets])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_text_buffer(texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Return a column's UTF-8 bytes and offsets, treating nulls as empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    binary = (combined.fill_null("") if combined.null_count else combined).cast(
        pa.large_binary()
    )
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of an array's ranges as a binary column."""
    byte_offsets = np.ascontiguousarray(offsets * data.itemsize, np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. A text that exceeds the limit gets its own slice."""
    offsets = offsets_from_sizes(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _dictionary_encode(segments: pa.Array, offsets: np.ndarray) -> Segments:
    encoded = segments.view(pa.large_string()).dictionary_encode()
    return Segments(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def split_words(texts: pa.Array) -> Segments:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_text_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[offsets] = True
    is_start = in_word & is_boundary[:-1]
    bounds = np.flatnonzero(np.append(is_start[in_word], True))
    return _dictionary_encode(
        as_binary(data[in_word], bounds),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def split_lines(texts: pa.Array) -> Segments:
    """Split texts into lines on line feeds."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines.flatten().cast(pa.large_string()),
        offsets_from_sizes(lines.value_lengths().to_numpy()),
    )


def split_between(texts: pa.Array, split_table: np.ndarray) -> Segments:
    """Split texts losslessly between adjacent bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true."""
    data, offsets = to_text_buffer(texts)
    is_start = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES + 1]
        is_start[start + 1 : start + len(chunk)] = split_table.take(
            chunk[:-1].astype(np.intp) << 8 | chunk[1:]
        )
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    return _dictionary_encode(as_binary(data, bounds), np.searchsorted(bounds, offsets))
