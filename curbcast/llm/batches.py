"""Utilities for processing Arrow batches in bounded slices without allocating a Python object per value."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1024**2

_WHITE_SPACE = re.compile(rb"\s")


def iter_string_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each string as bytes. The array must not contain nulls."""
    values, offsets = RaggedArray.from_binary(texts)
    return (values[start:stop].tobytes() for start, stop in pairwise(offsets.tolist()))


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words in blocks, to limit memory overhead on very long texts."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + BLOCK_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].split()
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices whose `text` exceeds `max_bytes` by at most one row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        n_slices = end_offsets[-1] // max_bytes + 1
        boundaries = (
            np.flatnonzero(np.diff(end_offsets * n_slices // (end_offsets[-1] + 1))) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype=np.uint8) -> RaggedArray:
        """Create a view of an Arrow string or binary array. The array must not contain nulls."""
        is_large = pa.types.is_large_binary(array.type) or pa.types.is_large_string(
            array.type
        )
        _, offset_buf, data_buf = array.buffers()
        offsets = np.frombuffer(
            offset_buf,
            np.int64 if is_large else np.int32,
            array.offset + len(array) + 1,
        )[array.offset :]
        values = np.frombuffer(data_buf or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )

    def merge(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate adjacent rows: output row i combines input rows `offsets[i]:offsets[i + 1]`."""
        return RaggedArray(self.values, self.offsets[offsets])

    def split(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows where `split_mask` is true. Return the non-empty segments and the offsets to `merge` them back."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary).astype(self.offsets.dtype)
        return RaggedArray(self.values, starts), np.searchsorted(starts, self.offsets)


def encode_by_word(
    texts: RaggedArray,
    split_mask: np.ndarray,
    encode: Callable[[RaggedArray], RaggedArray],
) -> RaggedArray:
    """Return each text's token ids, encoding each distinct word once. No token may span a `split_mask` boundary."""
    words, text_offsets = texts.split(split_mask)
    dict_array = words.to_binary().dictionary_encode()
    return (
        encode(RaggedArray.from_binary(dict_array.dictionary))
        .take(dict_array.indices.to_numpy())
        .merge(text_offsets)
    )
