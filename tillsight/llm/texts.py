"""Batches of texts as flat arrays of bytes or of words, for the work inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
)

BLOCK_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Bytes:
    """Texts laid end to end as UTF-8."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """View a string or binary array, with nulls as empty texts."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def codes(self) -> np.ndarray:
        """A number for each byte."""
        return self.data

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The given stretches of bytes."""
        return _slice_bytes(self.data.tobytes(), starts, starts + sizes)

    def joined(self, keep: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the marked bytes form, given their new bounds."""
        return _to_binary_array(self.data[keep], bounds)


@dataclass(frozen=True)
class Words:
    """The words of texts. ``bounds`` counts words, and ``spelling`` has one item per word."""

    spelling: Bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray | None = None) -> "Words":
        """Split at ASCII white space, or at the bytes that a table of 256 flags leaves out."""
        source = Bytes.of(texts)
        data = source.data
        inside = (
            (data != 0x20) & (data - 0x09 > 4)
            if word_bytes is None
            else word_bytes.take(data)
        )
        follows_word = np.concatenate([[False], inside])
        follows_word[source.bounds] = False
        opens = inside & ~follows_word[:-1]
        letters = data[inside]
        spelling = Bytes(
            letters, np.append(np.flatnonzero(opens[inside]), len(letters))
        )
        return cls(spelling, np.searchsorted(np.flatnonzero(opens), source.bounds))

    def as_arrow(self) -> pa.Array:
        """All words, in order."""
        return _to_binary_array(self.spelling.data, self.spelling.bounds)

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word, made eight bytes at a time."""
        starts = self.spelling.bounds[:-1]
        sizes = np.diff(self.spelling.bounds)
        lanes = read_at_each_byte(self.spelling.data, "<u8")
        hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        tail = (
            lanes[starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - offset, 8)]
        )
        np.add.at(hashes, word, mix64(tail + offset.astype(np.uint64) * GOLDEN_GAMMA))
        return hashes

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The given stretches of one or more words, joined by single spaces."""
        ends = starts + sizes
        first, last = starts.min(), ends.max()
        line = join(self.as_arrow()[first:last], np.array([0, last - first]), b" ")[
            0
        ].as_py()
        offsets = self.spelling.bounds[first : last + 1] + np.arange(last - first + 1)
        offsets -= offsets[0]
        return _slice_bytes(line, offsets[starts - first], offsets[ends - first] - 1)

    def joined(self, keep: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the marked words form with single spaces, given their new bounds."""
        return join(self.as_arrow().filter(keep), bounds, b" ")


def iter_block_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Ranges of whole texts that are small enough to keep a task's arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(first, last)
        for first, last in iter_chunk_ranges(sizes_to_offsets(sizes), limit)
    )


def join(parts: pa.Array, bounds: np.ndarray, separator: bytes) -> pa.Array:
    """Join each item's parts into one text."""
    items = pa.LargeListArray.from_arrays(bounds, parts)
    return pc.binary_join(items, pa.scalar(separator, parts.type))


def read_at_each_byte(data: np.ndarray, dtype: str) -> np.ndarray:
    """The value of the given type that starts at each byte, reading zeros past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
