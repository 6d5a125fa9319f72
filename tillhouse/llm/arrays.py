"""Vectorised NumPy and Arrow helpers for processing batches of text within a task."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text processing needs about 20x the input size in memory, so batches are split into slices of this many bytes.
SLICE_BYTES = 1 << 19

KEY_BYTES = 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_BITS = 24
# 2**64 divided by the golden ratio, the standard multiplier for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    indices = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def iter_bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group runs into ranges ``[start, end)`` of at most ``limit`` elements. An oversized run gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. Inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``limit`` bytes without splitting any text. Nulls become empty strings."""
    data, offsets = to_utf8_buffers(texts)
    for start, end in iter_bounded_ranges(offsets, limit):
        yield from_utf8_buffers(data, offsets[start : end + 1])


def pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of token ids into one binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


def pack_run_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte run into a key of two integers. Keys are collision-free for runs of up to ``KEY_BYTES``."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    low = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return low, high | np.minimum(lengths, KEY_BYTES + 1).astype(np.uint64) << 56


def hash_run_keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash the keys from ``pack_run_keys`` so that the upper bits are uniformly distributed."""
    mixed = low * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 32 ^ high) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


class Words(NamedTuple):
    """The words in a batch of texts, in order: each word's row index, byte length and 64-bit hash of all its bytes."""

    rows: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Tokenize the output of ``to_utf8_buffers`` on ASCII whitespace."""
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        lengths = ends - starts
        low, high = pack_run_keys(data, starts, lengths)
        for word_idx in np.flatnonzero(lengths > KEY_BYTES):
            high[word_idx] ^= zlib.crc32(data[starts[word_idx] : ends[word_idx]])
        rows = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(rows, lengths, hash_run_keys(low, high))


def count_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, hash, count)`` per distinct pair, sorted by hash. Hashes are truncated to their upper 40 bits."""
    pairs, counts = np.unique(
        hashes >> _ROW_BITS << _ROW_BITS | rows.astype(np.uint64), return_counts=True
    )
    return (
        (pairs & (1 << _ROW_BITS) - 1).astype(np.int64),
        (pairs >> _ROW_BITS).astype(np.int64),
        counts,
    )
