"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each distinct token id is assigned a code in descending frequency order, and each code is split into chunks, low bits
first. Level 0 stores the first chunk of every token, level 1 the second chunk of tokens that have one, and so on.
Each level's bitmap marks the entries that continue, and the number of set bits before an entry is its index in the
next level. A rank directory stores that count every 512 bits, so any token takes three small reads per level.

All integers are little-endian. File layout::

    header      "TDAC", then uint32 counts of documents, distinct ids and levels
    levels      uint64 chunk width and entry count, per level
    documents   int64 doc_ids, uint8 doc_id null flags, int64 token offsets (one per document plus the end offset)
    ids         uint32 token ids, most frequent first
    per level   packed chunks; on all but the last level also the bitmap and the uint64 rank directory
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.errors import TillhouseError

CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_HEADER = struct.Struct("<4s3I")
_MAGIC = b"TDAC"
_RANK_BLOCK_BYTES = 64


def validate_chunk_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack into whole bytes and can represent any 32-bit id."""
    if sum(widths) < 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError(
            "chunk widths must be 1, 2, 4 or 8 bits and add up to 32 or more"
        )


def encode_file(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, widths: Sequence[int]
) -> Iterator[bytes]:
    """Yield the sections of a token file, given the concatenated ``token_ids`` and the document ``offsets``."""
    frequencies = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    id_to_code = np.zeros(len(frequencies), np.uint32)
    id_to_code[ids_by_frequency] = np.arange(len(ids_by_frequency))

    remaining, levels, sections = id_to_code[token_ids], [], []
    for width in widths:
        levels.append((width, len(remaining)))
        sections.append(
            _pack_chunks(remaining.astype(np.uint8) & (1 << width) - 1, width)
        )
        has_next_chunk = remaining >= 1 << width
        remaining = remaining[has_next_chunk] >> width
        if not len(remaining):
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        sections += [
            bitmap,
            (np.cumsum(popcounts, dtype="<u8") - popcounts)[::_RANK_BLOCK_BYTES],
        ]

    yield _HEADER.pack(_MAGIC, len(doc_ids), len(ids_by_frequency), len(levels))
    yield np.array(levels, "<u8").tobytes()
    yield doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
    yield doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    yield offsets.astype("<i8").tobytes()
    yield ids_by_frequency.astype("<u4").tobytes()
    yield from (section.tobytes() for section in sections)


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class TokenFileReader:
    """Random-access reader for an open token file. Only the metadata, document and id tables are loaded eagerly."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, n_documents, n_ids, n_levels = _HEADER.unpack(
            self._read(0, _HEADER.size)
        )
        if magic != _MAGIC:
            raise TillhouseError("not a token file")
        layout = (
            (2 * n_levels, "<u8"),
            (n_documents, "<i8"),
            (n_documents, "?"),
            (n_documents + 1, "<i8"),
        )
        offset, tables = _HEADER.size, []
        for count, dtype in (*layout, (n_ids, "<u4")):
            tables.append(self._read(offset, count, dtype))
            offset += tables[-1].nbytes
        levels, doc_ids, is_null, self.offsets, self._ids = tables
        self.doc_ids = pa.array(doc_ids, mask=is_null)

        self._levels = []
        for width, count in levels.reshape(-1, 2).tolist():
            bitmap_offset = offset + _units(count * width, 8)
            bitmap_bytes = _units(count, 8)
            self._levels.append(
                _Level(width, offset, bitmap_offset, bitmap_offset + bitmap_bytes)
            )
            offset = (
                bitmap_offset
                + bitmap_bytes
                + 8 * _units(bitmap_bytes, _RANK_BLOCK_BYTES)
            )

    def tokens(self, start: int, count: int = 1) -> np.ndarray:
        """Return ``count`` token ids from position ``start``, without decoding any other tokens."""
        if not 0 <= start <= start + count <= self.offsets[-1]:
            raise IndexError(f"tokens {start} to {start + count} lie outside the file")
        return self._ids[self._numbers(0, int(start), int(count))]

    def _numbers(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._unpack(level.chunks_at, level.width, start, count).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._unpack(level.bitmap_at, 1, start, count).view(bool)
            )
            if len(continued):
                codes[continued] |= (
                    self._numbers(depth + 1, self._rank(level, start), len(continued))
                    << level.width
                )
        return codes

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, 8 * _RANK_BLOCK_BYTES)
        block_rank = self._read(level.ranks_at + 8 * block, 1, "<u8")[0]
        return int(block_rank) + int(
            self._unpack(level.bitmap_at, 1, position - bit_offset, bit_offset).sum()
        )

    def _unpack(self, offset: int, width: int, start: int, count: int) -> np.ndarray:
        first_byte, skip = divmod(start, 8 // width)
        packed = self._read(offset + first_byte, _units((skip + count) * width, 8))
        chunks = np.stack(
            [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)], axis=1
        )
        return chunks.ravel()[skip : skip + count]

    def _read(self, offset: int, count: int, dtype: str = "u1") -> np.ndarray:
        size = count * np.dtype(dtype).itemsize
        content = self._source.read_at(size, offset)
        if len(content) < size:
            raise TillhouseError("the token file is cut short")
        return np.frombuffer(content, dtype)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return np.bitwise_or.reduce(
        [
            chunks[slot::chunks_per_byte] << slot * width
            for slot in range(chunks_per_byte)
        ]
    )


def _units(amount: int, unit_size: int) -> int:
    return -(-amount // unit_size)
