"""Encode texts as token ids inside Spark tasks using the ``tokenizers`` library.

That library spends most of its time re-tokenizing words it has already seen. When a tokenizer's configuration
guarantees that no token crosses a word boundary, texts are split there and only pieces missing from the worker's
cache are tokenized. The ids are identical to those of the whole text. Any other tokenizer receives whole texts.
"""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm import arrays

# Each worker caches pieces in a hash table of 2**21 slots (64 MB for 16-bit ids). A collision evicts the older piece.
_SLOT_BITS = 21
_IDS_PER_SLOT = 7
_CALL_BYTES = 2 << 10

# A space followed by Latin letters. None of the safe normalizers changes the length of such a piece.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Tokenizer pipeline steps under which it is safe to split a text at word boundaries.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_SAFE_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_IS_LETTER = arrays.build_byte_lookup(string.ascii_letters.encode())
_IS_PUNCTUATION = arrays.build_byte_lookup(b"!#$%&*,.:;?")
_MAY_START_WHITESPACE = arrays.build_byte_lookup(
    bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Read a tokenizer JSON file on the driver and broadcast it. Executors do not need a copy of the file."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and each text's offset.

        Every text is terminated with ``end_id``. Null texts are treated as empty.
        """
        encoder = _get_encoder(self.definition.value)
        ids, lengths = zip(*map(encoder.encode, arrays.iter_text_slices(texts)))
        lengths = np.concatenate(lengths)
        terminated_ids = np.insert(
            np.concatenate(ids, dtype=np.uint32), np.cumsum(lengths), self.end_id
        )
        return terminated_ids, arrays.lengths_to_offsets(lengths + 1)


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._may_cut = _may_cut(config)

        word_suffix = config["model"].get("end_of_word_suffix") or ""
        self._visible_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._visible_bytes[token_id] = len(
                token.removesuffix(word_suffix).removeprefix("Ġ")
            )

        # Cache slot layout: the piece's two keys, its token count, then its token ids.
        self._id_type = np.dtype(
            np.uint16 if len(self._visible_bytes) <= 1 << 16 else np.uint32
        )
        self._slots = np.zeros((1 << _SLOT_BITS, 2 + self._id_type.itemsize), np.uint64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the token count of each text."""
        if not self._may_cut:
            return self._tokenize_each(texts)
        data, offsets = arrays.to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        low, high = arrays.pack_run_keys(data, boundaries[:-1], np.diff(boundaries))
        slots = self._slots.take(_hash_to_slot(low, high), axis=0)
        cached = slots.view(self._id_type)
        count_index = cached.shape[1] - _IDS_PER_SLOT - 1
        starts = np.arange(count_index + 1, cached.size, cached.shape[1])
        counts = cached[:, count_index].astype(np.int64)

        misses = np.flatnonzero((slots[:, 0] != low) | (slots[:, 1] != high))
        uncached = (
            arrays.from_utf8_buffers(data, boundaries).take(misses).dictionary_encode()
        )
        new_ids, new_starts, new_counts = self._tokenize(uncached.dictionary)
        self._remember(uncached.dictionary, new_ids, new_starts, new_counts)
        dict_indices = uncached.indices.to_numpy()
        starts[misses], counts[misses] = (
            cached.size + new_starts[dict_indices],
            new_counts[dict_indices],
        )

        ids = np.concatenate([cached.ravel(), new_ids])[
            arrays.expand_ranges(starts, counts)
        ]
        return ids, np.diff(
            arrays.lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _remember(
        self, pieces: pa.Array, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        data, offsets = arrays.to_utf8_buffers(pieces)
        sizes = np.diff(offsets)
        cacheable = np.flatnonzero(
            (sizes <= arrays.KEY_BYTES) & (counts <= _IDS_PER_SLOT)
        )
        low, high = arrays.pack_run_keys(data, offsets[cacheable], sizes[cacheable])
        slot_ids = np.pad(ids, (0, _IDS_PER_SLOT))[
            starts[cacheable, None] + np.arange(_IDS_PER_SLOT)
        ]
        payload = np.column_stack([counts[cacheable].astype(self._id_type), slot_ids])
        self._slots[_hash_to_slot(low, high)] = np.column_stack(
            [low, high, payload.view(np.uint64)]
        )

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all pieces, plus each piece's start offset and token count."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        results = [
            self._tokenize_words(pieces.filter(is_plain)),
            self._tokenize_each(pieces.filter(~is_plain)),
        ]
        ids, counts = map(np.concatenate, zip(*results))
        result_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            ids,
            arrays.lengths_to_offsets(counts)[result_indices],
            counts[result_indices],
        )

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize plain words as concatenated text, which is twice as fast, then split the ids by word length."""
        data, offsets = arrays.to_utf8_buffers(words)
        chunk_offsets = offsets[
            [0, *(end for _, end in arrays.iter_bounded_ranges(offsets, _CALL_BYTES))]
        ]
        ids, _ = self._tokenize_each(arrays.from_utf8_buffers(data, chunk_offsets))
        visible_offsets = offsets - np.arange(len(offsets))
        return ids, np.diff(
            np.searchsorted(
                arrays.lengths_to_offsets(self._visible_bytes[ids]), visible_offsets
            )
        )

    def _tokenize_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Spark allocates one core per task, but the library would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)


def _hash_to_slot(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (arrays.hash_run_keys(low, high) >> 64 - _SLOT_BITS).view(np.int64)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of spaces that precede a visible character and of punctuation that follows a letter."""
    positions = np.flatnonzero(data[1:-1] < ord("@")) + 1
    chars = data[positions]
    return positions[
        (chars == ord(" ")) & ~_MAY_START_WHITESPACE[data[positions + 1]]
        | _IS_PUNCTUATION[chars] & _IS_LETTER[data[positions - 1]]
    ]


def _may_cut(definition: dict) -> bool:
    """Return whether the tokenizer itself always splits at every position found by ``_find_word_boundaries``."""

    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        step = definition.get(component_key)
        return step.get(sequence_key, [step]) if step else []

    def is_safe_added_token(token: dict) -> bool:
        boundaries = _find_word_boundaries(
            np.frombuffer(f"a{token['content']}a".encode(), np.uint8)
        )
        return not (
            len(boundaries)
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = not definition.get("normalizer")
        case [split, {"type": "ByteLevel", "add_prefix_space": False}] if (
            split == _SAFE_WORD_SPLIT
        ):
            splits_words = all(
                step in _SAFE_NORMALIZERS
                for step in get_steps("normalizer", "normalizers")
            )
        case _:
            splits_words = False
    model = definition["model"]
    is_plain_bpe = model.get("type") == "BPE" and not (
        model.get("dropout") or model.get("continuing_subword_prefix")
    )
    covers_all_bytes = is_plain_bpe and all(
        symbol in model["vocab"] for symbol in ByteLevel.alphabet()
    )
    return (
        splits_words
        and covers_all_bytes
        and all(map(is_safe_added_token, definition["added_tokens"]))
    )
