"""Credential detection and redaction.

Three plaintext regexes match assignments, access key ids and long hex strings. Base64 and hex runs are also treated
as candidates: each is decoded, and reported only if it parses as a private key, a signed token or text containing a
secret. This avoids flagging certificates, public keys and other blobs. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from tillhouse.llm.key_formats import decode_base64, is_signed_token, detect_private_key
from tillhouse.llm.shipping import ship_library

# Maps each secret kind to its regex and the minimum length of the regex's capture group.
PLAINTEXT_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Every secret matches this pattern, so texts without a match can skip the Python scan.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in PLAINTEXT_SECRET_PATTERNS.values()),
        "[A-Za-z0-9+/_-]{24}",
    ]
)

_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_BASE64_CHUNK_PATTERN = re.compile(rf"{_LINE_BREAK_PATTERN}|([A-Za-z0-9+/_-]+)")
# Encoders wrap their output at 60 or more characters, so a shorter line ends a run.
_WRAPPED_LINE_PATTERN = rf"(?<=[A-Za-z0-9+/]{{60}}){_LINE_BREAK_PATTERN}[A-Za-z0-9+/]++"
_BASE64_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{24,}}+(?:{_WRAPPED_LINE_PATTERN})*+={{0,2}}"
)
_JWT_PATTERN = re.compile(
    r"(e(?:(?<![\w-]e)|(?<=\\ne))[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{43,}+)", re.ASCII
)
_HEX_PATTERN = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2}){12,}+)")
_PRINTABLE_PATTERN = re.compile(rb"[\t\n\r -~]{18,}")
# Upper bound on the length of a 16,384-bit private key in any encoding.
_MAX_KEY_CHARS = 1 << 15

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """Location of a secret in a text, as code point offsets with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, with the ``(kind, start, end)`` of every secret in the full text.

    Spans are sorted by start, then in ``PLAINTEXT_SECRET_PATTERNS`` order, with kinds verified by decoding last.
    Spans of different kinds may overlap. Null or empty texts have no spans. Each row is scanned independently,
    regardless of id, so duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: [span._asdict() for span in spans]
            for row, _, spans in _scan_candidates(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    ship_library(documents.sparkSession)
    return documents.select("doc_id", find_spans("text").alias("spans"))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlaps, and recompute ``length_column``.

    Rows without secrets (including null texts) and all other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact(text, spans, placeholder)
            for row, text, spans in _scan_candidates(texts)
            if spans
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    ship_library(documents.sparkSession)
    # The UDF returns null for unchanged rows, so only the few redacted texts are serialised back to the JVM.
    nested_df = documents.select(
        struct("*").alias("row"), redact_batch("text").alias("new")
    )
    updates = {"text": col("new"), length_column: length("new")}
    original_columns = {name: col("row")[name] for name in documents.columns}
    return nested_df.select(
        *(
            coalesce(updates.get(name, value), value).alias(name)
            for name, value in original_columns.items()
        )
    )


def _scan_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        yield row, text, sorted(
            [*_find_plaintext_spans(text), *_find_encoded_secret_spans(text)],
            key=lambda span: span.start,
        )


def _find_plaintext_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PLAINTEXT_SECRET_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            Span(kind, *match.span())
            for match in matches
            if len(match[1]) >= min_length
        )


def _find_encoded_secret_spans(text: str) -> Iterator[Span]:
    yield from (
        Span("jwt", *match.span())
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_token(*match.groups())
    )
    for run in _BASE64_PATTERN.finditer(text):
        # In a quoted string, the match can start at the "n" of an escaped newline; skip that character.
        start = run.start() + text.endswith("\\n", 0, run.start() + 1)
        line_spans = [
            line.span(1)
            for line in _BASE64_CHUNK_PATTERN.finditer(text, start, run.end())
            if line[1]
        ]
        yield from _find_secrets_in_wrapped_lines(text, line_spans, run.end())


def _find_secrets_in_wrapped_lines(
    text: str, line_spans: list[tuple[int, int]], run_end: int
) -> Iterator[Span]:
    """Yield the secrets in line-wrapped base64 or hex. Each may start on any line and be followed by other text."""
    encoded = "".join(text[start:end] for start, end in line_spans)
    line_ends = np.cumsum([end - start for start, end in line_spans])
    consumed = 0
    for (start, _), offset in zip(line_spans, [0, *line_ends.tolist()]):
        if offset < consumed:
            continue
        kind, n_chars = _detect_encoded_secret(encoded, offset)
        consumed = min(offset + n_chars, len(encoded))
        if kind:
            last_line = line_ends.searchsorted(consumed)
            end = line_spans[last_line][1] - int(line_ends[last_line] - consumed)
            yield Span(kind, start, run_end if consumed == len(encoded) else end)


def _detect_encoded_secret(encoded: str, offset: int) -> tuple[str | None, int]:
    """Return the kind of secret encoded at ``offset`` (or ``None``) and the number of characters consumed."""

    def decode(end: int) -> tuple[bytes, int, int]:
        if hex_match := _HEX_PATTERN.match(encoded, offset, end):
            return bytes.fromhex(hex_match[1]), hex_match.start(1) - offset, 4
        return decode_base64(encoded[offset:end]), 0, 6

    header, prefix_length, bits_per_char = decode(offset + 64)
    kind, n_bytes = None, 0
    if header[:1] in (b"0", b"o") and (
        key := detect_private_key(decode(offset + _MAX_KEY_CHARS)[0])
    ):
        kind, n_bytes = key
    elif _PRINTABLE_PATTERN.match(header):
        lookahead = 64
        while (
            printable := _PRINTABLE_PATTERN.match(
                content := decode(offset + lookahead)[0]
            )[0]
        ) == content and lookahead < len(encoded):
            lookahead *= 4
        decoded_text = printable.decode()
        n_bytes = len(printable)
        if any(
            span.kind != "hex" for span in _find_plaintext_spans(decoded_text)
        ) or any(_find_encoded_secret_spans(decoded_text)):
            kind = "encoded"
    return kind, prefix_length - (-8 * n_bytes // bits_per_char)


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
