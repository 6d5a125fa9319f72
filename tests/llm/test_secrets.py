"""Tests that plaintext secrets match their patterns and encoded ones are reported only if well-formed.

All keys, tokens and passwords here are synthetic, built from random bytes or ordinary words.
"""

import base64
import hashlib
import random
import re
import textwrap

import pyarrow.parquet as pq

from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tillhouse.llm.queries import secret_report
from tillhouse.llm.secrets import find_secrets, redact_secrets

random_bytes = random.Random(3).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes(
            [tag, len(body)] if len(body) < 128 else [tag, 0x82, *len(body).to_bytes(2)]
        )
        + body
    )


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def token(header: bytes, signature_bytes: int) -> str:
    parts = (header, b'{"sub":"nobody"}', random_bytes(signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(65)) for _ in range(8))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, random_bytes(3))),
    encode_der(4, encode_der(4, random_bytes(32))),
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(64)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(random_bytes(51), random_bytes(136))
)


def collect_secrets(spark, texts: list) -> list[list[tuple[str, str]]]:
    rows = sorted(find_secrets(documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_reports_exact_spans_for_well_formed_keys_and_tokens(spark):
    cases = [
        ("rsa_key", "\n".join(textwrap.wrap(b64(RSA_KEY), 64))),
        ("rsa_key", "\\n".join(textwrap.wrap(b64(RSA_KEY), 64))),
        ("ec_key", EC_KEY.hex().upper()),
        ("pkcs8_key", b64(PKCS8_KEY)),
        ("encrypted_key", b64(ENCRYPTED_KEY)),
        ("openssh_key", "\r\n  ".join(textwrap.wrap(b64(OPENSSH_KEY), 70))),
        ("jwt", token(b'{"alg":"HS256"}', 32)),
        ("jwt", token(b'{ "typ": "JWT", "alg": "RS256" }', 256)),
        ("encoded", b64(b"host=db password=made-up-words")),
        ("encoded", b64(b64(PKCS8_KEY).encode())),
    ]
    for template in (
        "😀 -----\n{}\n-----END",
        '"-----\\n{}\\n-----"',
        "KEY={}\nand so on",
    ):
        assert collect_secrets(
            spark, [template.format(secret) for _, secret in cases]
        ) == [[case] for case in cases]


def test_ignores_malformed_and_non_secret_candidates(spark):
    certificate = encode_der(
        0x30,
        encode_der(0x30, encode_der(2, random_bytes(20))),
        encode_der(0x30, encode_der(6, random_bytes(9))),
        encode_der(3, random_bytes(64)),
    )
    bad_inner_length = encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, b"\x06\x09" + random_bytes(8)),
    )
    blobs = [
        random_bytes(300),
        RSA_KEY[:-9],
        certificate,
        bad_inner_length,
        OPENSSH_KEY[:-20],
        b"only a harmless sentence, encoded",
    ]
    tokens = [
        token(b'{"alg":"none"}', 32),
        token(b'{"alg":"HS256"}', 40),
        token(b'{"alg":"HS256"', 32),
    ]
    texts = [
        *map(b64, blobs),
        *tokens,
        *EDGE_CASE_TEXTS,
        "Z" * 1_000_000,
        (b64(b"all is well " * 4) + "\n") * 20_000,
    ]
    assert collect_secrets(spark, texts) == [[]] * len(texts)


def test_rejected_match_consumes_its_span_and_long_text_is_fully_scanned(spark):
    access_key = "AKIA" + "MADEUP00" * 2
    texts = [
        "token=token=ab cd",
        "token:token: abcdefg",
        "ſecret=abcdefg",
        f"{prose(1, 100_000)} {access_key} {'f' * 23}",
    ]
    assert collect_secrets(spark, texts) == [
        [("assign", "token=token=ab")],
        [],
        [],
        [("access", access_key)],
    ]


def test_redacts_only_secrets(spark):
    text_with_secrets = f"a API_KEY = '{'0a' * 12}' b {b64(PKCS8_KEY)} c"
    docs = documents(
        spark,
        [(1, text_with_secrets), (1, text_with_secrets), (None, None), (2, "clean")],
    ).selectExpr("*", "-1L AS length")
    redacted_df = redact_secrets(docs, "#", length_column="length")
    assert redacted_df.dtypes == docs.dtypes
    expected = [("a #' b # c", 10, "mine")] * 2 + [
        (None, -1, "mine"),
        ("clean", -1, "mine"),
    ]
    assert redacted_df.select("text", "length", "new").collect() == expected
    assert (
        redact_secrets(docs.limit(0)).isEmpty()
        and find_secrets(docs.limit(0)).isEmpty()
    )


def test_report_matches_reference_regex_scan(spark, medium_data):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        matches_by_kind = {
            kind: [
                m
                for m in re.finditer(pattern, row["text"])
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        }
        matches = [
            [
                (m.start(), f"{kind}:{m.start()}:{m.end()}")
                for m in matches_by_kind[kind]
            ]
            for kind in matches_by_kind
        ]
        spans = ",".join(
            span for _, span in sorted(sum(matches, []), key=lambda match: match[0])
        )
        expected.append(
            (
                row["doc_id"],
                *map(len, matches),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert sorted(secret_report(spark, medium_data).collect()) == sorted(expected)
    assert sum(bool(row[-1]) for row in expected) > 5
