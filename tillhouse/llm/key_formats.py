"""Detect private keys and signed tokens by validating their structure rather than matching text patterns."""

from __future__ import annotations

import base64
import json
import re

# ASN.1 field tags for each private key type, from RFC 8017, 5915 and 5958 and the conventional DSA layout.
_KEY_LAYOUTS = {
    "rsa_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_key": re.compile(rb"\x02{6}"),
    "ec_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs8_key": re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"),
    "encrypted_key": re.compile(rb"\x30\x04"),
}
# OID prefixes of the password-based encryption schemes (PKCS #5 and #12).
_ENCRYPTION_SCHEME_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_SIGNING_ALGORITHM_PATTERN = re.compile(
    r"(?:HS|RS|PS|ES)(?:256K?|384|512)|EdDSA|Ed25519|Ed448"
)

_SEQUENCE, _CONSTRUCTED = 0x30, 0x20


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. A trailing character that completes no byte is ignored."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(
        unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
    )


def detect_private_key(content: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``content``, or None if there is none.

    All nested length fields must be consistent for a key to be detected.
    """
    try:
        return (
            _detect_openssh_key(content)
            if content.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(memoryview(content))
        )
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether a JWS header specifies a known signing algorithm and the signature length is plausible for it."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    if not isinstance(algorithm, str) or not _SIGNING_ALGORITHM_PATTERN.fullmatch(
        algorithm
    ):
        return False
    signature_bits = 8 * len(decode_base64(signature))
    return (
        signature_bits == int(algorithm[2:5])
        if algorithm.startswith("HS")
        else signature_bits >= 512
    )


def _detect_der_key(content: memoryview) -> tuple[str, int] | None:
    tag, body, rest = _read_der_element(content)
    fields = _fields(body) if tag == _SEQUENCE else []
    tags = bytes(tag for tag, _ in fields)
    key_type = next(
        (
            key_type
            for key_type, layout in _KEY_LAYOUTS.items()
            if layout.fullmatch(tags)
        ),
        None,
    )
    if key_type is None or max(len(value) for _, value in fields) < 16:
        return None
    first_field = bytes(fields[0][1])
    if not (
        first_field[2:].startswith(_ENCRYPTION_SCHEME_OIDS)
        if key_type == "encrypted_key"
        else first_field in (b"\0", b"\1")
    ):
        return None
    while fields:
        tag, value = fields.pop()
        fields += _fields(value) if tag & _CONSTRUCTED else []
    return key_type, len(content) - len(rest)


def _fields(body: memoryview) -> list[tuple[int, memoryview]]:
    fields = []
    while body:
        tag, value, body = _read_der_element(body)
        fields.append((tag, value))
    return fields


def _read_der_element(content: memoryview) -> tuple[int, memoryview, memoryview]:
    """Return the tag and value of the first DER element, and the remaining bytes."""
    (tag, size), rest = _split_bytes(content, 2)
    if size & 0x80:
        size_bytes, rest = _split_bytes(rest, size & 0x7F)
        size = int.from_bytes(size_bytes)
    return tag, *_split_bytes(rest, size)


def _detect_openssh_key(content: bytes) -> tuple[str, int] | None:
    def skip_strings(rest: memoryview, count: int) -> memoryview:
        for _ in range(count):
            size_bytes, rest = _split_bytes(rest, 4)
            _, rest = _split_bytes(rest, int.from_bytes(size_bytes))
        return rest

    # Layout: cipher name, KDF name, KDF options, key count, each public key, then the private section.
    count_bytes, rest = _split_bytes(
        skip_strings(memoryview(content)[len(_OPENSSH_MAGIC) :], 3), 4
    )
    n_keys = int.from_bytes(count_bytes)
    return (
        ("openssh_key", len(content) - len(skip_strings(rest, n_keys + 1)))
        if n_keys
        else None
    )


def _split_bytes(content: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(content):
        raise ValueError("a length points beyond the data")
    return content[:size], content[size:]
