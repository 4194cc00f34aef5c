"""Structural checks that detect private keys and signed tokens in decoded bytes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

# DER tags (ITU-T X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20

# Encoded OIDs 1.2.840.113549.1.5 and .12: PKCS #5 and PKCS #12 password-based encryption.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"

# A supported key is either in OpenSSH format or a DER sequence that starts with a version or algorithm identifier.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
KEY_HEADER_PATTERNS = (
    re.compile(
        rb"\x30%s(?=\x02\x01[\x00\x01]|\x30%s\x06)"
        % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN),
        re.S,
    ),
    re.compile(OPENSSH_MAGIC),
)

# Valid signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the kind and size in bytes of the private key at the start of ``data``, or None if there is none."""
    try:
        if data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC:
            return "openssh_key", _openssh_key_size(data)
        tag, content, size = _read_der_element(data, 0)
        if kind := tag == SEQUENCE and _der_key_kind(
            list(islice(_iter_der_elements(content), 10))
        ):
            _validate_der_nesting(content)
    except ValueError:
        return None
    return (kind, size) if kind else None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check that the header is a JSON object naming a signing algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in SIGNATURE_SIZES.get(
        str(fields.get("alg")), ()
    )


def _read_bytes(data: memoryview, offset: int, size: int) -> memoryview:
    if offset + size > len(data):
        raise ValueError("A length points past the end of what holds it.")
    return data[offset : offset + size]


def _read_der_element(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    """Parse the DER element at ``offset`` and return its tag, content and end offset."""
    tag, size = _read_bytes(data, offset, 2)
    n_length_bytes = max(size - 0x80, 0)
    if size >= 0x80:
        size = int.from_bytes(_read_bytes(data, offset + 2, n_length_bytes))
    offset += 2 + n_length_bytes
    return tag, _read_bytes(data, offset, size), offset + size


def _iter_der_elements(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    offset = 0
    while offset < len(data):
        tag, content, offset = _read_der_element(data, offset)
        yield tag, content


def _validate_der_nesting(data: memoryview) -> None:
    """Raise ``ValueError`` unless the child elements exactly fill their parent at every nesting level."""
    stack = [data]
    while stack:
        stack += [
            content
            for tag, content in _iter_der_elements(stack.pop())
            if tag & DER_CONSTRUCTED_BIT
        ]


def _der_key_kind(fields: list[tuple[int, memoryview]]) -> str | None:
    """Identify PKCS #1, DSA, SEC 1 and PKCS #8 keys; return None for certificates, public keys and other sequences.

    No supported key has more than nine fields, so the first ten are enough to classify a sequence.
    """
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    if tags == [INTEGER] * 9:
        version, modulus, _, _, p, q = map(int.from_bytes, contents[:6])
        return "rsa_key" if version == 0 and modulus == p * q else None
    if tags == [INTEGER] * 6:
        return "dsa_key" if contents[0] == b"\0" else None
    if tags[:2] == [INTEGER, OCTET_STRING]:
        return (
            "ec_key" if contents[0] == b"\1" and 20 <= len(contents[1]) <= 72 else None
        )
    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]:
        is_single_element = _read_der_element(contents[2], 0)[2] == len(contents[2])
        _validate_der_nesting(contents[2])
        return (
            "pkcs8_key"
            if is_single_element
            and contents[0] in (b"\0", b"\1")
            and _algorithm_oid(contents[1])
            else None
        )
    if tags == [SEQUENCE, OCTET_STRING] and _algorithm_oid(contents[0]).startswith(
        PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    return None


def _algorithm_oid(identifier: memoryview) -> bytes:
    tag, content, _ = _read_der_element(identifier, 0)
    return bytes(content) if tag == OBJECT_ID else b""


def _openssh_key_size(data: memoryview) -> int:
    """Return the key size in bytes by scanning the cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + len(
                _read_bytes(
                    data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4))
                )
            )
        return offset

    key_count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return skip_strings(
        key_count_offset + 4, int.from_bytes(_read_bytes(data, key_count_offset, 4)) + 1
    )
