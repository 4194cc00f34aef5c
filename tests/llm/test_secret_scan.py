"""All keys, tokens and passwords in this module are synthetic test data and grant no access."""

import base64
import hashlib
import random
import re
import textwrap
import time

import pytest

from panelsmith.llm import jobs
from tests.llm.support import make_documents_df
from tests.support import read_table, collect_sorted_rows


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def integer(value):
    return encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_bytes):
    parts = header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_bytes]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RANDOM_BYTES = random.Random(0).randbytes(300)
P = int.from_bytes(RANDOM_BYTES[:32])
Q = int.from_bytes(RANDOM_BYTES[32:64])
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(0x30, *map(integer, (0, P * Q, 65537, P + Q, P, Q, 3, 5, 7))),
    "dsa_key": encode_der(0x30, *map(integer, (0, P, Q, P + 1, Q + 1, 9))),
    "ec_key": encode_der(
        0x30,
        integer(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2b8104000a"))),
    ),
    "pkcs8_key": encode_der(
        0x30, integer(0), ED25519, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(b"pub", RANDOM_BYTES),
}
ENCODINGS = {
    "base64": b64,
    "wrapped": lambda key: "\r\n".join(textwrap.wrap(b64(key).rstrip("="), 64)),
    "escaped": lambda key: "\\n".join(textwrap.wrap(b64(key).rstrip("="), 64)),
    "hex": lambda key: key.hex().upper(),
    "colons": lambda key: key.hex(":"),
    "spaced": lambda key: key.hex(" "),
    "narrow": lambda key: "\n    ".join(textwrap.wrap(b64(key), 32)),
    "one digit per line": lambda key: "\n".join(b64(key)),
    "nested": lambda key: b64(
        f"-----BEGIN TEST KEY-----\n{b64(key)}\n-----END TEST KEY-----\n".encode()
    ),
}
NEAR_MISS_SECRETS = [
    b64(KEYS["rsa_key"][:-3]) + ".",
    b64(KEYS["rsa_key"].replace(integer(Q), integer(Q + 2))),
    b64(KEYS["pkcs8_key"].replace(b"\x04\x20", b"\x04\x1f", 1)),
    b64(KEYS["openssh_key"][:-3]) + ".",
    b64(encode_der(0x30, ED25519, encode_der(3, b"\0" + RANDOM_BYTES[:32]))),
    b64(b"\x30" + RANDOM_BYTES),
    make_jwt(b'{"alg":"HS256"}', 33),
    make_jwt(b'{"typ":"no algorithm"}', 32),
    make_jwt(b'{"alg":"HS256" broken', 32),
    "30" * 20_000,
    "MA" * 20_000,
]


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ['🙂 API_key" = "abc123"', "password=short", "token:" + "0a" * 12, None]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = ["assign:2:20", "", "assign:0:30,hex:6:30", ""]
    assert collect_sorted_rows(
        jobs.secret_findings(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans)
    ]


FRAGMENTS = [
    "Password",
    "API_KEY",
    "to\u212aen",
    "ſecret",
    "token",
    *"=: \"'\n🙂x",
    "AKIA",
    "ABCD2345",
    "0123456789ab",
]
