"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketcast.llm import queries
from basketcast.llm.key_formats import detect_private_key_format, detect_jwt_algorithm
from basketcast.llm.secrets import find_secrets
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    sorted_rows,
    write_corpus,
)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem(data: bytes, label: str = "PRIVATE KEY") -> str:
    lines = textwrap.wrap(base64.b64encode(data).decode(), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def make_jwt(header, signature_bytes: int) -> str:
    parts = [json.dumps(header).encode(), b'{"sub": "nobody"}', b"s" * signature_bytes]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


VERSION = encode_der(2, b"\0")
NUMBER = encode_der(2, b"\x55" * 64)
CURVE = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa": encode_der(0x30, VERSION, *[NUMBER] * 8),
    "dsa": encode_der(0x30, VERSION, *[NUMBER] * 5),
    "ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, b"k" * 32),
        encode_der(0xA0, encode_der(6, b"\x2a\x86\x48")),
    ),
    "pkcs8": encode_der(0x30, VERSION, CURVE, encode_der(4, encode_der(4, b"k" * 32))),
    "encrypted pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, b"c" * 64),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(b"pub", b"k" * 64),
}
PUBLIC_KEY = encode_der(0x30, CURVE, encode_der(3, b"\0" + b"p" * 32))


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    return sorted(
        (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
        for n, kind in enumerate(matches)
        for m in matches[kind]
    )


def test_regex_patterns_match_reference_scan(spark, medium_dir, tmp_path):
    texts = [
        "😀 é API_KEY' : 'abcdef and Token=short and paſſword=abcdefg",
        f"secret={'a1' * 12} {'f' * 23} AKIA{'Z' * 15} AKIA{'7' * 30}",
        "token=token=abcdef passwd:\nabcdef",
    ]
    rows = [
        *read_rows(medium_dir),
        *make_edge_case_documents(),
        *enumerate(texts, 2000),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        serialized_spans = ",".join(entry for *_, entry in reference_spans(text or ""))
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted_rows(
        queries.secret_scan(spark, write_corpus(tmp_path, documents=rows))
    ) == sorted_rows(expected)


def test_keys_and_tokens_are_reported_only_if_they_parse(spark):
    signed_jwt = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    cases = {
        **{encode_pem(key): ("key", name) for name, key in KEYS.items()},
        **{
            base64.urlsafe_b64encode(key).decode().rstrip("="): ("key", name)
            for name, key in KEYS.items()
        },
        KEYS["ec"].hex().upper(): ("key", "ec"),
        encode_pem(KEYS["rsa"]).replace("\n", "\\n"): ("key", "rsa"),
        base64.b64encode(encode_pem(KEYS["dsa"]).encode()).decode(): ("key", "dsa"),
        signed_jwt: ("jwt", "HS256"),
        base64.b64encode(signed_jwt.encode()).decode(): ("jwt", "HS256"),
        encode_pem(KEYS["rsa"][:-3]): None,
        encode_pem(PUBLIC_KEY, "PUBLIC KEY"): None,
        base64.b64encode(bytes(range(200))).decode(): None,
        make_jwt({"alg": "HS256", "typ": "JWT"}, 33): None,
        make_jwt({"name": "not a signed token"}, 32): None,
    }
    spans_by_doc = dict(
        find_secrets(
            make_dataframe(
                spark, [(n, f"né {text} end") for n, text in enumerate(cases)]
            )
        ).collect()
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        validated_spans = [
            tuple(span) for span in spans_by_doc[doc_id] if span.kind in ("key", "jwt")
        ]
        assert validated_spans == (
            [(expected[0], 3, 3 + len(text), expected[1])] if expected else []
        ), text


@pytest.mark.parametrize("name", KEYS)
def test_rejects_truncated_keys_and_trailing_bytes(name):
    key = KEYS[name]
    assert not any(detect_private_key_format(key[:end]) for end in range(len(key)))
    assert detect_private_key_format(key + b"\0") is None


@given(st.binary(max_size=60), st.sampled_from([b"", b"\x30\x10", b"openssh-key-v1\0"]))
def test_key_parsers_do_not_raise_on_arbitrary_bytes(payload, prefix):
    detect_private_key_format(prefix + payload)


@pytest.mark.parametrize("header", [[], "alg", {"alg": []}, {"alg": "none"}, None])
def test_rejects_invalid_jwt_headers(header):
    assert detect_jwt_algorithm(make_jwt(header, 32)) is None
