"""Secret scanning: three regex-only patterns, plus private keys and JWTs that are validated by decoding and parsing."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketcast.llm.batches import text_udf
from basketcast.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    detect_jwt_algorithm,
)

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "key", "jwt")

_PEM_PATTERN = r"-----BEGIN [A-Z0-9 ]{1,40}-----(?P<body>[A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]{1,40}-----"
_BASE64_PATTERN = r"[A-Za-z0-9+/_-]{48,}={0,2}"
_JWT_TAIL_PATTERN = r"\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]{43,}"
_JWT_PATTERN = rf"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{{16,}}{_JWT_TAIL_PATTERN}"
# Matches a superset of the patterns above. Arrow evaluates it in linear time, so most texts skip the Python scan.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _, _ in _PATTERNS.values()),
        "-----BEGIN ",
        _BASE64_PATTERN,
        _JWT_TAIL_PATTERN,
    ]
)
_MAX_DECODE_DEPTH = 3

_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint, format: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None


def find_secrets(documents: DataFrame) -> DataFrame:
    """Scan each document for secrets and return (doc_id, spans), without a shuffle.

    A span is (kind, start, end, format), with zero-based code point offsets and an exclusive end. Spans are
    sorted by start, then by `KINDS` order; spans of different kinds may overlap. The kinds are:

    - `assign`, `access`, `hex`: a password assignment, a cloud access key id, a long hexadecimal string.
    - `key`: PEM, base64 or hex text that decodes to a private key in DER or OpenSSH format, with all
      nested length fields valid. `format` names the encoding.
    - `jwt`: a token whose signature is consistent with the signing algorithm in its header, given as `format`.

    Keys and tokens are also detected inside nested base64 or hex encodings, as in configuration dumps.
    A null or empty text has no spans, and texts are never truncated. Each input row yields one output
    row regardless of its id, so empty input yields no rows. Other columns are ignored.
    """
    return documents.select(
        "doc_id", text_udf(partial(map, _scan_texts), _SPANS_DDL)("text").alias("spans")
    )


def _scan_texts(texts: pa.StringArray) -> pa.ListArray:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return pa.array(
        [
            _scan_text(texts[i].as_py()) if is_candidate else []
            for i, is_candidate in enumerate(candidate_mask)
        ],
        _SPANS_ARROW_TYPE,
    )


def _scan_text(text: str) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*spans, *_find_validated_spans(text)],
        key=lambda span: (span.start, KINDS.index(span.kind)),
    )


def _find_validated_spans(text: str, depth: int = 0) -> Iterator[Span]:
    for match in re.finditer(_JWT_PATTERN, text):
        if algorithm := detect_jwt_algorithm(match[0]):
            yield Span("jwt", *match.span(), algorithm)
    for match in re.finditer(f"{_PEM_PATTERN}|{_BASE64_PATTERN}", text, re.ASCII):
        decoded = _decode_hex_or_base64(
            re.sub(r"\\[nr]|\s", "", match["body"] or match[0])
        )
        if key_format := detect_private_key_format(decoded):
            yield Span("key", *match.span(), key_format)
        elif depth < _MAX_DECODE_DEPTH and decoded.isascii():
            if nested_span := next(
                _find_validated_spans(decoded.decode(), depth + 1), None
            ):
                yield Span(nested_span.kind, *match.span(), nested_span.format)


def _decode_hex_or_base64(candidate: str) -> bytes:
    try:
        return bytes.fromhex(candidate.removeprefix("0x"))
    except ValueError:
        return decode_base64(candidate)
