"""Detect private keys and signed tokens by their structure. Public keys and certificates are not treated as secrets."""

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16
# OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12, respectively.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm. RSA signatures match the key length.
_RSA_BYTES = range(128, 2049)
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], _RSA_BYTES),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text.replace("-", "+").replace("_", "/") + "=" * (-len(text) % 4),
            validate=True,
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the name of the private key format that matches all of `data`, or None if there is no match."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_format(data.removeprefix(_OPENSSH_MAGIC))
        return _detect_der_format(data)
    except ValueError:
        return None


def detect_jwt_algorithm(token: str) -> str | None:
    """Return the algorithm in a JWT's JSON header, or None if it is invalid or the signature length does not match."""
    header, payload, signature = token.split(".")
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        has_valid_length = len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return (
        algorithm
        if has_valid_length and (not payload or decode_base64(payload))
        else None
    )


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER tag-length-value elements. Nested elements must fill their parent exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            width = length - 0x80
            if not 1 <= width <= 4:
                raise ValueError("not a definite length")
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
        if offset + length > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("an element overruns its parent")
        value = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                _parse_der_elements(value, depth + 1) if tag & _CONSTRUCTED else value,
            )
        )
    return elements


def _detect_der_format(data: bytes) -> str | None:
    [(tag, fields)] = _parse_der_elements(data)
    if tag != _SEQUENCE or len(fields) < 2:
        return None
    tags, values = zip(*fields)
    has_version = values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa"
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa"
    if has_version and tags[:2] == (_INTEGER, _OCTETS) and len(values[1]) >= 20:
        return "ec"
    if (
        has_version
        and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS)
        and _get_algorithm_oid(values[1])
    ):
        return "pkcs8" if len(_parse_der_elements(values[2])) == 1 else None
    if tags == (_SEQUENCE, _OCTETS) and _get_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted pkcs8"
    return None


def _get_algorithm_oid(fields: list) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _IDENTIFIER else b""


def _detect_openssh_format(data: bytes) -> str | None:
    """Check for the OpenSSH key layout: cipher, KDF, KDF options, key count, public keys and private section."""
    offset = _skip_strings(data, 0, 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh"
        if n_keys and _skip_strings(data, offset + 4, n_keys + 1) == len(data)
        else None
    )


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("a string overruns the key")
    return offset
