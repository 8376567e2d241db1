"""Validate the structure of candidate private keys and signed JWTs to rule out false positives."""

import base64
import binascii
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# No key format nests deeper than this.
_MAX_NESTING = 24

# DER-encoded OID prefixes for password-based encryption (PKCS #5, PKCS #12) and the PKCS #7 content types.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5

# Valid signature lengths in bytes, keyed by the JWT header's "alg" value (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, else ``None`` (e.g. public keys, certificates)."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data)
        return (
            _detect_der_key_type(data)
            if data[0] == _SEQUENCE
            else _detect_pgp_key_type(data)
        )
    except (IndexError, ValueError):
        return None


def is_signed_jwt(token: str) -> bool:
    """Return whether a three-part token has a known algorithm, a payload, and a signature of the matching length."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
        )
    except (KeyError, RecursionError, TypeError, ValueError):
        return False


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER ``data`` into ``(tag, content)`` pairs. Raise ``ValueError`` if lengths are inconsistent at any level."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data) or depth > _MAX_NESTING:
            raise ValueError("An element does not fit into its parent")
        content = data[offset : offset + length]
        offset = offset + length
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _detect_der_key_type(data: bytes) -> str | None:
    ((_, body),) = _parse_der_elements(data)
    tags, contents = zip(*_parse_der_elements(body))
    version = int.from_bytes(contents[0]) if tags[0] == _INTEGER else None
    if tags[:9] == (_INTEGER,) * 9 and version in (0, 1):
        modulus, p, q = (int.from_bytes(contents[index]) for index in (1, 4, 5))
        return "rsa_key" if p > 1 and q > 1 and modulus % (p * q) == 0 else None
    if tags == (_INTEGER,) * 6 and version == 0:
        return "dsa_key"
    if tags[:2] == (_INTEGER, _OCTETS) and version == 1 and len(contents[1]) >= 20:
        return "ec_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and version in (0, 1):
        return (
            "pkcs8_key"
            if _extract_oid(contents[1]) and _parse_der_elements(contents[2])
            else None
        )
    if tags == (_SEQUENCE, _OCTETS) and _extract_oid(contents[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if (
        tags[:2] == (_INTEGER, _SEQUENCE)
        and version == 3
        and _extract_oid(contents[1]).startswith(_PKCS7_OID_PREFIX)
    ):
        return "key_store"
    return None


def _extract_oid(sequence: bytes) -> bytes:
    tag, content = _parse_der_elements(sequence)[0]
    return content if tag == _OID else b""


def _detect_openssh_key_type(data: bytes) -> str | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A string runs past the end")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh_key"
        if n_keys and skip_strings(offset + 4, n_keys + 1) == len(data)
        else None
    )


def _detect_pgp_key_type(data: bytes) -> str | None:
    """Parse OpenPGP packets (RFC 9580, section 4.2). The first must be a secret key, and no trailing bytes may remain."""
    packets, offset = [], 0
    while offset < len(data) and data[offset] & 0x80:
        header_byte = data[offset]
        first_length_byte = data[offset + 1]
        if not header_byte & 0x40:
            n_length_bytes = 1 << (header_byte & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + n_length_bytes])
        elif first_length_byte < 192:
            n_length_bytes, length = 1, first_length_byte
        elif first_length_byte < 224:
            n_length_bytes = 2
            length = (first_length_byte - 192 << 8) + data[offset + 2] + 192
        else:
            n_length_bytes = 5
            length = int.from_bytes(data[offset + 2 : offset + 6])
        packets.append(
            (
                header_byte & 0x3F if header_byte & 0x40 else header_byte >> 2 & 0x0F,
                data[offset + 1 + n_length_bytes],
            )
        )
        offset += 1 + n_length_bytes + length
    tag, version = packets[0]
    return (
        "pgp_key"
        if offset == len(data)
        and tag == _PGP_SECRET_KEY_TAG
        and version in (3, 4, 5, 6)
        else None
    )
