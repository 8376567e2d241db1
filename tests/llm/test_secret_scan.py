"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm import queries
from frostline.llm.key_formats import detect_private_key_type

RANDOM_BYTES = random.Random(9).randbytes(300)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_der_integers(*values):
    return [
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    ]


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def token(header, signature_length):
    parts = [header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_length]]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_KEY_DER = encode_der(0x30, *encode_der_integers(0, P * Q, 65537, 5, P, Q, 6, 7, 8))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": RSA_KEY_DER,
    "ec_key": encode_der(
        0x30,
        *encode_der_integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        *encode_der_integers(0),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"pub", RANDOM_BYTES),
    "pgp_key": b"\xc5\x41\x04" + RANDOM_BYTES[:64] + b"\xb4\x02me",
}


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 70), st.binary(max_size=8))
def test_key_detection_does_not_raise_on_corrupted_keys(key, offset, corrupt_bytes):
    detect_private_key_type(
        key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
    )
    detect_private_key_type(key[:offset] + corrupt_bytes)
