"""Detect private keys and signed tokens by parsing their structure.

Public keys and certificates are also well-formed, but they are not secrets and are not reported.
"""

import json
import re

# ASN.1 tags used in keys, mapped to the letters that represent them in the layouts below:
# integer, bit string, octet string, null, object identifier, sequence and tagged fields.
_DER_SEQUENCE_TAG = 0x30
_TAG_LETTERS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0xA0: "t",
    0xA1: "t",
    0x81: "t",
}

# Expected contents of the outer sequence for each key encoding. A digit is an integer of that
# value, and brackets enclose a sequence. See RFC 8017, 5915, 5958 and 7292.
_DER_LAYOUTS = {
    "rsa_key": re.compile(r"[01]i[i3]i{6}(\[.*\])?"),
    "dsa_key": re.compile(r"0i{5}"),
    "ec_key": re.compile(r"1ot{0,2}"),
    "pkcs8_key": re.compile(r"[01]\[d.*\]ot{0,2}"),
    "encrypted_key": re.compile(r"\[d\[.*\]\]o"),
    "pkcs12_store": re.compile(r"3\[dt\](\[.*\])?"),
}
# Their common header: a sequence starting with a small version number or an algorithm identifier.
_DER_HEADER_PATTERN = re.compile(
    rb"\x30(?:[\x25-\x7f]|\x81.|\x82..|\x83...)(?:\x02\x01[\x00-\x03]|\x30\x81?.\x06)",
    re.DOTALL,
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Ciphers that append a 16-byte authentication tag to the private key section.
_AEAD_CIPHER_PATTERN = re.compile(rb".{4}[\w-]+-(?:gcm|poly1305)@", re.DOTALL)

# Enough bytes to detect the start of a key that declares its size.
HEADER_BYTES = len(_OPENSSH_MAGIC)

# An OpenPGP secret-key packet's tag, its versions and its public-key algorithms (RFC 9580).
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = {4, 5, 6}
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# Signature sizes in bytes for JWT algorithms with fixed-size signatures (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
}
_MIN_SIGNATURE_BYTES = 32


def detect_key_type(data: bytes) -> str | None:
    """Return the key type if the entire input is a private key, otherwise None."""
    return (
        _detect_der_type(data) or _detect_openssh_type(data) or _detect_pgp_type(data)
    )


def read_declared_size(prefix: bytes) -> int | None:
    """Return a key's declared size, as far as it can be determined from ``prefix``."""
    if _DER_HEADER_PATTERN.match(prefix):
        return _read_der_bounds(memoryview(prefix))[1]
    if prefix.startswith(_OPENSSH_MAGIC):
        has_auth_tag = bool(_AEAD_CIPHER_PATTERN.match(prefix, len(_OPENSSH_MAGIC)))
        return _parse_openssh_fields(prefix)[1] + 16 * has_auth_tag
    return None


def detect_token_type(parts: list[bytes]) -> str | None:
    """Return the JSON Web Token type of the decoded parts based on the header, or None."""
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if len(parts) == 5:
        return (
            "encrypted_token"
            if isinstance(header.get("enc"), str) and all(parts[2:])
            else None
        )
    size = len(parts[-1])
    is_valid_size = size >= _MIN_SIGNATURE_BYTES and size in _SIGNATURE_BYTES.get(
        header["alg"], {size}
    )
    return "signed_token" if len(parts) == 3 and is_valid_size else None


def _detect_der_type(data: bytes) -> str | None:
    layout = (
        _parse_der_layout(memoryview(data))
        if data[:1] == bytes([_DER_SEQUENCE_TAG])
        else None
    )
    if layout is None or _read_der_bounds(memoryview(data))[1] != len(data):
        return None
    matches = (
        key_type
        for key_type, pattern in _DER_LAYOUTS.items()
        if pattern.fullmatch(layout[1:-1])
    )
    return next(matches, None)


def _read_der_bounds(data: memoryview) -> tuple[int, int]:
    """Return the declared start and end offsets of the first element's content."""
    length = int.from_bytes(data[1:2])
    if length < 0x80:
        return 2, 2 + length
    start = 2 + length - 0x80
    return start, start + int.from_bytes(data[2:start])


def _parse_der_layout(data: memoryview) -> str | None:
    """Return the elements in ``_DER_LAYOUTS`` notation, or None if any length is inconsistent."""
    # The stack holds each open element's end offset and whether its children appear in the layout.
    layout, stack, pos = [], [(len(data), True)], 0
    while pos < len(data):
        start, end = (pos + offset for offset in _read_der_bounds(data[pos:]))
        tag, (parent_end, should_emit) = data[pos], stack[-1]
        if end > parent_end:
            return None
        letter = "[" if tag == _DER_SEQUENCE_TAG else _TAG_LETTERS.get(tag, "x")
        if letter == "i" and end - start == 1 and data[start] < 10:
            letter = str(data[start])
        layout.append(letter * should_emit)
        if is_constructed := tag & 0x20:
            stack.append((end, should_emit and tag == _DER_SEQUENCE_TAG))
        pos = start if is_constructed else end
        while len(stack) > 1 and pos == stack[-1][0]:
            layout.append("]" * stack.pop()[1])
    return "".join(layout)


def _parse_openssh_fields(data: bytes) -> tuple[list[int], int]:
    """Return each field's leading uint32 and the end offset of the last field.

    The fields are the cipher, KDF, KDF options, key count, public key and private key. Fields past
    the end of the input are read as 0.
    """
    pos, values = len(_OPENSSH_MAGIC), []
    for is_length in (True, True, True, False, True, True):
        values.append(int.from_bytes(data[pos : pos + 4].ljust(4, b"\0")))
        pos += 4 + values[-1] * is_length
    return values, pos


def _detect_openssh_type(data: bytes) -> str | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    values, end = _parse_openssh_fields(data)
    is_complete = len(data) - end in (0, 16)
    return "openssh_key" if is_complete and values[3] == 1 and values[5] else None


def _detect_pgp_type(data: bytes) -> str | None:
    """Detect a leading secret-key packet in a packet sequence that spans the input exactly."""
    tag, start, pos = _parse_pgp_packet(data, 0)
    body = data[start:pos]
    if tag != _PGP_SECRET_KEY or len(body) < 32:
        return None
    while pos < len(data) and tag is not None:
        tag, _, pos = _parse_pgp_packet(data, pos)
    is_key = (
        pos == len(data) and body[0] in _PGP_VERSIONS and body[5] in _PGP_ALGORITHMS
    )
    return "pgp_key" if is_key else None


def _parse_pgp_packet(data: bytes, pos: int) -> tuple[int | None, int, int]:
    """Return the tag and the body's start and end offsets for the packet at ``pos``."""
    tag_byte, first_byte, second_byte = data[pos : pos + 3].ljust(3, b"\0")
    if tag_byte < 0x80:
        return None, pos, pos
    if tag_byte < 0xC0:
        start = pos + 1 + (1 << (tag_byte & 3))
        return (
            tag_byte >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[pos + 1 : start]),
        )
    if first_byte < 192:
        start, length = pos + 2, first_byte
    elif first_byte < 255:
        start = pos + 3
        length = (first_byte - 192 << 8) + second_byte + 192
    else:
        start = pos + 6
        length = int.from_bytes(data[pos + 2 : pos + 6])
    return tag_byte & 0x3F, start, start + length
