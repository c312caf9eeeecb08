"""Tests for secret scanning. All keys, tokens and passwords are synthetic, built from filler bytes."""

import base64
import json
import random
import re
import textwrap
from functools import reduce

import pytest
from pyspark.sql.functions import lit

from askveil.llm.key_formats import detect_key_type
from askveil.llm.queries import secret_findings
from askveil.llm.secret_scan import (
    PLAINTEXT_KINDS,
    find_secrets,
    redact_secrets,
    spans_in,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.tables import collect_sorted_tuples

RANDOM_BYTES = random.Random(0).randbytes(400)
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    size = len(content)
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + content
    )


def sized(content: bytes) -> bytes:
    return len(content).to_bytes(4) + content


def encode_pem(content: bytes, line_break: str = "\n", width: int = 64) -> str:
    lines = textwrap.wrap(
        base64.b64encode(content).decode(), width, break_on_hyphens=False
    )
    return line_break.join(["-----BEGIN TEST-----", *lines, "-----END TEST-----"])


def make_jwt(header: dict, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return b".".join(encoded).decode().replace("=", "")


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in spans_in(text)
        if kind not in PLAINTEXT_KINDS
    ]


NUMBER = der(2, RANDOM_BYTES[:65])
OCTETS = der(4, RANDOM_BYTES[:32])
ALGORITHM = der(6, b"\x2b\x65\x70")
DER_KEYS = {
    "rsa_key": der(0x30, der(2, b"\0"), *[NUMBER] * 8),
    "dsa_key": der(0x30, der(2, b"\0"), *[NUMBER] * 5),
    "ec_key": der(0x30, der(2, b"\1"), OCTETS, der(0xA0, ALGORITHM)),
    "pkcs8_key": der(0x30, der(2, b"\0"), der(0x30, ALGORITHM), der(4, OCTETS)),
    "encrypted_key": der(0x30, der(0x30, ALGORITHM, der(0x30, OCTETS, NUMBER)), OCTETS),
    "pkcs12_store": der(0x30, der(2, b"\3"), der(0x30, ALGORITHM, der(0xA0, OCTETS))),
    "openssh_key": b"".join(
        [b"openssh-key-v1\0", *map(sized, [b"none", b"none", b""]), b"\0\0\0\1"]
        + [sized(RANDOM_BYTES[:51]), sized(RANDOM_BYTES[:136])]
    ),
    "pgp_key": b"\x94\x58\x04"
    + RANDOM_BYTES[:4]
    + b"\x16"
    + RANDOM_BYTES[:82]
    + b"\xcd\x04name",
}
SIGNED_JWT = make_jwt({"alg": "HS256"}, b'{"sub":"nobody"}', RANDOM_BYTES[:32])


@pytest.mark.parametrize("kind", DER_KEYS)
def test_detects_key_in_every_encoding(kind):
    key = DER_KEYS[kind]
    base64_pem = base64.b64encode(encode_pem(key).encode())
    for encoded in (
        key.hex().upper().encode(),
        base64.urlsafe_b64encode(key),
        base64_pem,
    ):
        assert find_validated_secrets(f"é k={encoded.decode()}\nand on") == [
            (kind, encoded.decode())
        ]
    for line_break in ("\n", "\r\n", "\\n", "\n    "):
        text = encode_pem(key, line_break)
        assert find_validated_secrets(text) == [
            (kind, line_break.join(text.split(line_break)[1:-1]))
        ]


@pytest.mark.parametrize("kind", DER_KEYS)
@pytest.mark.parametrize(
    "gap", [" ", "\n> ", " \n", "\n# ", "<br>", '\\n" +\n  "', "\n\n"]
)
def test_detects_key_with_any_line_width_and_separator(kind, gap):
    for width in (*((1, 3, 7) if kind != "pgp_key" else ()), 16, 20, 64, 132):
        text = encode_pem(DER_KEYS[kind], gap, width)
        ((detected_kind, matched_text),) = find_validated_secrets(text)
        assert detected_kind == kind
        assert matched_text.replace(gap, "").rstrip("=") == encode_base64_unpadded(
            DER_KEYS[kind]
        )


def encode_base64_unpadded(content: bytes) -> str:
    return base64.b64encode(content).decode().rstrip("=")


def test_secret_findings_confirms_reformatted_and_repeatedly_encoded_keys(
    spark, tmp_path
):
    key = DER_KEYS["rsa_key"]
    bodies = [
        encode_pem(key, "\n", 132),
        encode_pem(key, "\n", 20),
        encode_pem(key, "\n", 5),
    ]
    bodies += [encode_pem(key, gap) for gap in (" ", "\n> ", " \n")]
    bodies.append(
        reduce(lambda text, _: encode_pem(text.encode()), range(12), encode_pem(key))
    )
    bodies = [text[20:-18].strip(" \n>") for text in bodies] + [key.hex(":")]
    docs = documents(spark, [f"é: {body}." for body in bodies])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = secret_findings(spark, str(tmp_path)).select(
        "doc_id", "n_confirmed", "spans"
    )
    assert collect_sorted_tuples(findings_df) == [
        (i, 1, f"rsa_key:3:{3 + len(body)}") for i, body in enumerate(bodies)
    ]


def test_handles_deeply_nested_der_and_encodings():
    nested = reduce(lambda inner, _: der(0x30, inner), range(3_000), OCTETS)
    assert (
        detect_key_type(der(0x30, der(0x30, ALGORITHM, nested), OCTETS))
        == "encrypted_key"
    )
    assert (
        find_validated_secrets(
            reduce(lambda text, _: encode_pem(text.encode()), range(25), "no key")
        )
        == []
    )


@pytest.mark.parametrize("kind", DER_KEYS)
def test_detect_key_type_returns_none_on_length_mismatch(kind):
    assert (
        detect_key_type(DER_KEYS[kind][:-1])
        is detect_key_type(DER_KEYS[kind] + b"\0")
        is None
    )


def test_validation_rejects_false_positives():
    public_key = der(0x30, der(0x30, ALGORITHM), der(3, RANDOM_BYTES[:33]))
    digest = der(0x30, der(0x30, ALGORITHM, der(5)), OCTETS)
    malformed_key = der(0x30, der(2, b"\0"), b"\x30\x05\x06\x09abc", der(4, OCTETS))
    rng = random.Random(1)
    noise = [
        bytes([first_byte]) + rng.randbytes(60)
        for first_byte in range(256)
        for _ in range(20)
    ]
    texts = [
        encode_pem(content) for content in (public_key, digest, malformed_key, *noise)
    ]
    texts += [
        SIGNED_JWT[:-8],
        make_jwt({"alg": "none"}, b"{}", b""),
        make_jwt({"typ": "JWT"}, b"", RANDOM_BYTES),
    ]
    texts += [
        make_jwt({"alg": ["HS256"]}, b"", RANDOM_BYTES),
        "eyJ" + "a" * 40 + ".b.c",
    ]
    assert [text for text in texts if find_validated_secrets(text)] == []


def test_detects_jwts_by_header():
    encrypted_jwt = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        RANDOM_BYTES[:12],
        RANDOM_BYTES[:40],
        RANDOM_BYTES[:16],
    )
    findings = find_validated_secrets(f"Bearer {SIGNED_JWT}.Next {encrypted_jwt}.")
    assert findings == [
        ("signed_token", SIGNED_JWT),
        ("encrypted_token", encrypted_jwt),
    ]


def test_detects_each_key_on_consecutive_lines():
    line = base64.b64encode(DER_KEYS["pkcs8_key"]).decode()
    assert find_validated_secrets("\n".join([line] * 3)) == [("pkcs8_key", line)] * 3


def test_find_secrets_matches_reference_regexes_and_local_scan(spark):
    rng = random.Random(2)
    fragments = [
        "TOKEN",
        "api_key",
        "paſſword",
        "secret",
        "=",
        " : ",
        '"',
        "abc",
        "é😀",
        " ",
        "\n",
    ]
    fragments += ["AKIA", "0" * 8, "deadbeef", "x", "-"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        SIGNED_JWT,
        make_jwt({"alg": "x", "enc": "y"}, b"k", b"i", b"c", b"t"),
    ]
    texts += [
        encode_pem(DER_KEYS["rsa_key"]),
        "a" * 3_000_000,
        "eyJ." * 200_000,
        "A" * 30 + "\n" * 10**5,
    ]
    findings_df = find_secrets(
        documents(spark, texts).withColumn("secrets", lit("clash"))
    )
    for (_, spans), text in zip(
        collect_sorted_tuples(findings_df.select("doc_id", "secrets")),
        texts,
        strict=True,
    ):
        regex_spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in PATTERNS
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        spans = [tuple(span.values()) for span in spans]
        assert [s for s in spans if s[0] in PLAINTEXT_KINDS] == sorted(
            regex_spans, key=lambda s: s[1]
        )
        assert spans == spans_in(text or "")


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f'é token = "{"ab" * 20}", {SIGNED_JWT}', "a token of thanks", None, ""]
    docs = documents(spark, texts)
    expected = list(enumerate(['é token = "[SECRET]", [SECRET]', *texts[1:]]))
    assert collect_sorted_tuples(redact_secrets(docs.union(docs))) == sorted(
        expected * 2
    )
    assert redact_secrets(docs.filter("false")).count() == 0
