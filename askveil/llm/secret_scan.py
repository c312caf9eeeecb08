"""Detect and redact secrets in full document texts.

Three plaintext patterns are reported on a regex match alone: a value assigned to a sensitive name,
a cloud access key id and a long hex string. Other candidates are reported only if they decode and
parse:

- When base64 or hex starts with a DER or OpenSSH header, the key's length fields determine how much
  to read, so the key is detected regardless of wrapping, quoting, escaping or whitespace.
- A block of base64 or hex lines may be a key of any type, or text containing one under any number
  of encoding layers. The only marker for the start of a block is a line of 16 or more characters.
- A JSON Web Token must have a parseable header and a signature of a valid size.

Each input row, including duplicates, produces one output row, with no shuffle. A null text has no
secrets. Other columns pass through, unless they share a name with an output column.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from askveil.llm.key_formats import (
    HEADER_BYTES,
    read_declared_size,
    detect_key_type,
    detect_token_type,
)
from askveil.llm.tasks import map_values, sanitize_text

PLACEHOLDER = "[SECRET]"

# Plaintext patterns, each with a minimum secret length. The last capture group is the secret.
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_PLAINTEXT_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)({_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
PLAINTEXT_KINDS = tuple(_PLAINTEXT_PATTERNS)

# The shortest key encoding, an elliptic-curve key without parameters, is 39 bytes.
_MIN_KEY_BYTES = 39

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Separators allowed within encoded data: an escaped or HTML line break, a string literal
# concatenation, a comment marker, or any non-base64 character.
_SEPARATOR = r"""(?:\\[nr]|<br ?/?>|"\s*\+\s*"|\n[ \t]*// |[^A-Za-z0-9+/_=-])"""
_LINE = re.compile(rf"{_SEPARATOR}*+({_BASE64_CHAR}+=*)")
_ENCODED = re.compile(
    rf"(?:(?<=\\n)|(?<!{_BASE64_CHAR})(?<!\\(?=n))){_BASE64_CHAR}{{16,}}+"
    rf"(?:{_SEPARATOR}++{_BASE64_CHAR}{{16,}}+)*+(?:{_SEPARATOR}++(?!-----){_BASE64_CHAR}++)?={{0,2}}"
)
# The prefix of a DER or OpenSSH key: base64 alternatives first, then hex.
_KEY_HEADER = rf"(?:M{_SEPARATOR}*[C-I]|b{_SEPARATOR}*3{_SEPARATOR}*B|(3{_SEPARATOR}*0{_SEPARATOR}*[2-8]|6{_SEPARATOR}*[fF]{_SEPARATOR}*7))"
_KEY_START = re.compile(rf"(?=[Mb36])(?:(?<=\\n)|(?<![A-Za-z0-9])){_KEY_HEADER}")
_NEXT_BASE64_CHUNK = re.compile(rf"{_SEPARATOR}*+({_BASE64_CHAR}{{1,256}})")
_PADDING = re.compile(rf"(?:{_SEPARATOR}*+=){{0,2}}")
_HEX_DIGITS = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2})++)")
_JWT_PATTERN = re.compile(r"(?a)(?<![\w-])e[wy][\w-]{14,}+(?:\.[\w-]*+){2,4}")

# Prefilter: every text with a secret matches this, and Arrow evaluates it in a single linear pass.
_CANDIDATE_PATTERN = rf"(?i:{_SECRET_NAME_PATTERN})|AKIA|{_BASE64_CHAR}{{16}}|(?:^|\\n|[^A-Za-z0-9]){_KEY_HEADER}"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


class Span(NamedTuple):
    """The location of a secret, as zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def spans_in(text: str, with_names: bool = True) -> list[Span]:
    """Return all secret spans sorted by start, with plaintext kinds first on ties. They may overlap.

    An assignment's span starts at its name, or at its value if ``with_names`` is false.
    """
    spans = [*_find_pattern_spans(text, with_names), *_find_validated_spans(text)]
    return sorted(spans, key=lambda span: span.start)


def redact_spans(
    text: str, spans: Iterable[Span], placeholder: str = PLACEHOLDER
) -> str:
    """Replace each set of overlapping spans with one placeholder. Spans must be sorted by start."""
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], placeholder]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def _find_pattern_spans(text: str, with_names: bool) -> Iterator[Span]:
    for kind, (pattern, min_length) in _PLAINTEXT_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[match.lastindex]) >= min_length:
                yield Span(kind, *match.span(0 if with_names else match.lastindex))


def _find_validated_spans(text: str) -> Iterator[Span]:
    yield from _find_token_spans(text)
    last_end = 0
    for match in _ENCODED.finditer(text):
        for lines in _blocks(list(_LINE.finditer(text, *match.span()))):
            for span in _find_block_spans(lines):
                yield from _find_length_prefixed_spans(text, last_end, span.start)
                yield span
                last_end = span.end
    yield from _find_length_prefixed_spans(text, last_end, len(text))


def _find_length_prefixed_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans of keys that start in ``text[start:end]``, reading each to its declared size."""
    while header := _KEY_START.search(text, start, end):
        start = header.start() + 1
        is_hex = bool(header[1])
        data = b""
        size = HEADER_BYTES
        while size and size > len(data):
            data, key_end = _read_bytes(text, header.start(), size, is_hex)
            size = read_declared_size(data)
        if size and (kind := detect_key_type(data)):
            start = (
                key_end
                if is_hex or size % 3 == 0
                else _PADDING.match(text, key_end).end()
            )
            yield Span(kind, header.start(), start)


def _read_bytes(text: str, offset: int, size: int, is_hex: bool) -> tuple[bytes, int]:
    """Decode ``size`` bytes, skipping separators, and return them with the end offset.

    The bytes are empty if the encoded data is too short.
    """
    parts = []
    remaining = 2 * size if is_hex else -(-4 * size // 3)
    while 0 < remaining <= len(text) - offset and (
        match := _NEXT_BASE64_CHUNK.match(text, offset)
    ):
        parts.append(match[1][:remaining])
        offset = match.start(1) + len(parts[-1])
        remaining = remaining - len(parts[-1])
    return b"" if remaining else _decode_hex_or_base64("".join(parts)), offset


def _find_token_spans(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        parts = match[0].split(".")
        # Anything after the third segment may just be a full stop and the next sentence.
        for candidate in (parts, parts[:3]):
            if kind := detect_token_type([_decode_base64(part) for part in candidate]):
                yield Span(
                    kind, match.start(), match.start() + len(".".join(candidate))
                )
                break


def _blocks(lines: list[re.Match]) -> Iterator[list[re.Match]]:
    """Group wrapped lines into blocks of equal width, each with an optional shorter last line."""
    block: list[re.Match] = []
    for line in lines:
        if block and not len(line[1]) <= len(block[-1][1]) == len(block[0][1]):
            yield block
            block = []
        block.append(line)
    yield block


def _find_block_spans(lines: list[re.Match]) -> list[Span]:
    """Find secrets by decoding the lines as one block, falling back to one line at a time.

    The block is tried with and without its last line, which may be an unrelated word. Only one
    candidate is searched recursively, so the cost stays linear at any encoding depth.
    """
    is_padded = sum(len(line[1]) for line in lines) % 4 == 0
    candidates = (
        [lines, lines[:-1]] if is_padded or len(lines) > 2 else [lines[:-1], lines]
    )
    for candidate in filter(None, candidates):
        data = _decode_hex_or_base64("".join(line[1] for line in candidate))
        if len(data) >= _MIN_KEY_BYTES and (
            (kind := detect_key_type(data)) or _is_valid_utf8(data)
        ):
            kind = kind or next(
                (span.kind for span in _find_validated_spans(data.decode())), None
            )
            return (
                [Span(kind, candidate[0].start(1), candidate[-1].end(1))]
                if kind
                else []
            )
    return (
        [span for line in lines for span in _find_block_spans([line])]
        if len(lines) > 1
        else []
    )


def _is_valid_utf8(data: bytes) -> bool:
    return data.isascii() or data.decode(errors="replace").encode() == data


def _decode_hex_or_base64(encoded: str) -> bytes:
    hex_match = _HEX_DIGITS.fullmatch(encoded)
    return bytes.fromhex(hex_match[1]) if hex_match else _decode_base64(encoded)


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. An invalid length returns empty bytes."""
    encoded = encoded.rstrip("=")
    return b"" if len(encoded) % 4 == 1 else base64.urlsafe_b64decode(encoded + "==")


def _map_candidate_texts(
    texts: pa.Array, func: Callable[[str], object], result_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to texts that pass the prefilter, returning null for the rest."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _CANDIDATE_PATTERN), texts, None
    )
    return pa.array(
        [text and func(text) for text in candidates.to_pylist()], result_type
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each span in ``text``."""
    spans_schema = "array<struct<kind: string, start: int, end: int>>"
    secret_spans = map_values(
        docs.sparkSession,
        sanitize_text(),
        lambda texts: _map_candidate_texts(
            texts, spans_in, pa.list_(_SPAN_TYPE)
        ).fill_null([]),
        spans_schema,
    )
    return docs.withColumn("secrets", secret_spans)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, keeping any name it was assigned to.

    Null texts and texts without secrets are unchanged.
    """

    def redact_text(text: str) -> str | None:
        spans = spans_in(text, with_names=False)
        return redact_spans(text, spans, placeholder) if spans else None

    redacted = map_values(
        docs.sparkSession,
        sanitize_text(),
        lambda texts: _map_candidate_texts(texts, redact_text, pa.string()),
        "string",
    )
    return docs.withColumn("text", coalesce(redacted, "text"))
