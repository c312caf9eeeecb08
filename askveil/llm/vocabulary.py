"""Read and parse tokenizer files in the JSON format of the ``tokenizers`` library."""

import json
import os
from itertools import product
from pathlib import Path
from typing import NamedTuple

DEFAULT_FILE = "byte_bpe_50k.json"

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_BYTE_TO_CHAR = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def bytes_to_unicode(data: bytes) -> str:
    """Map each byte to the character that represents it in a byte-level vocabulary."""
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def is_plain_byte_bpe(definition: str) -> bool:
    """Check for a lossless byte-level BPE with standard pre-tokenization and no extra options."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(option) for token in added_tokens for option in _TOKEN_OPTIONS
        )
        and all(token["special"] for token in added_tokens)
        and not any(
            _can_overlap(a["content"], b["content"])
            for a, b in product(added_tokens, added_tokens)
        )
    )


def _can_overlap(left: str, right: str) -> bool:
    suffixes = (left[start:] for start in range(1, len(left)))
    return (left != right and right in left) or any(map(right.startswith, suffixes))


class ByteVocabulary(NamedTuple):
    """The tokens and merges of a byte-level BPE.

    Attributes:
        tokens: Token bytes, indexed by token id; empty for unused ids.
        byte_ids: The token id of each single byte.
        merges: The left, right and merged token ids of each merge rule, in priority order.
        special_ids: Special tokens, which are matched before pre-tokenization, and their ids.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def parse(cls, definition: str) -> "ByteVocabulary":
        """Parse tokenizer JSON, raising ``ValueError`` if it is not a plain byte-level BPE."""
        if not is_plain_byte_bpe(definition):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        merge_rules = config["model"]["merges"]
        special_ids = {
            t["content"].encode(): t["id"] for t in config.get("added_tokens", [])
        }
        id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
        for token_text, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    _CHAR_TO_BYTE[char] for char in token_text
                )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule for rule in merge_rules
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [vocab[char] for char in _BYTE_TO_CHAR],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            special_ids,
        )
