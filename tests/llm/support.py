"""Synthetic edge-case texts and small DataFrames for tests."""

import random
import re
from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from askveil.llm.vocabulary import read_definition
from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "one",
    "It's 12 o'clock, and we'll  see.\n\n\tDon't  ",
    "Ärger ÄRGER İstanbul ſtraße 中文 😀\N{ZERO WIDTH JOINER}😀\N{NO-BREAK SPACE}x",
    "nul\0in the middle\x1c\x85",
    "a<|endoftext|>'s  <|endoftext|><|endoftext",
    "again again again again again again again again again again again again",
]

_FRAGMENTS = (
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "l",
        "d",
        "a",
        "the",
        "The",
        "1",
        "23",
        "!",
        "--",
        "<|",
        "|>",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\x1c",
        "\0",
    ),
    *("é", "中", "😀", "٣", "<|endoftext|>"),
)


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random texts that exercise the boundaries between character classes."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def split_special_tokens() -> list[str]:
    """Return every split of a special token across three texts. The middle text may be empty."""
    token = "<|endoftext|>"
    split_points = combinations_with_replacement(range(len(token) + 1), 2)
    return [
        text
        for a, b in split_points
        for text in (f"ends {token[:a]}", token[a:b], f"{token[b:]} on")
    ]


def generate_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_definition())


def get_reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids
