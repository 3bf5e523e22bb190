"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "_result _doc_id _text_hash _keep_bitmap _copies _number row id text_hash key".split()

# Tokenizer edge cases: contractions, decomposed accents, special tokens, unusual whitespace and rare scripts.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\0",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ),
    *(
        "a",
        "e",
        "r",
        "l",
        "ve",
        "the",
        "ing",
        "'",
        "'s",
        "'re",
        "'ll",
        "1",
        "²",
        "!",
        "...",
        "=",
    ),
    *(
        "É",
        "é",
        "İ",
        "Σ",
        "ß",
        "\N{ANGSTROM SIGN}",
        "\N{DEVANAGARI LETTER QA}",
        "日本",
        "😀",
        "ก",
    ),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ),
    *(
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>", "<s>", "</w>", "▁"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words whose word 5-grams are unlikely to occur in any other text."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghi", k=rng.randint(2, 12))) for _ in range(count)
    ]


def fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns whose names collide with the operators' internal columns and ``output_columns``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns], lit("mine"))
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
