"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ÉCOLE école STRASSE İstanbul",
    "no\xa0break\u2003space\x1c\x85 and\x00nul",
    "it's 12,345.6 they'll  pay\n\n\n  soon ",
    "漢字とかな 🙂🙂 é",
    "a<|endoftext|>b <|endoftext|><|endoftext|>",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = "id identity _identity copy digest row node score n_tokens matches keep_id kept toxic group host labels".split()


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns that collide with the operators' internal names."""
    return table(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("own"))
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert {
        value for row in df.select(*CLASHING_COLUMNS).collect() for value in row
    } <= {"own"}


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words from consonants only, to avoid real words."""
    return [
        "".join("bcdfghjklm"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
