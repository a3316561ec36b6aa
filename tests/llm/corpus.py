"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key value name rows count position length score spans items words result node digest size "
    "shard bucket label kept offset found"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "--- *** ---",
    "a",
    "Ünïcödé ÀÉ straße İ \N{KELVIN SIGN} 漢字 😀😀 e\u0301 \u0301x ΟΔΟΣ",
    "it's  two   spaces \n\n and\xa0  hard\u2003  ones\u3000\n too ",
    "a <|endoftext|> inside<|endoftext|>\x00 1,234.5\r\n",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def prose(seed: int, num_words: int) -> str:
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(5000), k=num_words)
    )


def create_documents_df(spark, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return add_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, text string")
    )


def create_pages_df(spark, rows) -> DataFrame:
    return add_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "page_id bigint, url string, html string"
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case and very long texts, null IDs, and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(-1, 40_000)], first_id))
    duplicate_row = (first_id - 1, prose(-2001, 30))
    null_id_rows = [(None, prose(-2002, 30)), (None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, prose(-2003, 30)),
        *null_id_rows,
    ]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
