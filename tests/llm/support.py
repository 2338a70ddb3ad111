"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from keymend.llm.queries import SQL_FOLDER
from keymend.queries.definitions import load_definitions
from tests.support import create_df

DEFINITIONS = load_definitions([SQL_FOLDER])
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "count",
    "row",
    "key",
    "words",
    "size",
    "text_key",
    "text_sha256",
    "part",
    "a.b",
)
VERY_LONG_TEXT = " ".join(f"long{i % 9973} word{i % 7919}" for i in range(120_000))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", list(rows))
    )
