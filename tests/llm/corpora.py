"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.toolkit.frames import create_local_dataframe

SYLLABLES = "ka lo mi ne ru sa ti vo ze pha dré gü ño bel cor dun".split()
SHORT_WORDS = "a an the of to in is it on at".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "...",
    "one",
    "\x00",
    "日本語 テキスト 🙂",
    "İ ẞ É x",
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return documents_with_ids(spark, enumerate(texts))


def documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_placeholder_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Generate words that mimic natural language: common short words among rarer long ones."""
    return [
        (
            rng.choice(SHORT_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(length)
    ]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
