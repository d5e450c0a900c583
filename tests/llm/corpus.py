"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from larder.sources.small_tables import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key document node count matches record whole given removed spans a.b _salt".split()
)

# Null, empty and whitespace-only text, a null ID, and special characters.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, None),
    (None, "a row without an id"),
    (-5, "Ünï CODE 😀 \x00 zero width\x85 \\ ${x} 'q'"),
]


def generate_text(seed: object, word_count: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
        | {"tags": expr("map('a', 1)")}
    )


def assert_columns_passed_through(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.tags == {"a": 1} for row in rows)
