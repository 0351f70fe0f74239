"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import query_duckdb, make_df

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)

# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "row",
    "rows",
    "count",
    "keeper",
    "kept",
    "simhash",
    "component",
    "seeds",
    "matches",
    "n_words",
    "score",
    "pool",
    "ids",
    "fingerprint",
    "_extra_0",
    "a.b",
    "c`d",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (None, "a row without an id"),
    (None, None),
    (904, "twice the same " + generate_text(904, 40)),
    (904, "twice the same " + generate_text(904, 40)),
    (905, "one id"),
    (905, "two texts"),
    (-906, "ÄÖ İ ß \U0001f600 e\u0301 no\u00a0break \x00 \u2581 漢字"),
    (907, generate_text(907, 30_000)),
    (908, "x" * 5_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence[object]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that test name collisions and quoting, each holding its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert Counter(map(repr, actual.to_pylist())) == Counter(
        map(repr, expected.to_pylist())
    )
