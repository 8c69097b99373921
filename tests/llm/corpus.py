"""Builders for small test corpora, and reference implementations for validating the operators."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size words start node kept draw origin target text_key nearest spans findings fingerprint
    epochs _key_hash""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random synthetic words, almost all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit-{mark}-{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], SCHEMA
    ).coalesce(3)
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate and an ID with two texts."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n", "en", None),
        (9004, random_text(9004, 60_000), "en", "books"),
        (9005, random_text(9005, 30), "en", "web"),
        (9005, random_text(9005, 30), "en", "web"),
        (9006, random_text(9006, 20), "en", "web"),
        (9006, random_text(9007, 25), "en", "books"),
        (None, random_text(9008, 15), None, None),
        (-3, "Ünïcode ÉCOLE 😀 école naïve İstanbul", "fr", "web"),
    ]


def sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_on_whitespace(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
