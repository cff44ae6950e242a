"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.queries import DOCUMENTS
from tillwise.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "\x00",
    "Grüße, 世界! 🙂 ΟΔΟΣ İ\u00a0e\u0301",
    "x" * 100_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "doc",
    "kept",
    "score",
    "spans",
    "size",
    "copies",
    "component",
    "numbers",
    "bucket",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with generated ones."""
    words = text.split()
    new_words = generate_text(seed + 10**6, n_edits).split()
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits), new_words
    ):
        words[position] = word
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    sources: Sequence | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. By default, ids are sequential from 0."""
    rows = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    records = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    return create_local_df(spark, records, DOCUMENTS.schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for every name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def write_test_tables(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``output_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def read_column_by_id(input_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
