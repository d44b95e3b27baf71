"""Synthetic text, edge-case documents and helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.sources.tables import table_path
from tests.support import assert_rows_equal, make_df

SYLLABLES = [
    "ba",
    "ren",
    "to",
    "mi",
    "ska",
    "lu",
    "vé",
    "don",
    "pe",
    "ga",
    "ni",
    "wor",
    "shu",
    "el",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "identity group stays count score label digest content fingerprint length offset words at ids key".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Return sentences of random synthetic words, in which short words tend to repeat."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


LONG_TEXT = generate_prose(0, 60_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (5, "WORD"),
    (6, "Éa \U0001f9f6 ß İ"),
    (7, "éa \U0001f9f6 ß İ"),
    (8, LONG_TEXT),
    (9, "x" * 30_000),
    *[(10, generate_prose(1, 40))] * 3,
    (11, generate_prose(2, 40)),
    (11, generate_prose(3, 40)),
    (None, generate_prose(2, 40)),
    (None, generate_prose(4, 40)),
    (None, None),
    (-(2**63), "no\u00a0break\x1cand\x00nul"),
    (2**63 - 1, generate_prose(5, 3)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and extra columns (some null) that collide with internal names."""
    extra_columns = {
        name: F.lit(name if i % 2 else None).cast("string")
        for i, name in enumerate(CONFLICTING_COLUMNS)
    }
    return make_df(spark, rows, "doc_id bigint, text string").withColumns(extra_columns)


def assert_filtered_docs(
    filtered_docs: DataFrame, docs: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter returned exactly the expected ids and texts, with all other columns unchanged."""
    assert filtered_docs.dtypes == docs.dtypes
    extra_values = [
        name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    assert_rows_equal(filtered_docs, [(*row, *extra_values) for row in expected])


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def query_rows(data_dir: str, table: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
    )
    return connection.sql(statement).fetchall()


def ids_to_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
