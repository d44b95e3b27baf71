"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from math import isclose
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boughline.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 4, 23, 50, tzinfo=UTC)
JSON_COLUMNS = {"message", "nested_doc", "parent_doc"}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def message(
    seq: int, value: dict | str | bytes | None, seconds: float | None = None
) -> tuple:
    """Build a topic row, deriving its partition, offset and (unless ``seconds`` is given) timestamp from ``seq``."""
    serialized = json.dumps(value) if isinstance(value, dict) else value
    value_bytes = serialized.encode() if isinstance(serialized, str) else serialized
    return (
        seq,
        seq % 3,
        7 + 2 * seq,
        timestamp_at(seq if seconds is None else seconds),
        None,
        value_bytes,
    )


def make_node_message(
    seq: int,
    node_id: object,
    parent_id: object = None,
    seconds: float | None = None,
    **payload: object,
) -> tuple:
    return message(seq, {"id": node_id, "parentId": parent_id, **payload}, seconds)


def product(
    seq: int, product_id: object, parent_ids: object, **payload: object
) -> tuple:
    return message(seq, {"id": product_id, "parentIds": parent_ids, **payload})


def make_click_line(
    line_id: int,
    seconds: float,
    user: str = "u",
    site: str = "w",
    country: str = "US",
    time: int = 1,
) -> tuple:
    return (
        line_id,
        "front.log",
        timestamp_at(seconds),
        f"{user},net,192.0.2.1,{country},{site},{time}",
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all Spark text part files under ``output_dir``."""
    return sorted(
        line
        for path in output_dir.rglob("part-*")
        for line in path.read_text("utf-8").splitlines()
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows with UTC timestamps, parsing JSON columns so that comparisons ignore their formatting."""

    def normalize_value(column: str, value: object) -> object:
        return (
            json.loads(value, parse_float=Decimal)
            if column in JSON_COLUMNS and value is not None
            else value
        )

    return [
        tuple(normalize_value(*item) for item in row.items())
        for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal, within a small floating-point tolerance."""

    def sort_key(row: tuple) -> list[tuple[bool, str]]:
        return [
            (value is None, str(value))
            for value in row
            if not isinstance(value, float | dict)
        ]

    def values_match(a: object, b: object) -> bool:
        return (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable, *parameters: str
) -> Iterator[Callable]:
    """Submit ``run`` to a thread pool with the ``parameters`` of every selected test that uses this fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently makes the suite
    several times faster. The yielded function returns the result for one test case, or raises its exception.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in parameters)
        for item in dependent_tests
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {case: pool.submit(run, *case) for case in cases}
    try:
        yield lambda *case: futures[case].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int, int]]:
    """Run a query and return the column names, row count and partition count of each shuffle."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes.extend(map(node.children().apply, range(node.children().size())))
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
            node.numPartitions(),
        )
        for node in plan_nodes
        if node.nodeName() == "Exchange"
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
