"""Tests that large batches look up stored documents without shuffling the whole log."""

from __future__ import annotations

import pytest

from boughline.plans.streams import enrich_stream_job
from boughline.sources import batch_tables
from boughline.sources.batch_tables import CompactingLog, LookupKeys
from tests.naive import EXPECTED
from tests.naive.tables import Tables
from tests.support import (
    assert_rows_equal,
    make_node_message,
    product,
    collect_rows,
    collect_shuffle_metrics,
    write_tables,
)


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(batch_tables, "LOOKUP_KEYS", 0)


def test_prefilter_keeps_all_matching_rows_without_shuffling_documents(spark, tmp_path):
    log = CompactingLog(spark, str(tmp_path), "key bigint, doc string", key="key")
    log.append(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key", "'text' AS doc"), 0
    )
    filtered_df = log.read_sieved(
        1, LookupKeys(spark.range(3000).selectExpr("int(nullif(id, 0)) AS key"))
    )
    assert not any(
        "doc" in columns for columns, *_ in collect_shuffle_metrics(filtered_df)
    )
    keys = [key for key, _ in collect_rows(filtered_df)]
    assert set(keys) >= {None, *range(1, 3000)} and len(keys) < 3030


def test_prefilter_false_positives_do_not_affect_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "SIEVE_BITS", 1)
    nodes = [
        make_node_message(1, "a"),
        make_node_message(4, "x"),
        make_node_message(5, "c", "b"),
        make_node_message(7, "b", "a"),
    ]
    products = [
        product(2, "p", ["a", "c"]),
        product(3, "q", ["none", None]),
        product(6, "r", ["x"]),
    ]
    data_dir = write_tables(
        tmp_path,
        node_messages=nodes,
        product_messages=[*products, product(8, "s", ["b"])],
    )
    expected = EXPECTED["enrich_stream_job"](Tables(data_dir))
    assert_rows_equal(
        [row[:-1] for row in collect_rows(enrich_stream_job(spark, data_dir))],
        [row[:-1] for row in expected],
    )
