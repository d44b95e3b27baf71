"""Tests for incremental batch tables: retried and incomplete writes, time travel and compaction."""

from __future__ import annotations

import shutil
from random import Random

import pytest

from boughline.sources import batch_tables
from boughline.sources.batch_tables import (
    BatchLog,
    CompactingLog,
    MergeTable,
    SummaryTable,
    list_superseded_folders,
)
from tests.support import assert_rows_equal, make_df, count_scanned_rows

SCHEMA = "key int, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, SCHEMA)


def list_entry_names(directory):
    return sorted(path.name for path in directory.iterdir())


def test_batch_log_appends_idempotently_and_ignores_uncommitted_batches(
    spark, tmp_path, rows
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(rows((1, 1)), 0)
    log.append(rows((2, 2)), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows_equal(log.read(), [(1, 1)])

    assert_rows_equal(log.append(rows((9, 9)), 0), [(1, 1)])
    log.append(rows((2, 2), (3, 3)), 1)
    assert_rows_equal(log.read(), [(1, 1), (2, 2), (3, 3)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(1, 1, 0), (2, 2, 1), (3, 3, 1)]
    )


def test_compacting_log_preserves_rows_and_limits_folder_count(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 3)
    log = CompactingLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(0, 30, 2):
        log.append(rows((batch_id, 0)), batch_id)
        assert_rows_equal(
            log.read(before=batch_id),
            [(prior_batch_id, 0) for prior_batch_id in range(0, batch_id, 2)],
        )
    assert len(list_entry_names(tmp_path)) < 10


def test_merge_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 3)
    rng, expected = Random(2), {None: -1, 0: -1, 1: -1}
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(rows(*expected.items()))
    for batch_id in range(6):
        deleted_key, *upserted_keys = rng.sample([None, *range(5)], 3)
        table.merge(
            rows(*((key, batch_id) for key in upserted_keys)),
            batch_id,
            delete=rows((deleted_key, 0)),
        )
        assert_rows_equal(table.read(before=batch_id), expected.items())
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, batch_id)
    assert_rows_equal(table.read(), expected.items())
    lookup_keys_df = rows(
        (deleted_key, 0), (upserted_keys[0], 0), (upserted_keys[0], 0)
    ).select("key")
    assert_rows_equal(
        table.read(matching=lookup_keys_df), [(upserted_keys[0], batch_id)]
    )


def test_merge_on_read_prunes_unused_columns(spark, tmp_path, rows, capsys):
    table = MergeTable(spark, str(tmp_path), f"{SCHEMA}, payload string", ["key"])
    for batch_id in range(2):
        table.merge(rows((1, batch_id)).selectExpr("*", "'large' AS payload"), batch_id)
    table.read(matching=rows((1, 0)).select("key")).select("value").explain("formatted")
    assert "payload" not in capsys.readouterr().out


def test_compaction_retains_folders_from_previous_runs(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    MergeTable(spark, str(tmp_path), SCHEMA, ["key"]).merge(rows((0, 0)), 0)
    resumed_table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (1, 2, 3, 4):
        resumed_table.merge(rows((batch_id, 0)), batch_id)
    assert "batch=0" in list_entry_names(
        tmp_path
    ) and "batch=1" not in list_entry_names(tmp_path)


def test_superseded_folders_are_listed_and_safe_to_delete(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    path = str(tmp_path / "tables/nested")
    for batch_id in range(7):
        MergeTable(spark, path, SCHEMA, ["key"]).merge(
            rows((batch_id % 4, batch_id)), batch_id
        )
    for folder in list_superseded_folders(spark, str(tmp_path)):
        shutil.rmtree(folder)
    assert len(list_entry_names(tmp_path / "tables/nested")) <= 3
    table = MergeTable(spark, path, SCHEMA, ["key"])
    assert_rows_equal(table.read(), [(0, 4), (1, 5), (2, 6), (3, 3)])
    assert_rows_equal(table.read(before=6), [(0, 4), (1, 5), (2, 2), (3, 3)])


def test_compaction_rewrites_recent_changes_but_not_base_data(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 3)
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(rows(*((key, -1) for key in range(100))))
    for batch_id in range(6):
        table.merge(
            rows((batch_id, batch_id)), batch_id, delete=rows((50 + batch_id, 0))
        )
    assert spark.read.parquet(str(tmp_path / "compacted=4_1")).count() == 6
    assert table.read().count() == 94


@pytest.mark.parametrize("most_keys", [0, 100])
def test_lookup_returns_same_rows_above_and_below_key_threshold(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr(batch_tables, "LOOKUP_KEYS", most_keys)
    monkeypatch.setattr(batch_tables, "BUCKETS", 2)
    stored_rows = [
        (key, number)
        for key in (None, "", "null", "it's", "\\", "é")
        for number in (None, 1)
    ]
    log = CompactingLog(spark, str(tmp_path), "key string, number int", key="key")
    log.append(make_df(spark, stored_rows, "key string, number int"), 0)
    assert_rows_equal(
        log.read(
            matching=make_df(spark, stored_rows[::3] * 2, "key string, number int")
        ),
        stored_rows[::3],
    )


@pytest.mark.parametrize("kind", ["log", "table"])
def test_small_lookup_scans_only_matching_buckets(spark, tmp_path, rows, kind):
    history_df = spark.range(600_000, numPartitions=1).selectExpr(
        "int(id) AS key", "id AS value"
    )
    if kind == "log":
        table = CompactingLog(spark, str(tmp_path), SCHEMA, key="key")
        table.append(history_df, 0)
    else:
        table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.seed(history_df)
        table.merge(rows((1, 1)), 0)
    lookup_keys_df = rows((7, 0), (400_000, 0), (7, 0)).select("key")
    assert_rows_equal(table.read(matching=lookup_keys_df), [(7, 7), (400_000, 400_000)])
    assert 0 < count_scanned_rows(table.read(matching=lookup_keys_df)) < 60_000


def test_summary_table_adds_batches_idempotently_and_writes_only_affected_keys(
    spark, tmp_path, rows
):
    table = SummaryTable(spark, str(tmp_path), SCHEMA, ["key"], value="sum(value)")
    table.add(rows((1, 1), (1, 2), (2, 5)), 0)
    for _ in range(2):
        assert_rows_equal(table.add(rows((1, 10), (3, 1)), 1), [(1, 13), (3, 1)])
    assert_rows_equal(table.read(), [(1, 13), (2, 5), (3, 1)])
