"""Tests for the storage location and cleanup of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from boughline.concurrency import run_concurrently
from boughline.scratch import (
    materialize,
    materialize_with_range,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import assert_rows_equal, timestamp_at, make_df


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert get_table_folder(materialize(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_checkpoint_dir("local[2]")
    get_checkpoint_root(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_scope_cleans_up_only_its_own_tables_even_on_error(spark):
    with scratch_scope(spark):
        outer_dir = get_table_folder(materialize(spark.range(3)))
        with pytest.raises(KeyError), scratch_scope(spark):
            inner_dir = get_table_folder(materialize(spark.range(3)))
            raise KeyError
        assert outer_dir.exists() and not inner_dir.exists()
    assert not outer_dir.exists()


def test_concurrent_steps_share_scope_and_finish_before_error_is_raised(spark):
    table_dirs = []
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: table_dirs.append(get_table_folder(materialize(spark.range(3)))),
        )
    assert len(table_dirs) == 1 and not table_dirs[0].exists()


def test_timestamp_range_filter_has_microsecond_precision(spark):
    timestamps = [(timestamp_at(seconds),) for seconds in (0, 1e-6, 5.000001, 5.000002)]
    _, in_range = materialize_with_range(
        make_df(spark, timestamps[1:3], "time timestamp"), "time"
    )
    assert_rows_equal(
        make_df(spark, timestamps, "time timestamp").filter(in_range), timestamps[1:3]
    )
