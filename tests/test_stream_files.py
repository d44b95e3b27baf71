"""Tests for compression of the state that streaming jobs persist across restarts."""

from __future__ import annotations

import pyarrow.parquet as pq

from boughline.sources.batch_tables import BatchLog
from tests.support import assert_rows_equal


def test_new_batches_use_zstd_and_are_readable_with_existing_snappy_batches(
    spark, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "batch=0"), compression="snappy")
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(2, 4, numPartitions=1), 1)
    (parquet_file,) = (tmp_path / "batch=1").glob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert_rows_equal(log.read(), [(n,) for n in range(4)])
