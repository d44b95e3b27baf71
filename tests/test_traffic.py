"""Tests that traffic aggregation bounds the share of users processed by each task."""

from __future__ import annotations

from pyspark.sql import functions as F

from boughline.clicks import traffic
from tests.support import assert_rows_equal, collect_rows, collect_shuffle_metrics


def test_cube_scales_tasks_with_cell_count_and_avoids_shuffling_users_per_subtotal(
    spark, monkeypatch
):
    monkeypatch.setattr(traffic, "CELLS_PER_TASK", 100)
    dimensions = {"user_country": 2, "network_name": 3, "website": 5}
    column_exprs = (
        f"string(id % {cardinality}) AS {name}"
        for name, cardinality in {**dimensions, "user_id": 701}.items()
    )
    clicks_df = spark.range(2000).selectExpr(
        *column_exprs, "int(id - 50) AS time_spent"
    )
    user_shuffles = [
        metrics
        for columns, *metrics in collect_shuffle_metrics(
            traffic.build_traffic_cube(clicks_df)
        )
        if "user_id" in columns
    ]
    num_rows, num_tasks = max(user_shuffles)
    assert num_rows <= 2 * 2000 and num_tasks >= 20
    expected_df = clicks_df.cube(*dimensions).agg(
        F.count("*"), F.count_distinct("user_id"), F.sum("time_spent")
    )
    assert_rows_equal(traffic.build_traffic_cube(clicks_df), collect_rows(expected_df))
