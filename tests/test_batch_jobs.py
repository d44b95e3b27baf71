"""Tests for batch job outputs, reruns and strict mode."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from boughline.errors import InvalidInputError
from boughline.jobs.click_counts import count_clicks, merge_click_load
from boughline.jobs.enrich import enrich_topics
from boughline.plans.clicks import (
    avg_time_per_site,
    bottom_site,
    click_parse,
    clicks_per_site,
    top_site,
    users_per_site,
)
from boughline.plans.enrichment import published_latest
from boughline.plans.hierarchy import (
    hierarchy_daily_snapshots,
    hierarchy_lineage,
    node_upsert,
)
from boughline.plans.models import learn_user_segments
from boughline.plans.products import product_parents_document
from boughline.plans.topics import message_quarantine
from boughline.sources.tables import CLICK_LINE_SCHEMA, table_path
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    timestamp_at,
    make_click_line,
    make_df,
    read_output_lines,
    message,
    make_node_message,
    product,
    collect_rows,
    write_tables,
)

# Synthetic invalid input: a truncated message and a line with too few fields.
MALFORMED_MESSAGE = message(99, "{x")
MALFORMED_LINE = (99, "front.log", timestamp_at(0), "too,few")


def run_enrichment(spark, base_dir, strict=False, **tables):
    data_dir = write_tables(base_dir / "in", **tables)
    topic_paths = table_path(data_dir, "node_messages"), table_path(
        data_dir, "product_messages"
    )
    return enrich_topics(spark, *topic_paths, str(base_dir / "out"), strict)


def test_enrichment_overwrites_output_with_one_unkeyed_message_per_parent(
    spark, tmp_path
):
    run_enrichment(spark, tmp_path, product_messages=[product(1, "earlier run", ["x"])])
    run_enrichment(
        spark,
        tmp_path,
        node_messages=[
            make_node_message(1, "saws", "tools"),
            make_node_message(2, "tools"),
            make_node_message(3, "sale"),
            MALFORMED_MESSAGE,
        ],
        product_messages=[
            product(0, "fretsaw", ["saws", "sale", "gone"]),
            product(4, "unlisted", []),
        ],
    )
    published_df = spark.read.parquet(str(tmp_path / "out/published"))
    published_rows = collect_rows(
        published_df.orderBy("pos").select("msg_key", "msg_value")
    )
    expected_parents = [
        {
            "id": "saws",
            "parentId": "tools",
            "parent": {"id": "tools", "parentId": None},
        },
        {"id": "sale", "parentId": None},
        None,
    ]
    assert [(key, json.loads(value)) for key, value in published_rows] == [
        (
            None,
            {"id": "fretsaw", "parentIds": ["saws", "sale", "gone"], "parents": parent},
        )
        for parent in expected_parents
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        quarantine_df.select("topic", "reason", "msg_value"),
        [("nodes", "not_object", b"{x")],
    )


def test_strict_mode_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="not_object"):
        run_enrichment(
            spark,
            tmp_path,
            strict=True,
            node_messages=[make_node_message(1, "a"), MALFORMED_MESSAGE],
            click_lines=[MALFORMED_LINE],
        )
    with pytest.raises(InvalidInputError, match="few_fields"):
        count_clicks(
            spark,
            table_path(str(tmp_path / "in"), "click_lines"),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_count_clicks_writes_clicks_and_counts_for_given_country_and_window(
    spark, tmp_path
):
    padded_line = (3, "front.log", timestamp_at(59.9), "v,net,ip,NZ,w,+007,extra")
    lines = [
        make_click_line(1, 0),
        make_click_line(2, 9.999),
        padded_line,
        make_click_line(4, 10),
        make_click_line(5, 60, country="NZ", site=""),
        MALFORMED_LINE,
    ]
    input_path = table_path(write_tables(tmp_path, click_lines=lines), "click_lines")
    output_dir = tmp_path / "out"
    count_clicks(spark, input_path, str(output_dir))
    assert read_output_lines(output_dir / "counts") == ["(w,1)", "(w,2)"]

    counts_df = count_clicks(
        spark, input_path, str(output_dir), country="NZ", window_seconds=60
    )
    assert_rows_equal(
        counts_df,
        [(timestamp_at(0), "w", 1, "(w,1)"), (timestamp_at(60), "", 1, "(,1)")],
    )
    assert read_output_lines(output_dir / "clicks") == [
        "(u,net,192.0.2.1,NZ,,1)",
        "(v,net,ip,NZ,w,7)",
    ]
    assert read_output_lines(output_dir / "counts") == ["(,1)", "(w,1)"]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "quarantine")),
        [(*MALFORMED_LINE, "few_fields")],
    )


def test_scan_pushes_down_country_filter_and_prunes_columns(spark, data_dirs, capsys):
    clicks_per_site(spark, data_dirs["odd"]).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "StringContains(raw_line,,US,)" in plan
        and "ReadSchema: struct<logged_at:timestamp,raw_line:string>" in plan
    )


@pytest.mark.parametrize(
    ("report", "lines"),
    [
        (avg_time_per_site, ["w,2,3,1.5", "x,1,1,1.0"]),
        (top_site, ["w,2"]),
        (bottom_site, ["x,1"]),
        (users_per_site, ["w,1", "x,1"]),
    ],
)
def test_window_report_writes_text_output(spark, tmp_path, report, lines):
    clicks = [
        make_click_line(1, 1),
        make_click_line(2, 2, time=2),
        make_click_line(3, 3, site="x"),
    ]
    report(spark, write_tables(tmp_path, click_lines=clicks), f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == [
        f"({BASE_TIME.timestamp():.0f},{line})" for line in lines
    ]


def test_serving_table_contains_latest_published_message(spark, tmp_path):
    nodes = [
        make_node_message(1, "a", name="old"),
        make_node_message(4, "a", name="new"),
    ]
    products = [product(n, "p", ["a"], n=n) for n in (2, 3)]
    published_latest(
        spark,
        write_tables(tmp_path, node_messages=nodes, product_messages=products),
        f"{tmp_path}/out",
    )
    expected_message = {
        "id": "p",
        "parentIds": ["a"],
        "n": 3,
        "parents": {"id": "a", "parentId": None, "name": "new"},
    }
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/latest_messages").select("message")
    ) == [(expected_message,)]


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    # Synthetic messages: one with invalid UTF-8 and one with a null value.
    data_dir = write_tables(
        tmp_path,
        node_messages=[message(1, b"\xff\x00{")],
        product_messages=[message(2, None)],
    )
    message_quarantine(spark, data_dir, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/invalid_messages")
    assert_rows_equal(
        quarantine_df.select("seq", "msg_value"), [(1, b"\xff\x00{"), (2, None)]
    )


def test_user_segments_are_written_with_size_and_centroid(spark, tmp_path):
    clicks = [
        make_click_line(i, 0, user=f"u{i}", time=100 * (i // 2)) for i in range(4)
    ]
    learn_user_segments(
        spark, write_tables(tmp_path, click_lines=clicks), f"{tmp_path}/out"
    )
    centroids_df = (
        spark.read.parquet(f"{tmp_path}/out/segments").drop("segment").orderBy("tempo")
    )
    assert collect_rows(centroids_df) == [
        (2, 0.0, 0.0, pytest.approx(-1)),
        (2, 0.0, 0.0, pytest.approx(1)),
    ]


def test_query_with_output_path_leaves_no_temp_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())
    lineage_df = hierarchy_lineage(
        spark,
        write_tables(tmp_path, node_messages=[make_node_message(1, "a")]),
        f"{tmp_path}/out",
    )
    assert set(checkpoint_dir.iterdir()) <= initial_entries and lineage_df.count() == 1


def test_click_parse_overwrites_only_affected_hourly_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    click_parse(
        spark,
        write_tables(
            tmp_path / "first",
            click_lines=[make_click_line(1, 599), make_click_line(2, 600)],
        ),
        str(output_dir),
    )
    clicks_df = click_parse(
        spark,
        write_tables(tmp_path / "second", click_lines=[make_click_line(3, 601)]),
        str(output_dir),
    )
    assert_rows_equal(clicks_df.select("line_id"), [(1,), (3,)])
    assert sorted(
        "/".join(path.parts[-2:]) for path in output_dir.glob("typed_clicks/*/*")
    ) == [
        "click_date=2025-03-04/click_hour=23",
        "click_date=2025-03-05/click_hour=0",
    ]


def test_snapshots_are_partitioned_by_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        node_messages=[
            make_node_message(1, "a"),
            make_node_message(2, "b", "a", seconds=3 * 86400),
        ],
    )
    hierarchy_daily_snapshots(spark, data_dir, f"{tmp_path}/out")
    partitions = sorted(path.name for path in tmp_path.glob("out/snapshots/*=*"))
    assert partitions == ["snapshot_date=2025-03-04", "snapshot_date=2025-03-07"]


def test_click_load_merges_late_data_idempotently_and_validates_load_number(
    spark, tmp_path
):
    first_df, late_df = (
        make_df(spark, lines, CLICK_LINE_SCHEMA)
        for lines in (
            [make_click_line(1, 30)],
            [make_click_line(2, 70), make_click_line(3, 5)],
        )
    )
    for load_no, lines_df in ((0, first_df), (1, late_df), (1, late_df), (0, first_df)):
        summary_df = merge_click_load(lines_df, load_no, str(tmp_path))
    assert_rows_equal(
        summary_df,
        [
            (timestamp_at(0), "US", "w", 2, 2, timestamp_at(30)),
            (timestamp_at(60), "US", "w", 1, 1, timestamp_at(70)),
        ],
    )
    with pytest.raises(ValueError, match="number 2, not 3"):
        merge_click_load(late_df, 3, str(tmp_path))
    with pytest.raises(ValueError, match="New lines need a new number"):
        merge_click_load(first_df.union(late_df), 0, str(tmp_path))


def test_node_upsert_ignores_duplicate_and_stale_messages(spark, tmp_path):
    def run_upsert(run_name, *messages):
        stored_nodes = [
            ("a", None, "{}", timestamp_at(0)),
            ("b", "a", "{}", timestamp_at(0)),
        ]
        data_dir = write_tables(
            tmp_path / run_name, stored_nodes=stored_nodes, node_messages=messages
        )
        return node_upsert(spark, data_dir, f"{tmp_path}/table").select(
            "node_id", "parent_id", "last_seq", "action"
        )

    common_rows = [("a", None, None, "kept"), ("b", None, 5, "updated")]
    for run_name in ("first", "again"):
        assert_rows_equal(
            run_upsert(
                run_name, make_node_message(5, "b"), make_node_message(6, "c", "a")
            ),
            [*common_rows, ("c", "a", 6, "inserted")],
        )
    assert_rows_equal(
        run_upsert(
            "later", make_node_message(4, "b", "old"), make_node_message(7, "c", "b")
        ),
        [*common_rows, ("c", "b", 7, "inserted")],
    )


def test_multiline_search_documents_are_written_as_json_lines(spark, tmp_path):
    nodes = [("a", None, '{\r\n"x": "1\\n2"}', timestamp_at(0))]
    products = [("p", ["a"], '{"y":\n3}', timestamp_at(0))]
    data_dir = write_tables(tmp_path, stored_nodes=nodes, stored_products=products)
    product_parents_document(spark, data_dir, f"{tmp_path}/out")
    assert [json.loads(line) for line in read_output_lines(tmp_path / "out")] == [
        {"y": 3, "parents": [{"x": "1\n2"}]}
    ]
