"""Tests that the CLI forwards paths and options to the jobs."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from boughline.cli import main
from boughline.sources.brokers import KafkaBroker
from boughline.sources.tables import CLICK_LINE_SCHEMA, MESSAGE_SCHEMA, table_path
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    make_click_line,
    read_output_lines,
    make_node_message,
    product,
    write_tables,
)

LINES = [
    make_click_line(1, 0, country="NZ"),
    make_click_line(2, 30, country="NZ"),
    make_click_line(3, 0),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    nodes = [("a", None, "{}", timestamp_at(0))]
    return write_tables(
        tmp_path / "data",
        click_lines=LINES,
        stored_nodes=nodes,
        node_messages=[make_node_message(1, "b", "a")],
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def write_inbox(input_dir, rows, schema):
    input_dir.mkdir(parents=True)
    pq.write_table(make_arrow_table(rows, schema), input_dir / "rows.parquet")
    return input_dir


def test_query_prints_or_saves_result(spark, data_dir, output, capsys):
    main(["query", "click_filter", data_dir])
    assert "192.0.2.1" in capsys.readouterr().out
    main(["query", "hierarchy_resolve", data_dir, "--output", output])
    assert_rows_equal(
        spark.read.parquet(f"{output}/hierarchy_resolve"), [("a", None, "a", 0, "a")]
    )


def test_query_overwrites_only_its_own_output(data_dir, tmp_path):
    for _ in range(2):
        main(["query", "text_sink", data_dir, "--output", str(tmp_path)])
    assert read_output_lines(tmp_path / "us_clicks") == ["(u,net,192.0.2.1,US,w,1)"]
    assert (tmp_path / "data").exists()


def test_count_clicks_applies_country_and_window_options(data_dir, tmp_path, output):
    main(
        [
            "count-clicks",
            table_path(data_dir, "click_lines"),
            output,
            "--country",
            "NZ",
            "--window-seconds",
            "60",
        ]
    )
    assert read_output_lines(tmp_path / "out/counts") == ["(w,2)"]


def test_merge_commands_use_given_table_paths(spark, data_dir, output):
    stored_nodes_path = table_path(data_dir, "stored_nodes")
    main(
        [
            "merge-nodes",
            table_path(data_dir, "node_messages"),
            f"{output}/nodes",
            "--stored-nodes",
            stored_nodes_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/nodes").select("node_id", "action"),
        [("a", "kept"), ("b", "inserted")],
    )
    main(
        ["merge-clicks", table_path(data_dir, "click_lines"), f"{output}/minutes", "0"]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/minutes").select("user_country", "clicks"),
        [("NZ", 2), ("US", 1)],
    )


def test_stream_counts_applies_options(spark, tmp_path, output):
    input_dir = write_inbox(tmp_path / "in", LINES, CLICK_LINE_SCHEMA)
    main(
        [
            "stream-counts",
            str(input_dir),
            output,
            f"{tmp_path}/state",
            "--once",
            "--strict",
            "--country",
            "NZ",
        ]
    )
    assert len(read_output_lines(tmp_path / "out/clicks")) == 2


def test_finish_flag_closes_open_windows(spark, tmp_path, output):
    input_dir = write_inbox(tmp_path / "in", LINES, CLICK_LINE_SCHEMA)
    main(
        [
            "stream-closing-counts",
            str(input_dir),
            output,
            f"{tmp_path}/state",
            "--finish",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/counts"), [(timestamp_at(0), "w", 1)]
    )


def test_stream_static_enrich_uses_stored_nodes(spark, data_dir, tmp_path, output):
    input_dir = write_inbox(
        tmp_path / "in/topic=products", [product(1, "p", ["a"])], MESSAGE_SCHEMA
    ).parent
    stored_nodes_path = table_path(data_dir, "stored_nodes")
    main(
        [
            "stream-static-enrich",
            str(input_dir),
            output,
            f"{tmp_path}/state",
            "--once",
            "--stored-nodes",
            stored_nodes_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/links").select("product_id", "lineage"),
        [("p", "a")],
    )


def test_broker_options_are_forwarded_to_connector(spark, tmp_path, output):
    broker_args = [
        "--broker-option",
        "kafka.group.id=enrich",
        "--broker-option",
        "kafka.sasl.jaas.config=a=b",
    ]
    with patch.object(
        KafkaBroker, "subscribe", autospec=True, side_effect=ConnectionError
    ) as mock_subscribe:
        with pytest.raises(ConnectionError):
            main(
                [
                    "stream-enrich-live",
                    "broker.example:9092",
                    output,
                    f"{tmp_path}/state",
                    *broker_args,
                ]
            )
    broker, _, topics, offsets = mock_subscribe.call_args.args
    expected_options = {"kafka.group.id": "enrich", "kafka.sasl.jaas.config": "a=b"}
    assert expected_options.items() <= broker.source_options(topics, offsets).items()


def test_superseded_command_lists_folders_without_deleting_them(
    spark, tmp_path, capsys
):
    for folder_name in ("batch=0", "compacted=0_1", "batch=1"):
        (tmp_path / "tables" / folder_name).mkdir(parents=True)
        (tmp_path / "tables" / folder_name / "_SUCCESS").touch()
    main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.split() == [f"{tmp_path}/tables/batch=0"]
    assert (tmp_path / "tables/batch=0").exists()


def test_unsupported_job_option_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["stream-dedup", "in", "out", "state", "--country", "NZ"])
    assert "unrecognized arguments" in capsys.readouterr().err
