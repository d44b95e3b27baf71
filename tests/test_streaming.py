"""Tests for streaming jobs: output between micro-batches, recovery after restarts and side outputs."""

from __future__ import annotations

import json
import time
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boughline.plans.inputs import InputTables
from boughline.sources import batch_tables
from boughline.sources.brokers import (
    RECORD_SCHEMA,
    FolderBroker,
    KafkaBroker,
    assign_sequence_numbers,
)
from boughline.sources.replay import FileReplay
from boughline.sources.tables import CLICK_LINE_SCHEMA, MESSAGE_SCHEMA, stream_folder
from boughline.sources.topics import stream_topics
from boughline.streaming import resolve
from boughline.streaming.alerts import PendingAlertJob
from boughline.streaming.click_counts import (
    ClickCountJob,
    WatermarkedCountJob,
    ProcessingTimeCountJob,
)
from boughline.streaming.click_files import count_click_files
from boughline.streaming.click_state import ClickDedupJob, VisitJob
from boughline.streaming.enrich import ChangelogJob, EnrichJob
from boughline.streaming.live import LiveEnrichJob, TopicNames
from boughline.streaming.node_state import CurrentTreeJob, ExpiringLatestJob
from boughline.streaming.resolve import ResolveJob
from tests.naive import EXPECTED
from tests.naive.tables import Tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    make_click_line,
    make_df,
    read_output_lines,
    message,
    make_node_message,
    product,
    collect_rows,
    run_ahead,
    write_tables,
)

HOUR = 3600


class StreamJobHarness:
    """Writes input files and processes them with a new job instance each time, so every step simulates a restart."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "in"
        self.output = base_dir / "out"
        self.checkpoint = base_dir / "state"
        self.inbox.mkdir()

    def drop(self, rows, schema, subdir="."):
        if rows:
            (self.inbox / subdir).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, schema),
                self.inbox / subdir / f"{uuid.uuid4()}.parquet",
            )

    def job(self, job_class, **options):
        return job_class(self.spark, str(self.output), str(self.checkpoint), **options)

    def send(self, job_class, nodes=(), products=(), **options):
        self.drop(nodes, MESSAGE_SCHEMA, "topic=nodes")
        self.drop(products, MESSAGE_SCHEMA, "topic=products")
        job = self.job(job_class, **options)
        job.drain(stream_topics(self.spark, str(self.inbox)))
        return job

    def lines(self):
        return stream_folder(self.spark, str(self.inbox), CLICK_LINE_SCHEMA)

    def ship(self, job_class, *lines):
        self.drop(lines, CLICK_LINE_SCHEMA)
        job = self.job(job_class)
        job.drain(self.lines())
        return job


@pytest.fixture
def harness(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


def test_pending_nodes_ancestors_and_links_persist_across_restarts(harness):
    # The third message is intentionally truncated.
    job = harness.send(
        EnrichJob,
        [make_node_message(1, "a"), make_node_message(2, "c", "b"), message(3, "{x")],
        [product(4, "p", ["c"])],
    )
    assert_rows_equal(job.result().select("product_id", "lineage"), [("p", None)])
    harness.send(EnrichJob, products=[product(5, "q", ["a"])])
    harness.send(EnrichJob, [make_node_message(6, "b", "a")])
    files_before_restart = sorted(harness.output.rglob("*"))

    job = harness.send(EnrichJob)
    assert sorted(harness.output.rglob("*")) == files_before_restart
    assert_rows_equal(
        job.result().select("product_id", "lineage"),
        [("p", None), ("q", "a"), ("p", "a > b > c")],
    )
    assert_rows_equal(
        job.resolved.read().select("resolved_seq", "path"),
        [(1, ["a"]), (6, ["a", "b"]), (6, ["a", "b", "c"])],
    )
    assert_rows_equal(
        job.quarantine.read().select("reason", "msg_value"), [("not_object", b"{x")]
    )


INCREMENTAL_JOBS = {
    "enrich_stream_job": EnrichJob,
    "stream_left_join": ChangelogJob,
    "stream_resolve": ResolveJob,
    "stream_pending_alerts": PendingAlertJob,
    "stream_current_tree": CurrentTreeJob,
}
# Batches of "id" or "id>parent" nodes: simple inserts, a short and a long pending branch, a cycle, and reparenting.
INCREMENTAL_BATCHES = [
    "a c>b d>c 2>1 3>2 4>3 5>4 6>5 7>6 x>y y>x",
    "e>a o>gone",
    "b>e",
    "1>d x",
    "c>y a",
]


@pytest.fixture(scope="module")
def trickled(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("trickle")
    node_specs = [
        (100 * n + 2 * i, spec)
        for n, batch in enumerate(INCREMENTAL_BATCHES)
        for i, spec in enumerate(batch.split())
    ]
    nodes = [
        make_node_message(seq, *spec.split(">"), seconds=20 * seq)
        for seq, spec in node_specs
    ]
    products = [
        product(100 * n + 1, f"p{n}", ["a", "d", "7", None])
        for n in range(len(INCREMENTAL_BATCHES))
    ]
    data_dir = write_tables(
        base_dir / "in", node_messages=nodes, product_messages=products
    )
    inputs = InputTables(spark, data_dir)

    def run_job(name):
        extra_args = [inputs.stored_nodes()] if name == "stream_current_tree" else []
        job = INCREMENTAL_JOBS[name](
            spark, f"{base_dir}/{name}/out", f"{base_dir}/{name}/state", *extra_args
        )
        job.prepare()
        for batch_id in range(len(INCREMENTAL_BATCHES)):
            job.process(inputs.messages().filter(f"seq div 100 = {batch_id}"), batch_id)
        return collect_rows(job.result()), EXPECTED[name](Tables(data_dir))

    with run_ahead(request, run_job, "name") as get_result:
        yield get_result


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_small_batches_using_key_lookups_match_single_batch_result(trickled, name):
    assert_rows_equal(*trickled(name))


def test_batch_retries_only_its_pending_descendants(harness, monkeypatch):
    harness.send(
        ResolveJob,
        [
            *(make_node_message(seq, f"o{seq}", "gone") for seq in range(50)),
            make_node_message(50, "c", "b"),
        ],
    )
    input_counts = []
    original_resolve = resolve.resolve_versions
    monkeypatch.setattr(
        resolve,
        "resolve_versions",
        lambda df: input_counts.append(df.count()) or original_resolve(df),
    )
    assert_rows_equal(
        harness.send(ResolveJob, [make_node_message(51, "b")])
        .result()
        .select("lineage"),
        [("b",), ("b > c",)],
    )
    assert input_counts == [2]


@pytest.mark.parametrize(
    "job_class", [ResolveJob, ChangelogJob, PendingAlertJob, ExpiringLatestJob]
)
def test_rejects_batch_with_out_of_order_seq(harness, job_class):
    harness.send(job_class, [make_node_message(1, "a"), make_node_message(30, "a")])
    with pytest.raises(
        StreamingQueryException, match="it has seq 10, but 30 came before"
    ):
        harness.send(job_class, [make_node_message(10, "b", "a")])


def test_strict_mode_fails_on_invalid_input(harness):
    with pytest.raises(StreamingQueryException, match="no_id"):
        harness.send(
            EnrichJob,
            [make_node_message(1, None)],
            [product(2, "p", ["a"])],
            strict=True,
        )
    assert not harness.output.exists()


def test_rejects_file_outside_topic_partition(harness):
    harness.drop([make_node_message(1, "a")], MESSAGE_SCHEMA)
    with pytest.raises(StreamingQueryException, match="lies in no folder"):
        harness.send(ExpiringLatestJob)


def test_rejects_output_dir_from_different_checkpoint(harness, tmp_path):
    harness.ship(ClickDedupJob, make_click_line(1, 0))
    harness.checkpoint = tmp_path / "other"
    with pytest.raises(FileExistsError):
        harness.ship(ClickDedupJob)


def test_alert_is_emitted_after_one_hour_and_again_only_on_resolution(harness, spark):
    harness.send(
        PendingAlertJob,
        [
            make_node_message(1, "late", "parent", seconds=0),
            make_node_message(2, "tick", seconds=HOUR),
        ],
    )
    for seq, node_id in ((3, "tick"), (4, "tick"), (5, "parent")):
        harness.send(
            PendingAlertJob, [make_node_message(seq, node_id, seconds=HOUR + seq)]
        )
    alerts_df = spark.read.parquet(str(harness.output / "alerts"))
    assert_rows_equal(
        alerts_df.select("batch", "node_id", "resolved_seq"),
        [(1, "late", None), (3, "late", 5)],
    )


def test_entries_expire_one_day_after_last_write_and_reappear_on_upsert(harness):
    harness.send(
        ExpiringLatestJob,
        [
            make_node_message(1, "a", seconds=0),
            make_node_message(2, "b", seconds=0),
            make_node_message(3, "a", seconds=20 * HOUR),
        ],
    )
    job = harness.send(
        ExpiringLatestJob, [make_node_message(4, "c", seconds=24 * HOUR)]
    )
    assert_rows_equal(job.result().select("node_id", "seq"), [("a", 3), ("c", 4)])
    job = harness.send(
        ExpiringLatestJob,
        [make_node_message(5, "b", seconds=HOUR), make_node_message(6, "c", seconds=0)],
    )
    assert_rows_equal(job.result().select("node_id", "seq"), [("a", 3), ("b", 5)])
    assert_rows_equal(job.records.read().select("seq"), [(seq,) for seq in range(1, 7)])


def test_compaction_evicts_expired_documents_from_state(harness, spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    for seq, hours in enumerate([0, 20, 30]):
        harness.send(
            ExpiringLatestJob, [make_node_message(seq, f"n{seq}", seconds=hours * HOUR)]
        )
    assert_rows_equal(
        spark.read.parquet(f"{harness.checkpoint}/tables/entries/compacted=1_1").select(
            "node_id"
        ),
        [("n1",)],
    )


def test_pre_epoch_clicks_are_not_dropped_as_late(harness):
    event_times = [-(10**10), -(10**10) + 9, -2 * 10**9, 0]
    job = harness.ship(
        WatermarkedCountJob,
        *(
            make_click_line(line_id, seconds)
            for line_id, seconds in enumerate(event_times)
        ),
    )
    job.finish(harness.lines())
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(event_times[0]), "w", 2),
            (timestamp_at(event_times[2]), "w", 1),
            (timestamp_at(0), "w", 1),
        ],
    )


def test_processing_time_windows_use_wall_clock(harness):
    # Skip the first ten seconds of a minute, when one-minute and ten-second windows would have the same start.
    time.sleep(max(10 - time.time() % 60, 0))
    start_time = time.time()
    ((window_start, _, click_count),) = collect_rows(
        harness.ship(
            ProcessingTimeCountJob, make_click_line(1, 0), make_click_line(2, HOUR)
        ).result()
    )
    assert (
        click_count == 2
        and window_start.timestamp() % 10 == 0
        and start_time - 10 < window_start.timestamp() <= time.time()
    )


def test_files_over_batch_size_limit_are_deferred_to_next_batch(harness, spark):
    for line_id in range(2):
        harness.drop([make_click_line(line_id, 0)], CLICK_LINE_SCHEMA)
    harness.job(ClickDedupJob).drain(
        stream_folder(spark, str(harness.inbox), CLICK_LINE_SCHEMA, bytes_per_batch=1)
    )
    assert_rows_equal(
        spark.read.parquet(f"{harness.output}/clicks").select("batch"), [(0,), (1,)]
    )


def test_late_click_increments_stored_count_and_appears_once_per_output(harness):
    harness.ship(
        ClickCountJob,
        make_click_line(1, 0),
        make_click_line(2, HOUR, time=2),
        (3, "front.log", timestamp_at(0), None),
    )
    job = harness.ship(
        ClickCountJob,
        make_click_line(4, 9, time=3),
        make_click_line(5, 9, country="us"),
    )
    assert_rows_equal(
        job.result(), [(timestamp_at(0), "w", 2), (timestamp_at(HOUR), "w", 1)]
    )
    assert read_output_lines(harness.output / "clicks") == [
        f"(u,net,192.0.2.1,US,w,{time_spent})" for time_spent in (1, 2, 3)
    ]
    assert_rows_equal(job.quarantine.read().select("line_id", "reason"), [(3, "empty")])


def test_closed_window_is_emitted_once_and_evicted_from_state(harness, spark):
    job = harness.ship(
        WatermarkedCountJob,
        make_click_line(1, 0),
        make_click_line(2, 10),
        make_click_line(3, 139.999),
    )
    assert_rows_equal(job.result(), [(timestamp_at(0), "w", 1)])
    assert (
        spark.read.format("statestore").load(f"{harness.checkpoint}/progress").count()
        == 2
    )

    job = harness.ship(
        WatermarkedCountJob, make_click_line(4, 9), make_click_line(5, 19.999)
    )
    job.finish(harness.lines())
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(0), "w", 1),
            (timestamp_at(10), "w", 2),
            (timestamp_at(130), "w", 1),
        ],
    )


def test_late_click_merges_two_visits(harness):
    assert (
        harness.ship(VisitJob, make_click_line(1, 0), make_click_line(2, 120))
        .result()
        .count()
        == 2
    )
    assert_rows_equal(
        harness.ship(VisitJob, make_click_line(3, 60)).result(),
        [("u", "w", timestamp_at(0), timestamp_at(120), 3, 3)],
    )


def test_deduplicates_clicks_across_restarts(harness):
    harness.ship(
        ClickDedupJob,
        make_click_line(5, 0),
        make_click_line(5, 0),
        make_click_line(6, 99 * HOUR),
    )
    assert_rows_equal(
        harness.ship(ClickDedupJob, make_click_line(5, 0), make_click_line(4, 0))
        .result()
        .select("line_id"),
        [(4,), (5,), (6,)],
    )


def test_replay_delivers_ascending_ranges_as_separate_batches(spark, tmp_path):
    replay = FileReplay(spark.range(90), "id")
    batches = []
    writer = stream_folder(spark, replay.inbox, "id bigint").writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    replay.feed(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(sorted(collect_rows(batch_df)))
        ).start()
    )
    assert batches == [
        [(n,) for n in range(start, start + 30)] for start in (0, 30, 60)
    ]


def test_count_click_files_overwrites_previous_run(spark, tmp_path):
    input_dir = tmp_path / "files"
    empty_dir = tmp_path / "nothing"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    empty_dir.mkdir()
    (input_dir / "a.log").write_text(
        "u,n,ip,US,é,05\nu,n,ip,NZ,é,1\n\nu,n,ip,US,,1\n", encoding="utf-8"
    )
    (input_dir / "b.log").write_text("v,n,ip,US,é,2,extra\r\n", encoding="utf-8")
    for _ in range(2):
        result = count_click_files(
            spark, str(input_dir), str(output_dir), bytes_per_batch=1
        )
        assert_rows_equal(result.drop("count_lines"), [("é", 2, 2), ("", 1, 1)])
    assert read_output_lines(output_dir / "clicks") == [
        "(u,n,ip,US,,1)",
        "(u,n,ip,US,é,5)",
        "(v,n,ip,US,é,2)",
    ]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "quarantine")).select("log_name", "reason"),
        [("a.log", "empty")],
    )

    with pytest.raises(StreamingQueryException, match="a.log"):
        count_click_files(spark, str(input_dir), str(output_dir), strict=True)
    assert count_click_files(spark, str(empty_dir), str(output_dir)).isEmpty()


def test_count_click_files_writes_each_window_as_soon_as_it_closes(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for i in range(4):
        (tmp_path / f"files/{i}.log").write_text("u,n,ip,US,w,1\n")
    clock_times = iter([0, 9.9, 10, 25])
    output_snapshots = []

    def fake_clock():
        output_snapshots.append(read_output_lines(tmp_path / "out/counts"))
        return next(clock_times)

    result = count_click_files(
        spark,
        f"{tmp_path}/files",
        f"{tmp_path}/out",
        bytes_per_batch=1,
        clock=fake_clock,
    )
    assert output_snapshots == [[], [], [], ["(w,2)"]]
    assert_rows_equal(result, [("w", 4, 4, 3)])


def make_broker_record(topic, partition, offset, seconds, **payload):
    return (
        None,
        json.dumps(payload).encode(),
        topic,
        partition,
        offset,
        timestamp_at(seconds),
    )


def test_sequence_numbers_follow_timestamps_across_partitions_and_offsets_within_them(
    spark,
):
    positions = [
        ("nodes", 0, 7, 10),
        ("nodes", 0, 8, 1),
        ("nodes", 1, 3, 5),
        ("products", 0, 0, 10),
    ]
    records = [make_broker_record(*position) for position in positions]
    sequenced_df = assign_sequence_numbers(
        make_df(spark, records, RECORD_SCHEMA), first_seq=100
    )
    assert_rows_equal(
        sequenced_df.select("seq", "topic_offset"),
        [(100, 3), (101, 7), (102, 8), (103, 0)],
    )


def test_live_job_reads_from_starting_offsets_and_publishes_to_output_topic(
    harness, spark, tmp_path
):
    broker = FolderBroker(str(harness.inbox), f"{tmp_path}/outbox")
    topics = TopicNames("tree", "items", "enriched")
    consumed, unread = (
        make_broker_record("items", 0, offset, 0, id=offset, parentIds=["a"])
        for offset in (4, 5)
    )
    unsubscribed = make_broker_record("other", 0, 0, 0, id=0, parentIds=["a"])
    for records in (
        [consumed, unread, unsubscribed],
        [make_broker_record("tree", 0, 0, 0, id="a")],
    ):
        harness.drop(records, RECORD_SCHEMA)
        job = harness.job(LiveEnrichJob, broker=broker, topics=topics)
        job.drain(job.subscribe({"items": {0: 5}}))
    published_df = (
        spark.read.parquet(f"{tmp_path}/outbox/enriched")
        .selectExpr("string(value) AS message")
        .orderBy("message")
    )
    assert collect_rows(published_df) == [
        ({"id": 5, "parentIds": ["a"], "parents": parent},)
        for parent in (None, {"id": "a"})
    ]
    assert_rows_equal(
        job.result().select("product_seq", "node_seq"), [(1, None), (1, 2)]
    )


def test_kafka_source_options_include_topics_and_starting_offsets():
    broker = KafkaBroker("broker.example:9092", {"maxOffsetsPerTrigger": "5"})
    assert broker.source_options(["a"], {})["startingOffsets"] == "earliest"
    assert broker.source_options(["a", "b"], {"a": {0: 7}, "b": {0: 0}}) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "5",
        "subscribe": "a,b",
        "startingOffsets": '{"a": {"0": 7}, "b": {"0": 0}}',
    }
