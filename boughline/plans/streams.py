"""Queries that replay the stored topics or click log through a streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boughline.plans.inputs import InputTables, job_folders
from boughline.sources.replay import FileReplay
from boughline.sources.tables import CLICK_LINE_SCHEMA, stream_folder
from boughline.sources.topics import stream_topics
from boughline.streaming.alerts import PendingAlertJob
from boughline.streaming.archive import ArchiveJob
from boughline.streaming.click_counts import (
    ClickCountJob,
    WatermarkedCountJob,
    SlidingCountJob,
    ProcessingTimeCountJob,
)
from boughline.streaming.click_reports import ClickReportJob
from boughline.streaming.click_state import ClickDedupJob, VisitJob
from boughline.streaming.enrich import ChangelogJob, EnrichJob
from boughline.streaming.job import StreamJob
from boughline.streaming.node_state import CurrentTreeJob, ExpiringLatestJob
from boughline.streaming.product_state import (
    ParentCountJob,
    ProductUpsertJob,
    StaticEnrichJob,
)
from boughline.streaming.resolve import ResolveJob


def enrich_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: publish each product once per parent, and republish when that parent resolves later."""
    return _run_job(
        EnrichJob(spark, *job_folders(spark, output)),
        _topics(InputTables(spark, data_dir).messages()),
    )


def enrich_restart_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job with a mid-stream restart, then restart it again with no new input."""
    job_factory = partial(EnrichJob, spark, *job_folders(spark, output))
    source = _topics(InputTables(spark, data_dir).messages())
    _run_with_restart(job_factory, source)
    idle_job = job_factory()
    idle_job.drain(source.stream)
    return idle_job.result()


def topic_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive both raw topics continuously so they can be replayed after broker retention expires."""
    archive = _run_job(
        ArchiveJob(spark, *job_folders(spark, output)),
        _topics(InputTables(spark, data_dir).messages()),
    )
    return archive.selectExpr(
        "topic",
        "seq",
        "topic_partition",
        "topic_offset",
        "sent_at",
        "length(msg_value) AS value_bytes",
    )


def stream_resolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve the node topic continuously, emitting pending subtrees when their parent arrives."""
    return _run_job(
        ResolveJob(spark, *job_folders(spark, output)),
        _topics(InputTables(spark, data_dir).node_messages()),
    )


def stream_left_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the left join of the two topics, retracting an unmatched row when its node arrives."""
    return _run_job(
        ChangelogJob(spark, *job_folders(spark, output)),
        _topics(InputTables(spark, data_dir).messages()),
    )


def stream_pending_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each node record that has no path to a root for more than an hour."""
    job = PendingAlertJob(spark, *job_folders(spark, output))
    return _run_job(job, _topics(InputTables(spark, data_dir).node_messages()))


def stream_latest_ttl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward all node records and keep the latest per ID, with a TTL of one day from its write time."""
    job = ExpiringLatestJob(spark, *job_folders(spark, output))
    return _run_job(job, _topics(InputTables(spark, data_dir).node_messages()))


def stream_current_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain every node's current ancestry, starting from the stored forest."""
    inputs = InputTables(spark, data_dir)
    job = CurrentTreeJob(spark, *job_folders(spark, output), inputs.stored_nodes())
    return _run_job(job, _topics(inputs.node_messages()))


def stream_product_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert product topic records into a copy of the stored products, with a mid-stream restart."""
    inputs = InputTables(spark, data_dir)
    job_factory = partial(
        ProductUpsertJob, spark, *job_folders(spark, output), inputs.stored_products()
    )
    products = _run_with_restart(job_factory, _topics(inputs.product_messages()))
    parent_count_expr = "coalesce(array_size(parent_ids), 0) AS parent_count"
    return products.selectExpr(
        "product_id", parent_count_expr, "doc", "written_at", "last_seq"
    )


def stream_static_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the product topic through a stream-static join with the stored forest."""
    inputs = InputTables(spark, data_dir)
    job = StaticEnrichJob(spark, *job_folders(spark, output), inputs.stored_nodes())
    return _run_job(job, _topics(inputs.product_messages()))


def stream_node_product_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running product count per parent, decrementing it when a product no longer lists that parent."""
    job = ParentCountJob(spark, *job_folders(spark, output))
    return _run_job(job, _topics(InputTables(spark, data_dir).product_messages()))


def click_count_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count US clicks per website and 10-second window, with a mid-stream restart."""
    job_factory = partial(ClickCountJob, spark, *job_folders(spark, output))
    return _run_with_restart(job_factory, _build_click_source(spark, data_dir))


def stream_tumbling_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count US clicks per website in 10-second processing-time windows; only the totals are deterministic."""
    return _run_job(
        ProcessingTimeCountJob(spark, *job_folders(spark, output)),
        _build_click_source(spark, data_dir),
    )


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count US clicks per website in one-minute windows that slide every 10 seconds."""
    return _run_job(
        SlidingCountJob(spark, *job_folders(spark, output)),
        _build_click_source(spark, data_dir),
    )


def stream_counts_late_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count US clicks per window with a two-minute watermark to bound state, writing each window once."""
    job = WatermarkedCountJob(spark, *job_folders(spark, output))
    source = _build_click_source(spark, data_dir)
    _run_job(job, source)
    job.finish(source.stream)
    return job.result()


def stream_click_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain all five windowed US reports from one stream: clicks, busiest, quietest, users and mean time."""
    return _run_job(
        ClickReportJob(spark, *job_folders(spark, output)),
        _build_click_source(spark, data_dir),
    )


def stream_click_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered log lines so each click is written exactly once, even across a restart."""
    job_factory = partial(ClickDedupJob, spark, *job_folders(spark, output))
    return _run_with_restart(job_factory, _build_click_source(spark, data_dir))


def stream_site_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize US clicks into visits per user and website, merging visits that a late click connects."""
    return _run_job(
        VisitJob(spark, *job_folders(spark, output)),
        _build_click_source(spark, data_dir),
    )


class _ReplaySource(NamedTuple):
    replay: FileReplay
    stream: DataFrame


def _topics(messages: DataFrame) -> _ReplaySource:
    replay = FileReplay(messages, "seq", partition_by=["topic"])
    return _ReplaySource(replay, stream_topics(messages.sparkSession, replay.inbox))


def _build_click_source(spark: SparkSession, data_dir: str) -> _ReplaySource:
    replay = FileReplay(InputTables(spark, data_dir).click_lines(), "line_id")
    return _ReplaySource(replay, stream_folder(spark, replay.inbox, CLICK_LINE_SCHEMA))


def _run_job(job: StreamJob, source: _ReplaySource) -> DataFrame:
    source.replay.feed(job.start(source.stream, every="0 seconds"))
    return job.result()


def _run_with_restart(
    job_factory: Callable[[], StreamJob], source: _ReplaySource
) -> DataFrame:
    """Process the first batch with one job instance, then the rest with a new one restored from persisted state."""
    source.replay.deliver_next()
    job_factory().drain(source.stream)
    return _run_job(job_factory(), source)
