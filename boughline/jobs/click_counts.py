"""Batch jobs that count clicks: an idempotent windowed count and an incrementally loaded summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.clicks.parse import (
    DEFAULT_COUNTRY,
    format_click_line,
    filter_invalid_lines,
    parse_clicks,
    filter_valid_clicks,
)
from boughline.clicks.traffic import MINUTE_KEY, summarize_by_minute
from boughline.clicks.windows import WINDOW_SECONDS, count_clicks_per_window
from boughline.concurrency import run_concurrently
from boughline.jobs.screening import validate_lines
from boughline.scratch import scratch_scope
from boughline.sources.batch_tables import BatchLog, SummaryTable
from boughline.sources.tables import CLICK_LINE_SCHEMA, read_folder, replace_table
from boughline.sources.text import format_tuple_line, write_lines


def count_clicks(
    spark: SparkSession,
    lines_path: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
    window_seconds: int = WINDOW_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Write a country's clicks and their counts per window and website as text, and return the counts.

    Under ``output``, text is written to ``clicks`` and ``counts``, windowed counts to the ``windows``
    table, and invalid lines to ``quarantine``, overwriting any previous run. With ``strict``, an
    invalid line fails the job before anything is overwritten.
    """
    with scratch_scope(spark):
        parsed_lines = validate_lines(
            read_folder(spark, lines_path, CLICK_LINE_SCHEMA), country, strict
        )
        clicks = filter_valid_clicks(parsed_lines)
        counts, *_ = run_concurrently(
            spark,
            lambda: replace_table(
                count_clicks_per_window(clicks, window_seconds), f"{output}/windows"
            ),
            lambda: write_lines(clicks, format_click_line(), f"{output}/clicks"),
            lambda: replace_table(
                filter_invalid_lines(parsed_lines), f"{output}/quarantine"
            ),
        )
    counts = counts.withColumn("out_line", format_tuple_line("website", "clicks"))
    write_lines(counts, "out_line", f"{output}/counts")
    return counts


def merge_click_load(lines: DataFrame, load_no: int, summary_path: str) -> DataFrame:
    """Merge an incremental load of log lines into the per-minute summary table, and return the summary.

    Loads are numbered sequentially from 0 and fingerprinted by the range and count of their line ids.
    Replaying a load is a no-op; skipping a number or reusing it for different lines raises ``ValueError``.
    Late-arriving lines update their event-time minute; only the minutes affected by the load are rewritten.
    """
    summary = SummaryTable(
        lines.sparkSession,
        summary_path,
        "minute_start timestamp, user_country string, website string,"
        " clicks bigint, total_time bigint, last_click_at timestamp",
        MINUTE_KEY,
        clicks="sum(clicks)",
        total_time="sum(total_time)",
        last_click_at="max(last_click_at)",
    )
    next_load_no = summary.next_batch()
    if not 0 <= load_no <= next_load_no:
        raise ValueError(
            f"The next load of {summary_path} is number {next_load_no}, not {load_no}."
        )
    _register_load(lines, load_no, f"{summary_path}/_loads")
    if load_no == next_load_no:
        with scratch_scope(lines.sparkSession):
            summary.add(summarize_by_minute(parse_clicks(lines)), load_no)
    return summary.read()


def _register_load(lines: DataFrame, load_no: int, path: str) -> None:
    load_log = BatchLog(
        lines.sparkSession, path, "first_id bigint, last_id bigint, lines bigint"
    )
    fingerprint = lines.selectExpr(
        "min(line_id) AS first_id", "max(line_id) AS last_id", "count(*) AS lines"
    )
    registered = load_log.append(fingerprint, load_no).first().asDict()
    incoming = fingerprint.first().asDict()
    if registered != incoming:
        raise ValueError(
            f"Load {load_no} was {registered}, not {incoming}. New lines need a new number."
        )
