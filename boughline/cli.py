"""Command-line interface: one subcommand per job, and ``query`` for the named queries."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from boughline.jobs.click_counts import count_clicks, merge_click_load
from boughline.jobs.enrich import enrich_topics
from boughline.jobs.node_merge import merge_nodes
from boughline.plans import named_queries
from boughline.scratch import scratch_scope
from boughline.session import build_session
from boughline.sources.batch_tables import list_superseded_folders
from boughline.sources.brokers import KafkaBroker, TopicOffsets
from boughline.sources.tables import (
    CLICK_LINE_SCHEMA,
    SCHEMAS,
    read_folder,
    replace_table,
    stream_folder,
)
from boughline.sources.topics import NODES, read_topic, stream_topics
from boughline.streaming.alerts import PendingAlertJob
from boughline.streaming.archive import ArchiveJob
from boughline.streaming.click_counts import (
    ClickCountJob,
    WatermarkedCountJob,
    SlidingCountJob,
    ProcessingTimeCountJob,
)
from boughline.streaming.click_files import count_click_files
from boughline.streaming.click_reports import ClickReportJob
from boughline.streaming.click_state import ClickDedupJob, VisitJob
from boughline.streaming.enrich import ChangelogJob, EnrichJob
from boughline.streaming.job import StreamJob
from boughline.streaming.live import LiveEnrichJob, TopicNames
from boughline.streaming.node_state import CurrentTreeJob, ExpiringLatestJob
from boughline.streaming.product_state import (
    ParentCountJob,
    ProductUpsertJob,
    StaticEnrichJob,
)
from boughline.streaming.resolve import ResolveJob

StreamRunner = Callable[[StreamJob, DataFrame], None]

TOPIC_JOBS = {
    "stream-enrich": EnrichJob,
    "stream-changelog": ChangelogJob,
    "stream-resolve": ResolveJob,
    "stream-alerts": PendingAlertJob,
    "stream-latest-nodes": ExpiringLatestJob,
    "stream-tree": CurrentTreeJob,
    "stream-products": ProductUpsertJob,
    "stream-parent-counts": ParentCountJob,
    "stream-static-enrich": StaticEnrichJob,
    "stream-archive": ArchiveJob,
}
CLICK_JOBS = {
    "stream-counts": ClickCountJob,
    "stream-sliding-counts": SlidingCountJob,
    "stream-closing-counts": WatermarkedCountJob,
    "stream-wall-clock-counts": ProcessingTimeCountJob,
    "stream-reports": ClickReportJob,
    "stream-dedup": ClickDedupJob,
    "stream-visits": VisitJob,
}

# A subcommand exposes each of these options if its job has a parameter of the same name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "strict": {
        "action": "store_true",
        "help": "fail on invalid input instead of setting it aside",
    },
    "country": {"help": "the exact user_country to keep"},
    "window_seconds": {"type": int, "help": "the length of a window"},
    "slide_seconds": {
        "type": int,
        "help": "the time between the starts of two windows",
    },
    "lateness_seconds": {
        "type": int,
        "help": "how long a window stays open after its end",
    },
    "gap_seconds": {"type": int, "help": "the longest pause within a visit"},
    "limit_seconds": {
        "type": int,
        "help": "the wait after which a record raises an alert",
    },
    "lifetime_seconds": {
        "type": int,
        "help": "how long an entry lives after its last write",
    },
    "bytes_per_batch": {
        "type": int,
        "help": "the input size beyond which files wait for a later batch",
    },
    "stored_nodes": {"required": True, "help": "the stored node table to start from"},
    "stored_products": {
        "required": True,
        "help": "the stored product table to start from",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and remove its scratch tables afterwards."""
    arguments = vars(_build_parser().parse_args(argv))
    handler = arguments.pop("run")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        handler(spark, **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boughline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        for parameter in inspect.signature(job).parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
        if inspect.isclass(job):
            add_termination_flag = partial(
                subparser.add_argument, action="store_const", dest="ending"
            )
            add_termination_flag(
                "--once",
                const=job.drain,
                help="stop when the present input is processed",
            )
            if job is WatermarkedCountJob:
                add_termination_flag(
                    "--finish",
                    const=job.finish,
                    help="the log has ended: process the rest and close all windows",
                )
        return subparser

    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="the folder below which the query writes its files, or else its rows",
    )

    add_command(
        "enrich", enrich_topics, enrich_topics, "nodes_path", "products_path", "output"
    )
    add_command("count-clicks", count_clicks, count_clicks, "lines_path", "output")
    add_command(
        "count-click-files",
        count_click_files,
        count_click_files,
        "files_path",
        "output",
    )
    add_command("merge-nodes", merge_nodes, _merge_nodes, "nodes_path", "table_path")
    add_command(
        "merge-clicks", merge_click_load, _merge_clicks, "lines_path", "summary_path"
    ).add_argument("load_no", type=int)

    for jobs, source in (
        (TOPIC_JOBS, stream_topics),
        (CLICK_JOBS, partial(stream_folder, schema=CLICK_LINE_SCHEMA)),
    ):
        for name, job in jobs.items():
            subparser = add_command(
                name,
                job,
                partial(_run_file_stream, job, source),
                "input_path",
                "output",
                "checkpoint",
            )
            subparser.add_argument("--bytes-per-batch", **_OPTIONS["bytes_per_batch"])
    live_parser = add_command(
        "stream-enrich-live",
        LiveEnrichJob,
        _run_live_stream,
        "servers",
        "output",
        "checkpoint",
    )
    live_parser.add_argument(
        "--topics",
        nargs=3,
        metavar=("NODES", "PRODUCTS", "PUBLISHED"),
        help="the broker's topic names",
    )
    live_parser.add_argument(
        "--positions",
        type=json.loads,
        help='where the first run begins, as {"topic": {"0": offset}}',
    )
    live_parser.add_argument(
        "--broker-option",
        action="append",
        dest="broker_options",
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka connector, such as kafka.group.id or maxOffsetsPerTrigger; may be repeated",
    )
    add_command(
        "superseded", _list_superseded_folders, _list_superseded_folders, "path"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _list_superseded_folders(spark: SparkSession, path: str) -> None:
    """List the folders under a job's checkpoint or output path that no run will read again.

    A run cleans up only what it wrote itself, so scheduled runs leave these behind. They are safe to delete.
    """
    for folder in list_superseded_folders(spark, path):
        print(folder)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory; show its first rows if no output path is given."""
    query = named_queries()[name]
    if output is None:
        query(spark, data_dir).show()
    elif "output" in inspect.signature(query).parameters:
        query(spark, data_dir, output)
    else:
        replace_table(query(spark, data_dir), f"{output}/{name}")


def _merge_nodes(
    spark: SparkSession, nodes_path: str, table_path: str, stored_nodes: str
) -> None:
    stored_nodes_df = read_folder(spark, stored_nodes, SCHEMAS["stored_nodes"])
    merge_nodes(stored_nodes_df, read_topic(spark, nodes_path, NODES), table_path)


def _merge_clicks(
    spark: SparkSession, lines_path: str, summary_path: str, load_no: int
) -> None:
    merge_click_load(
        read_folder(spark, lines_path, CLICK_LINE_SCHEMA), load_no, summary_path
    )


def _run_file_stream(
    job: Callable[..., StreamJob],
    source: Callable[..., DataFrame],
    spark: SparkSession,
    input_path: str,
    bytes_per_batch: int | None = None,
    ending: StreamRunner | None = None,
    **arguments: Any,
) -> None:
    tables = {
        name: read_folder(spark, path, SCHEMAS[name])
        for name, path in arguments.items()
        if name in SCHEMAS
    }
    _run_job(
        job(spark, **(arguments | tables)),
        source(spark, input_path, bytes_per_batch=bytes_per_batch),
        ending,
    )


def _run_live_stream(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] = (),
    positions: TopicOffsets | None = None,
    broker_options: Sequence[tuple[str, str]] = (),
    ending: StreamRunner | None = None,
    **arguments: Any,
) -> None:
    broker = KafkaBroker(servers, dict(broker_options))
    job = LiveEnrichJob(spark, broker=broker, topics=TopicNames(*topics), **arguments)
    _run_job(job, job.subscribe(positions), ending)


def _run_job(job: StreamJob, stream: DataFrame, ending: StreamRunner | None) -> None:
    if ending:
        ending(job, stream)
    else:
        job.start(stream).awaitTermination()
