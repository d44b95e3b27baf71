"""Batch queries on the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.clicks import (
    audiences,
    households,
    journeys,
    lateness,
    parse,
    sketches,
    subtrees,
    traffic,
    windows,
)
from boughline.functions.times import utc_date, utc_hour
from boughline.jobs.click_counts import count_clicks, merge_click_load
from boughline.plans.inputs import InputTables, output_folder, output_path
from boughline.scratch import materialize
from boughline.sources.replay import build_range_predicates
from boughline.sources.tables import replace_partitions, replace_table, table_path
from boughline.sources.text import read_lines, format_tuple_line, write_lines


def click_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid clicks as a typed table partitioned by UTC date and hour."""
    partition_columns = {
        "click_date": utc_date("logged_at"),
        "click_hour": utc_hour("logged_at"),
    }
    clicks = InputTables(spark, data_dir).clicks().withColumns(partition_columns)
    return replace_partitions(
        clicks, output_path(spark, output, "typed_clicks"), list(partition_columns)
    ).drop(*partition_columns)


def click_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid log lines with their source, rejection reason and occurrence count."""
    invalid_lines = parse.filter_invalid_lines(
        parse.classify_lines(InputTables(spark, data_dir).click_lines())
    )
    return replace_table(
        parse.count_duplicate_lines(invalid_lines),
        output_path(spark, output, "invalid_lines"),
    )


def click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed clicks whose country is exactly US."""
    return InputTables(spark, data_dir).us_clicks()


def text_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the US clicks as text, one parenthesised tuple per line, and return the written lines."""
    path = output_path(spark, output, "us_clicks")
    write_lines(
        InputTables(spark, data_dir).us_clicks(), parse.format_click_line(), path
    )
    return read_lines(spark, path).selectExpr("raw_line AS out_line")


def clicks_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US clicks per website and 10-second window, without writing output."""
    return windows.count_clicks_per_window(InputTables(spark, data_dir).us_clicks())


def click_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the US clicks, and their counts per website and 10-second window, as text."""
    return count_clicks(
        spark, table_path(data_dir, "click_lines"), output_folder(spark, output)
    )


def top_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the website with the most US clicks in each 10-second window."""
    report = windows.find_busiest_sites(clicks_per_site(spark, data_dir))
    return _write_window_report(report, output_path(spark, output, "busiest_sites"))


def bottom_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the website with the fewest US clicks in each 10-second window."""
    report = windows.find_quietest_sites(clicks_per_site(spark, data_dir))
    return _write_window_report(report, output_path(spark, output, "quietest_sites"))


def users_per_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the number of distinct US users per website and 10-second window."""
    report = windows.count_distinct_users(InputTables(spark, data_dir).us_clicks())
    return _write_window_report(report, output_path(spark, output, "site_users"))


def avg_time_per_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the mean time spent per US click, by website and 10-second window."""
    report = windows.compute_time_per_click(InputTables(spark, data_dir).us_clicks())
    return _write_window_report(report, output_path(spark, output, "site_times"))


def site_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10-second windows in which a website's US clicks spike above its trailing five-minute baseline."""
    return windows.detect_traffic_spikes(clicks_per_site(spark, data_dir))


def click_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per log to help choose the watermark delay for click windows."""
    return lateness.profile_lateness(InputTables(spark, data_dir).click_lines())


def click_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the log in three batches by ascending line id, merging each into a stored per-minute summary."""
    lines = InputTables(spark, data_dir).click_lines()
    path = output_path(spark, output, "minutes")
    for batch_id, predicate in enumerate(build_range_predicates(lines, "line_id", 3)):
        summary = merge_click_load(lines.filter(predicate), batch_id, path)
    return summary


def click_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of clicks, users and time spent by country, network and website, with all subtotals."""
    return traffic.build_traffic_cube(InputTables(spark, data_dir).clicks())


def country_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most clicked websites per country and hour, with their traffic share."""
    return traffic.rank_top_sites_by_country(InputTables(spark, data_dir).clicks())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, with entry site, exit site and time spent."""
    return journeys.sessionize(InputTables(spark, data_dir).clicks())


def site_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count website-to-website transitions between users' consecutive clicks."""
    return journeys.count_transitions(InputTables(spark, data_dir).clicks())


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each website's PageRank over the graph of transitions between websites."""
    return journeys.compute_site_pagerank(InputTables(spark, data_dir).clicks())


def user_ip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids by shared IP address to show how much distinct user counts overstate households."""
    return households.cluster_users_by_ip(InputTables(spark, data_dir).clicks())


def node_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up US clicks and users through the node hierarchy, matching clicks to nodes by website."""
    inputs = InputTables(spark, data_dir)
    return subtrees.compute_subtree_traffic(inputs.stored_nodes(), inputs.us_clicks())


def approx_users_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of US users per website and minute, then estimate distinct users by minute, hour and overall."""
    minute_sketches = sketches.build_user_sketches(
        InputTables(spark, data_dir).us_clicks()
    )
    return sketches.estimate_users_by_grain(
        replace_table(minute_sketches, output_path(spark, output, "user_sketches"))
    )


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of time spent per website, which are robust to outliers."""
    return sketches.estimate_time_quantiles(InputTables(spark, data_dir).us_clicks())


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses, such as gateways and monitors, by their share of all clicks."""
    return sketches.find_heavy_hitter_ips(InputTables(spark, data_dir).clicks())


def approx_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of websites with high audience overlap."""
    return audiences.find_similar_sites(InputTables(spark, data_dir).clicks())


def _write_window_report(report: DataFrame, path: str) -> DataFrame:
    """Write a window report as text lines that begin with the window start in epoch seconds, and return its rows."""
    report = materialize(report)
    line = format_tuple_line(F.unix_seconds("window_start"), *report.columns[1:])
    write_lines(report, line, path)
    return report
