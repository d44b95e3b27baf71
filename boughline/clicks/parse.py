"""Parse log lines into typed clicks. Lines have no header, quoting or trimming; extra fields are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.functions.evaluation import with_column_evaluated_once
from boughline.sources.text import format_tuple_line

# The fields of a log line, in order.
TEXT_FIELDS = ("user_id", "network_name", "user_ip", "user_country", "website")
FIELDS = (*TEXT_FIELDS, "time_spent")

DEFAULT_COUNTRY = "US"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into fields and add a rejection ``reason``, which is null for valid clicks."""
    split_lines = with_column_evaluated_once(
        lines, "fields", F.split("raw_line", ",", len(FIELDS) + 1)
    )
    time_spent_sql = f"get(fields, {len(TEXT_FIELDS)})"
    return split_lines.selectExpr(
        *lines.columns,
        *(
            f"get(fields, {position}) AS {name}"
            for position, name in enumerate(TEXT_FIELDS)
        ),
        f"try_cast({time_spent_sql} AS int) AS time_spent",
        rf"""CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'empty'
                  WHEN {time_spent_sql} IS NULL THEN 'few_fields'
                  WHEN {time_spent_sql} NOT RLIKE r'\A[+-]?[0-9]+\z' THEN 'not_integer'
                  WHEN try_cast({time_spent_sql} AS int) IS NULL THEN 'out_of_range'
             END AS reason""",
    )


def filter_valid_clicks(
    classified_lines: DataFrame, country: str | None = None
) -> DataFrame:
    """Return the valid clicks, optionally filtered by an exact match on ``country``."""
    clicks = classified_lines.filter("reason IS NULL").drop(
        "reason", "raw_line", "log_name"
    )
    return (
        clicks if country is None else clicks.filter(F.col("user_country") == country)
    )


def filter_invalid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their source and rejection reason."""
    return classified_lines.filter("reason IS NOT NULL").drop(*FIELDS)


def count_duplicate_lines(invalid_lines: DataFrame) -> DataFrame:
    """Return one row per invalid ``line_id``, with the number of times it was delivered."""
    return invalid_lines.groupBy("line_id", "log_name", "raw_line", "reason").agg(
        F.expr("count(*) AS copies")
    )


def parse_clicks(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Parse ``lines`` into clicks, skipping invalid lines.

    If ``country`` is set, a substring filter pushed down to the scan drops most other lines before the split.
    """
    if country is not None:
        lines = lines.filter(F.col("raw_line").contains(f",{country},"))
    return filter_valid_clicks(classify_lines(lines), country)


def format_click_line() -> Column:
    """Format a click's six fields for text output."""
    return format_tuple_line(*FIELDS)
