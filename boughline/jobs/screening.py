"""Input validation for jobs with multiple outputs: parse once up front, and fail on invalid input in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.catalog.records import decode_messages
from boughline.clicks.parse import classify_lines
from boughline.errors import InvalidInputError
from boughline.scratch import COMPACT, materialize


def validate_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the decoded messages as a scratch table."""
    return _validate_parsed(
        decode_messages(messages),
        strict,
        ["reason", "topic", "topic_partition", "topic_offset"],
    )


def validate_lines(lines: DataFrame, country: str, strict: bool = False) -> DataFrame:
    """Return the country's clicks and all invalid lines as a scratch table."""
    filtered_lines = classify_lines(lines).filter(
        F.isnotnull("reason") | (F.col("user_country") == country)
    )
    return _validate_parsed(
        filtered_lines.withColumn(
            "raw_line", F.expr("if(reason IS NULL, NULL, raw_line)")
        ),
        strict,
        [
            "reason",
            *(name for name in ("log_name", "line_id") if name in lines.columns),
        ],
    )


def _validate_parsed(
    parsed: DataFrame, strict: bool, error_cols: list[str]
) -> DataFrame:
    parsed = materialize(parsed, **COMPACT)
    invalid_row = (
        parsed.filter("reason IS NOT NULL").select(*error_cols).first()
        if strict
        else None
    )
    if invalid_row:
        raise InvalidInputError(
            f"Strict mode met invalid input, for instance {invalid_row.asDict()}."
        )
    return parsed
