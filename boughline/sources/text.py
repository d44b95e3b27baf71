"""Text file I/O: read log lines and write one parenthesised tuple per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_COLUMNS = ("_metadata.file_name AS log_name", "value AS raw_line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``log_name`` and ``raw_line``."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, path: str, bytes_per_batch: int) -> DataFrame:
    """Streaming version of :func:`read_lines`.

    Each micro-batch reads whole files up to ``bytes_per_batch``, and always at least one file.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def format_tuple_line(*fields: Column | str) -> Column:
    """Format fields as ``(a,b,c)``, without quoting or added spaces."""
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))


def read_tuples(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Parse lines produced by :func:`format_tuple_line` into string columns."""
    fields = read_lines(spark, path).selectExpr(
        "split(substr(raw_line, 2, length(raw_line) - 2), ',') AS fields"
    )
    return fields.selectExpr(
        *(f"fields[{index}] AS {name}" for index, name in enumerate(columns))
    )


def write_lines(
    df: DataFrame, line_col: Column | str, path: str, mode: str = "overwrite"
) -> None:
    """Write one text line per row, overwriting existing output by default."""
    df.select(line_col).write.mode(mode).text(path)
