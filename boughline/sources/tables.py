"""Schemas and readers for the five input tables, and Parquet write helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = "seq bigint, topic_partition int, topic_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"
CLICK_LINE_SCHEMA = (
    "line_id bigint, log_name string, logged_at timestamp, raw_line string"
)
STORED_NODE_SCHEMA = (
    "node_id string, parent_id string, doc string, written_at timestamp"
)
STORED_PRODUCT_SCHEMA = (
    "product_id string, parent_ids array<string>, doc string, written_at timestamp"
)

SCHEMAS = {
    "node_messages": MESSAGE_SCHEMA,
    "product_messages": MESSAGE_SCHEMA,
    "click_lines": CLICK_LINE_SCHEMA,
    "stored_nodes": STORED_NODE_SCHEMA,
    "stored_products": STORED_PRODUCT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return read_folder(spark, table_path(data_dir, name), SCHEMAS[name])


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a given schema."""
    return spark.read.schema(schema).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    ``bytes_per_batch`` limits the micro-batch size. Files are read oldest first; the rest go to later batches.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(F.inline(F.array(null_struct))).limit(0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read back the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
