"""Batch and streaming readers for Parquet-backed topics, and serialization of published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.sources.tables import MESSAGE_SCHEMA, read_folder, stream_folder

NODES = "nodes"
PRODUCTS = "products"


def read_topic(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read one topic's messages and add its name as the ``topic`` column."""
    return read_folder(spark, path, MESSAGE_SCHEMA).withColumn("topic", F.lit(topic))


def read_topics(spark: SparkSession, nodes_path: str, products_path: str) -> DataFrame:
    """Read and union the node and product topics."""
    return read_topic(spark, nodes_path, NODES).unionByName(
        read_topic(spark, products_path, PRODUCTS)
    )


def stream_topics(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the message files below ``path`` that lie in folders named ``topic=nodes`` or ``topic=products``.

    One source lists both topics, so files that are moved in together share a batch, unless they
    exceed ``bytes_per_batch``. A file outside such a folder fails the stream.
    """
    file_path = F.col("_metadata.file_path")
    topic_name = F.regexp_extract(file_path, ".*/topic=([^/]+)/", 1)
    path_error = F.raise_error(
        F.concat(
            file_path, F.lit(f" lies in no folder topic={NODES} or topic={PRODUCTS}.")
        )
    )
    topic = F.when(topic_name.isin(NODES, PRODUCTS), topic_name).otherwise(path_error)
    return stream_folder(spark, path, MESSAGE_SCHEMA, bytes_per_batch).withColumn(
        "topic", topic
    )


def encode_messages(df: DataFrame) -> DataFrame:
    """Encode the JSON in ``message`` as a UTF-8 ``msg_value`` with a null key, preserving other columns."""
    encoded_cols = {
        "msg_key": F.lit(None).cast("binary"),
        "msg_value": F.col("message").cast("binary"),
    }
    return df.withColumns(encoded_cols).drop("message")


def decode_published(df: DataFrame) -> DataFrame:
    """Decode ``msg_value`` into ``message``; the inverse of :func:`encode_messages`."""
    return df.withColumn("message", F.col("msg_value").cast("string")).drop(
        "msg_key", "msg_value"
    )
