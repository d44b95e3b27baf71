"""Deduplicated WARC archives: each payload is stored in one response record, and duplicates become revisits.

Only headers are shuffled by payload digest, both when selecting originals and when resolving
revisits. :func:`write_archives` takes a table of pages, and :func:`deduplicate_archives` takes existing archives.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boughline.errors import InvalidInputError
from boughline.llm.files import (
    create_output_folder,
    make_part_file_name,
    open_file,
    publish,
)
from boughline.llm.rows import identity, join_narrow, deduplicate_by_group
from boughline.llm.tasks import SLICE_BYTES, Batches, map_batches
from boughline.llm.warc_records import RESPONSE, REVISIT, format_record, parse_records
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

ARCHIVE_BYTES = 1 << 30
CONTENT_TYPE = "text/html; charset=utf-8"
UNKNOWN_URL = "about:blank"

_FETCH_COLUMNS = ("url", "date", "http_head")
_CAPTURE_COLUMNS = ("page_id", *_FETCH_COLUMNS, "payload")
_ROW_BATCH_SIZE = 256
_HEADER_BYTES = 1024
_HEADER_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "payload_digest": "string",
        "original_id": "string",
        "payload_bytes": "int64",
        "http_head": "binary",
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: Column | None = None,
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    content_type: str = CONTENT_TYPE,
    http_head: Column | None = None,
) -> DataFrame:
    """Write one record with new headers per row (``page_id``, ``url``, ``payload``) to a new or empty folder.

    Payloads of at least ``least_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes
    the response and the rest become revisits. Null ids sort last, ties go to the earliest fetch, and
    fully duplicate rows produce exactly one response.

    A null payload is written as empty, and a null or empty URL as ``about:blank``. ``fetched_at`` defaults
    to the Unix epoch, and ``http_head`` (status line and headers) to status 200 with ``content_type``.
    Records are never split or truncated. Returns the manifest of ``archive`` names and ``records`` counts,
    which is written last, to ``path/_manifest``. Empty input produces no archives.
    """
    folder = create_output_folder(pages.sparkSession, path)
    captures = _pages_to_captures(pages, F.lit(fetched_at), F.lit(http_head))
    # SHA-1 collisions can be crafted, so the deduplication key also includes SHA-256.
    payload_key = F.expr(
        "struct(unhex(sha1(payload)) AS sha1, unhex(sha2(payload, 256)), length(payload) AS bytes)"
    )
    headers = materialize(
        captures.where(F.length("payload") >= least_bytes).select(
            identity(_CAPTURE_COLUMNS).alias("identity"),
            *_FETCH_COLUMNS,
            payload_key.alias("group"),
        )
    )
    precedence = F.struct(
        F.isnull("identity.page_id"), "identity.page_id", "date", "identity"
    )
    responses = deduplicate_by_group(
        captures, headers, F.min_by("identity", precedence), _CAPTURE_COLUMNS
    ).select(identity(_CAPTURE_COLUMNS).alias("identity"), *_FETCH_COLUMNS, "payload")
    records = responses.unionByName(
        _find_revisits(headers, precedence), allowMissingColumns=True
    )

    def compress_records(batches: Batches) -> Iterator[tuple[int, bytes]]:
        for index, row in enumerate(_iter_rows(batches)):
            is_original = row["original"] is None and len(row["payload"]) >= least_bytes
            record = format_record(
                row,
                content_type,
                place="" if is_original else make_part_file_name(index, ""),
            )
            # Compress each record as a separate gzip member so readers can seek to any record.
            member = gzip.compress(record, compresslevel=3, mtime=0)
            yield len(member), member

    def write_partition(batches: Batches) -> Batches:
        for index, chunk in enumerate(
            _chunk_by_size(compress_records(batches), archive_bytes)
        ):
            file_name = make_part_file_name(index, ".warc.gz")
            record_count = 0
            with publish(f"{folder}/{file_name}") as file:
                for member in chunk:
                    file.write(member)
                    record_count += 1
            yield pa.record_batch({"archive": [file_name], "records": [record_count]})

    manifest = map_batches(
        records.sortWithinPartitions("identity"),
        write_partition,
        "archive string, records long",
    )
    manifest.write.parquet(f"{path}/_manifest/archives")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{path}/_manifest/archives"
    )


def deduplicate_archives(
    spark: SparkSession,
    source_path: str,
    path: str,
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Rewrite the responses and revisits in ``source_path`` to ``path`` using :func:`write_archives`.

    Each record keeps its URL, date and HTTP head. A revisit whose original is missing from the folder has
    an unknown payload, so it raises ``InvalidInputError`` before anything is written.
    """
    revisits = _read_resolved_revisits(spark, source_path)
    if (
        orphan := revisits.where("payload_bytes IS NULL")
        .select("record_id", "url")
        .first()
    ):
        raise InvalidInputError(
            f"{source_path} lacks the original of a revisit, for instance of {orphan.asDict()}."
        )
    pages = _restore_pages(spark, source_path, revisits)
    return write_archives(
        pages,
        path,
        F.col("fetched_at"),
        least_bytes,
        archive_bytes,
        http_head=F.col("http_head"),
    )


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Stream a folder's ``.warc`` and ``.warc.gz`` files into one row of headers per response or revisit.

    A response's ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the stored
    payload. A corrupt archive fails the job.
    """
    schema = (
        _HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _HEADER_SCHEMA
    )

    def read_partition(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            with io.BufferedReader(open_file(row["path"])) as stream:
                sized_records = (
                    (_HEADER_BYTES + (record["payload_bytes"] or 0), record)
                    for record in parse_records(stream)
                )
                for chunk in _chunk_by_size(sized_records, SLICE_BYTES):
                    yield pa.RecordBatch.from_pylist(list(chunk), schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_batches(files.select("path"), read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original response by payload digest, and return the headers of all records.

    A revisit gets the original's ``payload_bytes``, its record id as ``original_id`` and its page id as
    ``refers_to``. The original is the response the revisit references or, if it has no reference, the one
    with the smallest ``page_id``. These columns are null when no response matches.
    """
    headers = materialize(records.select(*_HEADER_SCHEMA.names))
    responses = headers.where(F.col("record_type") == RESPONSE)
    original_fields = "struct(record_id, page_id, payload_bytes)"
    originals = (
        responses.withColumn("original_id", F.expr("explode(array(record_id, NULL))"))
        .groupBy("payload_digest", "original_id")
        .agg(
            F.expr(
                f"min_by({original_fields}, struct(page_id IS NULL, page_id, record_id)) AS original"
            )
        )
    )
    revisits = headers.where(F.col("record_type") == REVISIT)
    resolved = skew_safe_join(
        revisits, originals, ["payload_digest", "original_id"], "left"
    ).withColumns(
        {
            "original_id": F.col("original.record_id"),
            "payload_bytes": F.col("original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
        }
    )
    return resolved.drop("original").unionByName(
        responses.drop("original_id"), allowMissingColumns=True
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``fetched_at`` and the full ``payload`` of every record, including revisits.

    The payload is null only for a revisit whose original is not in the folder.
    """
    return _restore_pages(spark, path, _read_resolved_revisits(spark, path)).drop(
        "http_head"
    )


def _read_resolved_revisits(spark: SparkSession, path: str) -> DataFrame:
    return resolve_revisits(read_records(spark, path)).where(
        F.col("record_type") == REVISIT
    )


def _restore_pages(spark: SparkSession, path: str, revisits: DataFrame) -> DataFrame:
    responses = read_records(spark, path, payloads=True).where(
        F.col("record_type") == RESPONSE
    )
    referenced_keys = materialize(
        revisits.select(F.xxhash64("original_id").alias("key")).distinct()
    )
    payloads = (
        join_narrow(responses, F.xxhash64("record_id"), referenced_keys, "left_semi")
        .selectExpr("record_id AS original_id", "payload_digest", "payload")
        .dropDuplicates(["original_id", "payload_digest"])
    )
    restored = skew_safe_join(
        revisits, payloads, ["original_id", "payload_digest"], "left"
    )
    columns = [
        "page_id",
        "url",
        "try_to_timestamp(date) AS fetched_at",
        "http_head",
        "payload",
    ]
    return responses.selectExpr(*columns).union(restored.selectExpr(*columns))


def _pages_to_captures(
    pages: DataFrame, fetched_at: Column, http_head: Column
) -> DataFrame:
    fetch_time = F.coalesce(fetched_at.cast("timestamp"), F.timestamp_seconds(F.lit(0)))
    utc_time = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(fetch_time),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return pages.select(
        "page_id",
        F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit(UNKNOWN_URL)).alias("url"),
        F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        http_head.cast("binary").alias("http_head"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    )


def _find_revisits(headers: DataFrame, precedence: Column) -> DataFrame:
    """Return the headers of all but the first capture of each payload, with the ``original`` they refer to."""
    original_fields = F.expr(
        "struct(identity, url, date, group.sha1, group.bytes AS payload_bytes)"
    )
    originals = headers.groupBy("group").agg(
        F.min_by(original_fields, precedence).alias("original"),
        F.count("*").alias("size"),
    )
    return (
        skew_safe_join(headers, originals.where("size > 1"), "group")
        .groupBy("identity", *_FETCH_COLUMNS, "original")
        .count()
        .selectExpr(
            "identity",
            "explode(sequence(0, count - 1)) AS copy",
            *_FETCH_COLUMNS,
            "original",
        )
        .where("copy > 0 OR identity <> original.identity")
        .drop("copy")
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch[start : start + _ROW_BATCH_SIZE].to_pylist()


def _chunk_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[Iterator]:
    """Lazily split a stream of ``(size, item)`` pairs into chunks of items totalling about ``target_size``."""

    def assign_chunk_ids() -> Iterator[tuple[int, object]]:
        cumulative_size = 0
        for size, item in sized_items:
            yield cumulative_size // target_size, item
            cumulative_size += size

    return (
        map(itemgetter(1), chunk)
        for _, chunk in groupby(assign_chunk_ids(), itemgetter(0))
    )
