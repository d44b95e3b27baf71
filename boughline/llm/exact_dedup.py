"""Exact deduplication with skew-safe salted aggregation, using only Spark built-ins.

Texts are duplicates if they are identical after lower-casing A-Z. Null text is treated as empty. The
digest is only used to route rows; full content is compared at each of three aggregation stages: within
each input partition, within each salt bucket of a digest, and across buckets. However many duplicates a
text has, no task receives more than one per partition or per salt. Texts with a unique digest have no
duplicates and skip these shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.llm.rows import (
    select_identity_and_text,
    deduplicate_by_group,
    keep_by_identity,
)
from boughline.operators.relational import semi_join, anti_join, skew_safe_join
from boughline.scratch import materialize

SALT_BUCKETS = 256


def sha256(content: Column) -> Column:
    """Return the default digest: the SHA-256 of the UTF-8 bytes, as lower-case hex."""
    return F.sha2(content, 256)


def group_exact_duplicates(
    docs: DataFrame,
    num_salts: int = SALT_BUCKETS,
    digest_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``identity``, ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Each duplicate group keeps its largest ``doc_id``; a null id is kept only if all its ids are null. Rows
    tied on that id all count towards ``group_size`` and are all marked ``kept``. Empty input returns no rows.
    """
    doc_digests = materialize(_hash_contents(docs, digest_fn).drop("content"))
    candidates = _hash_contents(
        keep_by_identity(
            docs, semi_join(doc_digests, _find_duplicate_digests(doc_digests))
        ),
        digest_fn,
    )
    groups = materialize(_combine(candidates, num_salts).drop("content"))

    collisions = _find_duplicate_digests(groups)
    if collisions.isEmpty():
        matched = skew_safe_join(doc_digests, groups, "digest", "left")
    else:
        colliding = semi_join(candidates, collisions)
        by_content = skew_safe_join(
            colliding, _combine(colliding, num_salts), ["digest", "content"]
        ).drop("content")
        by_digest = skew_safe_join(
            materialize(anti_join(doc_digests, collisions)), groups, "digest", "left"
        )
        matched = by_digest.unionByName(by_content)

    doc_id = F.col("identity.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return matched.select(
        "identity",
        doc_id,
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, num_salts: int = SALT_BUCKETS) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (just one on a tie) and preserving all columns."""
    members = group_exact_duplicates(docs, num_salts).select(
        "identity", F.struct("digest", "keep_id").alias("group")
    )
    return deduplicate_by_group(docs, members, F.max("identity"))


def _hash_contents(docs: DataFrame, digest_fn: Callable[[Column], Column]) -> DataFrame:
    # Fast path: on pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = F.octet_length("text") == F.length("text")
    content = F.when(is_ascii, F.lower("text")).otherwise(
        F.translate("text", ascii_uppercase, ascii_lowercase)
    )
    normalized = select_identity_and_text(docs).select(
        "identity", content.alias("content")
    )
    return normalized.withColumn("digest", digest_fn(F.col("content")))


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter("count > 1").select("digest")


def _combine(hashed_docs: DataFrame, num_salts: int) -> DataFrame:
    """Return each distinct ``digest`` and ``content`` with its ``keep_id`` and ``group_size``.

    All rows in a partition share a salt, so the first aggregation's map-side combine is the per-partition stage.
    """
    partial_groups = (
        hashed_docs.withColumn("salt", F.spark_partition_id() % num_salts)
        .groupBy("digest", "salt", "content")
        .agg(
            F.max("identity.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
