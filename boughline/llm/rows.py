"""Row identity keys, and helpers that filter wide rows using results computed on narrow tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.llm.bloom import MAX_KEYS, BloomFilter
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text")
BROADCAST_ROWS = 500_000


def identity(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Build a composite key of id and content hash, which distinguishes rows even with null or duplicate ids."""
    id_column, *content_columns = columns
    return F.struct(
        F.col(id_column).cast("long").alias(id_column),
        F.xxhash64(*content_columns).alias("content_key"),
    )


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's ``identity`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        identity().alias("identity"), F.coalesce("text", F.lit("")).alias("text")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow, fixed-width rows and broadcast it if it has at most ``BROADCAST_ROWS``.

    Larger tables fall back to a shuffle join, with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_narrow(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: Literal["inner", "left_semi", "left_anti"],
) -> DataFrame:
    """Join a large DataFrame on ``key`` to the first column of a materialized table of narrow, fixed-width rows.

    A lookup table of at most ``BROADCAST_ROWS`` is broadcast. For a larger one, a Bloom filter is broadcast
    instead and only the rows of ``df`` that pass it are shuffled. If the table exceeds the filter's capacity,
    all rows are shuffled. All three strategies return the same result.
    """
    lookup_count = lookup_df.count()
    condition = key == lookup_df[0]
    if lookup_count <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), condition, how)
    if lookup_count > MAX_KEYS:
        return df.join(lookup_df, condition, how)
    candidate_df, unmatched_df = BloomFilter(lookup_df, lookup_count).split(df, key)
    joined_df = candidate_df.join(lookup_df, condition, how)
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def keep_by_identity(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the documents whose ``identity`` appears in ``selected_df``."""
    return join_narrow(
        docs,
        identity(),
        materialize(selected_df.select("identity").distinct()),
        "left_semi",
    )


def drop_by_identity(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the documents whose ``identity`` appears in ``rejected_df``."""
    return join_narrow(
        docs,
        identity(),
        materialize(rejected_df.select("identity").distinct()),
        "left_anti",
    )


def deduplicate_by_group(
    df: DataFrame,
    members: DataFrame,
    survivor_agg: Column,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Keep exactly one row of ``df`` per group, even if that row has exact duplicates.

    ``members`` holds the ``identity`` and ``group`` of every row, and the aggregate ``survivor_agg`` selects
    the identity to keep. Only groups with more than one row are joined back to the wide rows.
    """
    duplicate_groups = (
        members.groupBy("group")
        .agg(survivor_agg.alias("winner"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicate_keys = materialize(
        skew_safe_join(members, duplicate_groups, "group")
        .groupBy("identity", (F.col("identity") == F.col("winner")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_rows = join_narrow(
        df, identity(columns), duplicate_keys.select("identity"), "left_anti"
    )
    repeated_survivor_keys = duplicate_keys.filter("stays").select("identity")
    if repeated_survivor_keys.isEmpty():
        return unique_rows
    repeated_survivors = join_narrow(
        df, identity(columns), repeated_survivor_keys, "left_semi"
    )
    return unique_rows.union(repeated_survivors.dropDuplicates(list(columns)))


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``size`` documents, sampled by a hash of their id.

    Labels other than 0 and 1, and labels with no matching document, are ignored. If an id has multiple
    labels or texts, the maximum of each is used.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
