"""Queries that run the corpus operators with production parameters on the full tables in a data folder.

The folder contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``), each stored as
``NAME.parquet``. Queries that write files also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.llm import quality, toxicity
from boughline.llm.decontamination import find_leaks
from boughline.llm.exact_dedup import group_exact_duplicates
from boughline.llm.packing import encode_and_split, pack_pieces
from boughline.llm.secret_scan import BASE_PATTERNS, RANDOM_KIND, find_secrets
from boughline.llm.simhash import group_near_duplicates
from boughline.llm.token_shards import write_token_shards
from boughline.llm.tokens import Encoder
from boughline.llm.warc import read_records, resolve_revisits, write_archives
from boughline.scratch import new_scratch_path
from boughline.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 0
SHARD_END_ID = 1

TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"

# Independent reference implementation of ``report_exact_duplicates`` in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
WITH contents AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

# Independent reference implementation of ``report_archive_revisits`` in DuckDB SQL.
ARCHIVE_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * i, 5))::INT] FOR i IN range(32)], ''
       ) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_corpus_encoder(end_id: int, tokenizer_dir: str | None = None) -> Encoder:
    """Load the production tokenizer."""
    return Encoder.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier on the labelled rows of ``docs``, excluding the held-out set."""
    return quality.fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels for two thirds of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        *_prediction_columns(TOXICITY_HELD_OUT, toxicity.THRESHOLD), "worst_word"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the labels for four fifths of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scores.select(*_prediction_columns(QUALITY_HELD_OUT, quality.THRESHOLD))


def report_archive_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return each record's metadata."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(
        pages.selectExpr("page_id", "url", "binary(html) AS payload"), output_dir
    )
    records = resolve_revisits(read_records(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def report_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark item found in a document, with the position and similarity of the match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("identity")


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def report_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = encode_and_split(
        read_corpus_table(spark, data_dir, "documents"),
        load_corpus_encoder(PACKING_END_ID, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def report_sharded_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to wavelet-matrix shards, then read them back and return each document's metadata."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoder = load_corpus_encoder(SHARD_END_ID, tokenizer_dir)
    shards = write_token_shards(
        docs, output_dir or new_scratch_path(spark, "tokens"), encoder
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def report_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and a list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, along with the retained id and size of its duplicate group."""
    groups = group_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_expr: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~F.expr(held_out_expr)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(held_out_expr: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        F.expr(held_out_expr).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
