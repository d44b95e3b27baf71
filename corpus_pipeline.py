"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``,
``labels`` and ``benchmark``. The first four stages filter rows and preserve all input columns, regardless
of their names. Every stage treats null text as empty, processes text of any length without truncation,
accepts null and duplicate ids, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.llm.decontamination import drop_leaks
from boughline.llm.exact_dedup import drop_exact_duplicates
from boughline.llm.packing import encode_and_split, pack_pieces
from boughline.llm.quality import drop_low_quality
from boughline.llm.queries import (
    PACKING_END_ID,
    load_corpus_encoder,
    train_quality_model,
    read_corpus_table,
)
from boughline.llm.simhash import drop_near_duplicates
from boughline.scratch import new_scratch_path, scratch_scope
from boughline.sources.folders import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier predicts to be low quality.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_exact_copy(
    _spark: SparkSession, docs: DataFrame, _sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    _spark: SparkSession, docs: DataFrame, _sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Duplicate rows are kept or dropped together. If the benchmark is empty, all rows are kept.
    """
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their checksum, and its position in a sequence."""
    return pack_pieces(
        encode_and_split(docs, load_corpus_encoder(PACKING_END_ID))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written under ``spark.checkpoint.dir`` and read back as the next stage's input.
    Once it is written, the stage's scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_path:
            Folder(spark, previous_path).remove()
        docs = spark.read.parquet(path)
        previous_path = path
    return docs
