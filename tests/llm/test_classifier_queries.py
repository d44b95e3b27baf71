"""Test the toxicity and quality classifiers on the sample tables for held-out accuracy and label leakage."""

from __future__ import annotations

import shutil
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from boughline.llm import queries
from boughline.sources.tables import table_path
from tests.llm.corpus import read_table_rows
from tests.support import make_arrow_table, collect_rows


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.95),
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.98),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dirs, tmp_path, query, column, folds, fold, threshold, least_accuracy
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % folds == fold

    sample_dir = data_dirs["sample"]
    labels = read_table_rows(sample_dir, "labels", "doc_id", column)
    result = query(spark, sample_dir)
    assert (
        ", ".join(map(" ".join, result.dtypes[:4]))
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = sorted(collect_rows(result))
    assert [row[:1] for row in rows] == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        row[1] == is_held_out(row[0])
        and 0 <= row[2] <= 1
        and row[3] == (row[2] >= threshold)
        for row in rows
    )
    predictions = {row[0]: row[3] for row in rows}
    is_correct = [
        predictions[doc_id] == label for doc_id, label in labels if is_held_out(doc_id)
    ]
    assert sum(is_correct) >= least_accuracy * len(is_correct)

    shutil.copy(table_path(sample_dir, "documents"), tmp_path)
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    pq.write_table(
        make_arrow_table(flipped_labels, f"doc_id bigint, {column} int"),
        tmp_path / "labels.parquet",
    )
    retrained_rows = sorted(collect_rows(query(spark, str(tmp_path))))
    assert [row[2] for row in retrained_rows] == pytest.approx([row[2] for row in rows])
