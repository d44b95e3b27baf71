"""Test the pipeline end to end with synthetic documents that each target one stage."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from boughline.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_filtered_docs,
    documents,
    generate_prose,
)
from tests.llm.test_packing import count_valid_sequences, expected_pieces
from tests.llm.test_quality import generate_low_quality_text
from tests.support import make_arrow_table, assert_rows_equal, collect_rows

ITEM = generate_prose(500, 30)
ARTICLE = generate_prose(501, 4000)
CLEAN_DOCS = [
    *((n, generate_prose(n, 20 + 4 * n)) for n in range(40)),
    (201, generate_prose(502, 60)),
    (300, ARTICLE),
]
DROPPED_BY_STAGE = [
    [(n, generate_low_quality_text(n)) for n in range(100, 130)],
    [(200, generate_prose(502, 60).replace("B", "b"))],
    [(301, f"{ARTICLE} Donlu.")],
    [(400, f"{generate_prose(503, 45)} {ITEM} {generate_prose(504, 18)}")],
]
ROWS = CLEAN_DOCS + [row for dropped in DROPPED_BY_STAGE for row in dropped]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (ROWS, "doc_id bigint, text string"),
        "labels": (
            [(n, int(n < 100)) for n in [*range(30), *range(100, 120)]],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_only_expected_rows(spark, data_dir):
    docs, expected = documents(spark, ROWS), set(ROWS)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, DROPPED_BY_STAGE, strict=False
    ):
        filtered_docs = materialize(stage(spark, docs, data_dir))
        expected = expected.difference(dropped)
        assert_filtered_docs(filtered_docs, docs, expected)
        docs = filtered_docs


def test_run_packs_clean_docs_and_removes_intermediate_checkpoints(
    spark, data_dir, ids_of
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    packed = corpus_pipeline.run(spark, data_dir)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_rows_equal(
        packed.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(CLEAN_DOCS, ids_of, 2048),
    )
    assert count_valid_sequences(packed, 2048) < len(CLEAN_DOCS) / 3


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, data_dir, ids_of, rows):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs = documents(spark, rows)
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
    dropped = [
        (1, None),
        (None, None),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (None, generate_prose(2, 40)),
    ]
    assert_filtered_docs(docs, documents(spark, rows), set(rows).difference(dropped))
    pieces = pack_stage(spark, docs, data_dir).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert_rows_equal(
        pieces,
        expected_pieces(collect_rows(docs.select("doc_id", "text")), ids_of, 2048),
    )
