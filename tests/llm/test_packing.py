"""Test sequence packing: document round trips, sequence validity and bin reduction by local search."""

from __future__ import annotations

from itertools import accumulate, combinations, permutations
from random import Random
from zlib import crc32

import pytest

from boughline.llm import queries
from boughline.llm.bin_search import best_fit_decreasing, improve_packing, pack
from boughline.llm.packing import assemble_sequences, encode_and_split, pack_pieces
from tests.llm.corpus import EDGE_CASE_DOCS, ids_to_bytes, read_table_rows
from tests.naive.tables import group_by
from tests.support import assert_rows_equal, make_df, collect_rows


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), ids_to_bytes(piece)


def count_valid_sequences(packed, capacity):
    sequences = group_by(
        sorted(collect_rows(packed.select("sequence_id", "offset", "length"))),
        lambda row: row[0],
    )
    for pieces in sequences.values():
        *offsets, total = accumulate((length for *_, length in pieces), initial=0)
        assert offsets == [offset for _, offset, _ in pieces] and total <= capacity
    return len(sequences)


def possible_bundle_lengths(lengths):
    return {sum(subset) for size in range(3) for subset in combinations(lengths, size)}


@pytest.mark.parametrize(
    ("start", "capacity", "count"),
    [
        ([[4], [5]], 10, 1),
        ([[5, 4], [6, 3], [2]], 10, 2),
        ([[4, 4], [3, 3, 3], [3]], 10, 2),
        ([[6], [6], [6]], 10, 3),
    ],
)
def test_moves_and_swaps_reduce_bin_count(start, capacity, count):
    lengths = [length for items in start for length in items]
    indices = iter(range(99))
    assert (
        len(
            improve_packing(
                [[next(indices) for _ in items] for items in start], lengths, capacity
            )
        )
        == count
    )


def test_local_search_preserves_items_and_reaches_local_optimum():
    rng, bins_saved, excess_bins = Random(1), 0, 0
    for _ in range(150):
        lengths = [rng.randint(15, 55) for _ in range(rng.randint(0, 40))]
        bins = pack(lengths, 100)
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        lengths_by_bin = [[lengths[item] for item in items] for items in bins]
        assert all(0 < sum(bin_lengths) <= 100 for bin_lengths in lengths_by_bin)
        bins_saved += len(best_fit_decreasing(lengths, 100)) - len(bins)
        lower_bound = max(
            -(-sum(lengths) // 100), sum(length > 50 for length in lengths)
        )
        excess_bins += len(bins) - lower_bound
        if len(bins) > lower_bound:
            for target, source in permutations(lengths_by_bin, 2):
                candidate_loads = (
                    sum(target) + added - removed
                    for added in possible_bundle_lengths(source)
                    for removed in possible_bundle_lengths(target)
                )
                assert not any(
                    max(sum(target), sum(source)) < load <= 100
                    for load in candidate_loads
                )
    assert (
        bins_saved >= excess_bins > 0
    ), "The search should close at least half of the gap to the lower bound."


def test_edge_case_docs_round_trip_through_packed_sequences(awkward, ids_of):
    packed = pack_pieces(
        encode_and_split(awkward, queries.load_corpus_encoder(0), 64),
        64,
        group_pieces=500,
    )
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        expected_pieces(EDGE_CASE_DOCS, ids_of, 64),
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_valid_sequences(packed, 64)
    for sequence_id, offset, ids in collect_rows(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_distributes_identical_pieces_across_groups_and_preserves_extra_columns(spark):
    pieces = spark.range(9000).selectExpr(
        "3 AS length", "'a' AS number", "'b' AS group", "'c' AS offset"
    )
    packed = pack_pieces(pieces, 9, group_pieces=1000)
    assert 3000 <= count_valid_sequences(packed, 9) <= 3010
    assert_rows_equal(packed.groupBy("number", "group").count(), [("a", "b", 9000)])


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_df(spark, [(length,)], "length bigint"), 10)


def test_empty_input_returns_no_rows(nothing):
    assert pack_pieces(
        encode_and_split(nothing, queries.load_corpus_encoder(0))
    ).isEmpty()


def test_query_packs_all_documents_near_optimally(spark, data_dirs, ids_of):
    expected = list(
        expected_pieces(
            read_table_rows(data_dirs["sample"], "documents", "doc_id", "text"),
            ids_of,
            2048,
        )
    )
    packed = queries.report_packed_pieces(spark, data_dirs["sample"])
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*row[:4], crc32(row[4])) for row in expected],
    )
    assert (
        count_valid_sequences(packed, 2048)
        <= sum(row[3] for row in expected) // 2048 + 2
    )
