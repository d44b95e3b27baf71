"""Test benchmark decontamination against a brute-force comparison of every document window with every item."""

from __future__ import annotations

from collections import Counter
from math import ceil, log
from random import Random

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest

from boughline.llm import queries, rows
from boughline.llm.decontamination import (
    FULL_WEIGHT,
    WORD,
    LeakRule,
    drop_leaks,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    assert_filtered_docs,
    documents,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
INSTRUCTION = "Read the following passage and answer the question below it."


def shingles(text):
    words = regex.findall(WORD, text.upper())
    hashes = []
    for start in range(max(len(words) - 4, 1)):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxh64_intdigest(word.encode(), shingle_hash)
        hashes.append(shingle_hash)
    return hashes


def brute_force_matches(docs, items, rule):
    item_bags = {item_id: Counter(shingles(text)) for item_id, text in items}
    item_frequency = Counter(shingle for bag in item_bags.values() for shingle in bag)
    weights = {
        shingle: ceil(FULL_WEIGHT / (1 + log(count)))
        for shingle, count in item_frequency.items()
    }
    bit_weights = {
        shingle: weights[shingle]
        * np.array([(shingle >> bit & 1) * 2 - 1 for bit in range(64)])
        for shingle in item_frequency
    }

    def compute_fingerprint(bag):
        return (
            sum(
                count * bit_weights[shingle]
                for shingle, count in bag.items()
                if shingle in bit_weights
            )
            > 0
        )

    def sum_weights(bag):
        return sum(
            count * weights.get(shingle, FULL_WEIGHT) for shingle, count in bag.items()
        )

    for doc_id, text in docs:
        padded_shingles = shingles(text) + [None] * max(
            bag.total() for bag in item_bags.values()
        )
        for item_id, bag in item_bags.items():
            matches = []
            for start in (
                position
                for position, shingle in enumerate(padded_shingles)
                if shingle in weights
            ):
                window = Counter(padded_shingles[start : start + bag.total()])
                similarity = sum_weights(window & bag) / sum_weights(window | bag)
                if similarity >= rule.least_similarity:
                    matches.append(
                        (
                            -similarity,
                            start,
                            int(
                                (
                                    compute_fingerprint(window)
                                    != compute_fingerprint(bag)
                                ).sum()
                            ),
                        )
                    )
            for neg_similarity, start, distance in sorted(
                match for match in matches if match[2] <= rule.radius
            )[:1]:
                yield doc_id, item_id, start, distance, -neg_similarity


def make_edited_leaks():
    rng = Random(7)
    items = [
        (n, f"{INSTRUCTION * (n % 2)} {generate_prose(100 + n, size)}")
        for n, size in enumerate([12, 30, 30, 55, 90, 140])
    ]
    items.append((6, "la li lo " * 9))
    docs = [(0, f"{INSTRUCTION} {generate_prose(50, 30)}")]
    for doc_id in range(1, 70):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        # Vary the prefix length so that some passages span a chunk boundary in their document.
        prefix = generate_prose(doc_id, rng.choice([0, 20, 1015, 1023, 1024]))
        docs.append(
            (
                doc_id,
                " ".join(
                    [prefix, *words, generate_prose(200 + doc_id, rng.choice([0, 30]))]
                ),
            )
        )
    return docs, items


def test_leaks_in_edited_passages_match_brute_force(spark):
    docs, items = make_edited_leaks()
    expected = list(brute_force_matches(docs, items, LeakRule()))
    assert 30 < len(expected) < len(docs) - 5 and any(row[3] > 4 for row in expected)
    assert_rows_equal(
        find_leaks(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)).drop(
            "identity"
        ),
        expected,
    )


def test_hamming_radius_search_is_exact_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    (docs, items), rule = make_edited_leaks(), LeakRule(
        least_similarity=0.5, radius=5, blocks=4
    )
    expected = list(brute_force_matches(docs, items, rule))
    assert max(row[3] for row in expected) == 5
    assert_rows_equal(
        find_leaks(
            documents(spark, docs), make_df(spark, items, ITEM_SCHEMA), rule
        ).drop("identity"),
        expected,
    )


def test_repeated_shingle_overlap_is_capped_at_count_in_item(spark):
    rng = Random(3)
    rule = LeakRule(least_similarity=0.4, radius=19)
    texts = [
        " ".join(rng.choices(["la", "li"], k=size))
        for size in [20, 40, 68, 69, 132, *range(30, 300, 30)]
    ]
    items = list(enumerate(texts[:5]))
    docs = list(enumerate(texts))
    expected = list(brute_force_matches(docs, items, rule))
    assert sum(similarity < 1 for *_, similarity in expected) > 20
    assert_rows_equal(
        find_leaks(
            documents(spark, docs), make_df(spark, items, ITEM_SCHEMA), rule
        ).drop("identity"),
        expected,
    )


def test_long_item_is_compared_without_truncation(spark):
    words = LONG_TEXT.split()[:20_000]
    docs = [(1, ["other"] * 50 + words), (2, words[:19_000]), (3, words[:16_500])]
    benchmark = make_df(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    leaks = find_leaks(
        documents(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in docs]),
        benchmark,
    )
    assert_rows_equal(
        leaks.selectExpr("doc_id", "start_word", "similarity"),
        [(1, 50, 1.0), (2, 0, 18_996 / 20_996)],
    )


@pytest.mark.parametrize("broadcast_rows", [rows.BROADCAST_ROWS, 0])
def test_finds_items_shorter_than_one_shingle(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", broadcast_rows)
    # The benchmark items are synthetic.
    texts = [
        "Quark",
        "red fox",
        "Red, fox!",
        "one red fox",
        "how far is it",
        "天空为什么是蓝的，请解释。",
        "a b c d e",
    ]
    items = list(enumerate([*texts, generate_prose(9, 30)]))
    docs = [
        f"{generate_prose(1, prefix_len)} {item} {generate_prose(2, suffix_len)}"
        for _, item in items
        for prefix_len in (0, 1, 20)
        for suffix_len in (0, 9)
    ]
    docs = list(
        enumerate(
            [*docs, "so quark and quark", "quarks of a fox red", "how far is", "", None]
        )
    )

    def find_match_offsets(item, text):
        item_words, doc_words = (
            regex.findall(WORD, (value or "").upper()) for value in (item, text)
        )
        return [
            start
            for start in range(len(doc_words))
            if doc_words[start : start + len(item_words)] == item_words
        ]

    expected = [
        (doc_id, item_id, start, 0, 1.0)
        for doc_id, text in docs
        for item_id, item in items
        for start in find_match_offsets(item, text)[:1]
    ]
    assert_rows_equal(
        find_leaks(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)).drop(
            "identity"
        ),
        expected,
    )


def test_drops_leaks_when_benchmark_has_only_short_items(spark):
    clean_rows = [(1, f"{generate_prose(1, 20)} fox red"), (2, None)]
    docs = documents(
        spark,
        [
            *clean_rows,
            *[(None, f"{generate_prose(2, 20)} red fox {generate_prose(3, 20)}")] * 2,
        ],
    )
    assert_filtered_docs(
        drop_leaks(docs, make_df(spark, [(None, "Red fox")], ITEM_SCHEMA)),
        docs,
        clean_rows,
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, awkward):
    suffix = "!! ".join(LONG_TEXT.split()[-20:]).upper()
    items = [
        (1, suffix),
        (1, suffix),
        (None, suffix),
        (2, generate_prose(3, 40)),
        (3, generate_prose(4, 40)),
        (4, generate_prose(1, 40)),
    ]
    benchmark = make_df(
        spark, [*items, (5, "Word."), (6, None), (7, ""), (8, "?!")], ITEM_SCHEMA
    ).selectExpr("*", "1 AS item")
    expected = [
        (8, 1, 59_980),
        (8, None, 59_980),
        (11, 2, 0),
        (None, 3, 0),
        (10, 4, 0),
        (4, 5, 0),
        (5, 5, 0),
    ]
    assert_rows_equal(
        find_leaks(awkward, benchmark).select("doc_id", "item_id", "start_word"),
        expected,
    )
    leaked_texts = {
        LONG_TEXT,
        generate_prose(3, 40),
        generate_prose(4, 40),
        generate_prose(1, 40),
        "word",
        "WORD",
    }
    assert_filtered_docs(
        drop_leaks(awkward, benchmark),
        awkward,
        [row for row in EDGE_CASE_DOCS if row[1] not in leaked_texts],
    )


def test_empty_benchmark_keeps_all_documents(spark, awkward):
    assert_filtered_docs(
        drop_leaks(awkward, make_df(spark, [], ITEM_SCHEMA)), awkward, EDGE_CASE_DOCS
    )


def test_query_reports_only_quoted_items(spark, data_dirs):
    def read_normalized_texts(table, id_column):
        texts = read_table_rows(data_dirs["sample"], table, id_column, "text")
        return [
            (row_id, f" {' '.join(regex.findall(WORD, text.upper()))} ")
            for row_id, text in texts
        ]

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert (
        sorted(
            collect_rows(
                queries.report_benchmark_leaks(spark, data_dirs["sample"]).select(
                    "doc_id", "item_id"
                )
            )
        )
        == expected
    )
