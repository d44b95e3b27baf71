"""Test exact round trips of token ids, wavelet matrices and shard files."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate
from random import Random
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from zstandard import ZstdError

from boughline.llm import queries, tasks, tokens
from boughline.llm.token_shards import Shard, TokenShards, write_token_shards
from boughline.llm.tokens import Encoder
from boughline.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ids_to_bytes,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2028\u0301aeS1'.,ΣİßÉ한\U0001f9f6",
    "'s",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    encoder = Encoder.from_file(path, 7)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(5):
        texts = [
            "",
            generate_prose(1, 300),
            *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(300)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.sampled_from([0, 1, 511, 512, 513, 1024, 5000]),
    st.sampled_from([1, 2, 5, 256, 49_408, 2**32]),
    st.integers(0),
)
def test_wavelet_matrix_queries_match_numpy(size, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=size)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, vocab_size, 2**40, *ids[-3:].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == (ids == token).sum()
        assert (
            matrix.count(token, size // 3, size // 2)
            == (ids[size // 3 : size // 2] == token).sum()
        )


def test_batches_uncached_words_even_when_some_contain_separator():
    encoder = queries.load_corpus_encoder(7)
    loaded_tokenizer = tokens._LoadedTokenizer(encoder.definition)
    text = " ".join(["`", "a`b", *(f"word{n}" for n in range(5000))])
    with patch.object(
        loaded_tokenizer, "_encode_each", wraps=loaded_tokenizer._encode_each
    ) as spy:
        ids, _ = loaded_tokenizer.encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(encoder.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert sum(len(call.args[0]) for call in spy.call_args_list) < 200


@pytest.mark.parametrize("size", [3 << 16, (3 << 16) + 5])
def test_decodes_large_wavelet_matrix_with_constant_bit_runs(size):
    ids = np.random.default_rng(1).integers(70_000, size=size)
    ids[: 1 << 16], ids[1 << 16 : 2 << 16] = 0, 2**17 - 1
    assert WaveletMatrix.of(ids).decode().tolist() == ids.tolist()


def test_rejects_corrupt_or_non_shard_file():
    shard_bytes = Shard(
        pa.array([1]), np.array([0, 999]), WaveletMatrix.of(np.arange(999))
    ).to_bytes()
    # The last byte is corrupted on purpose.
    with pytest.raises(ZstdError):
        Shard.from_bytes(shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1]))
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(b"other" + shard_bytes)


@pytest.fixture(scope="module")
def written(spark, awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shards") / "with space and 100%")
    write_token_shards(awkward, path, queries.load_corpus_encoder(1), shard_tokens=100)
    return path, TokenShards(spark, path)


def test_edge_case_docs_round_trip_in_doc_id_order(written, ids_of):
    _, shards = written
    doc_rows = collect_rows(shards.documents().orderBy("start"))
    assert_rows_equal(
        [(row[0], row[3]) for row in doc_rows],
        [(doc_id, ids_to_bytes([*ids_of(text), 1])) for doc_id, text in EDGE_CASE_DOCS],
    )
    assert [row[1] for row in doc_rows] == list(
        accumulate((row[2] for row in doc_rows[:-1]), initial=0)
    )
    assert [row[0] for row in doc_rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None
    )
    assert shards.manifest.count() > 3


def test_fetches_counts_and_locates_tokens_in_shards(written, ids_of):
    _, shards = written
    doc_rows, (word_token,) = collect_rows(shards.documents()), ids_of("word")
    assert_rows_equal(
        shards.fetch([2, 11, 12]), [row for row in doc_rows if row[0] in (2, 11)]
    )
    counts = Counter(
        token for row in doc_rows for token in np.frombuffer(row[3], "<u4").tolist()
    )
    assert_rows_equal(
        shards.count([1, word_token, 2**20]),
        [(token, counts[token]) for token in (1, word_token, 2**20)],
    )
    assert_rows_equal(
        shards.locate(1),
        [
            (doc_id, num_tokens - 1, start + num_tokens - 1)
            for doc_id, start, num_tokens, _ in doc_rows
        ],
    )


def test_does_not_overwrite_existing_output(written, awkward):
    with pytest.raises(FileExistsError):
        write_token_shards(awkward, written[0], queries.load_corpus_encoder(1))


def test_empty_input_writes_no_shards(nothing, tmp_path):
    assert (
        write_token_shards(nothing, str(tmp_path), queries.load_corpus_encoder(1))
        .documents()
        .isEmpty()
    )


def test_query_reports_offset_token_count_and_checksum_per_document(
    spark, data_dirs, ids_of
):
    start, expected = 0, []
    for doc_id, text in sorted(
        read_table_rows(data_dirs["sample"], "documents", "doc_id", "text")
    ):
        ids = [*ids_of(text), 1]
        expected.append((doc_id, start, len(ids), crc32(ids_to_bytes(ids))))
        start += len(ids)
    result = queries.report_sharded_tokens(spark, data_dirs["sample"])
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_rows_equal(result, expected)
