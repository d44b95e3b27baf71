"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boughline.llm.tasks import WordCache, TokenizedTexts

_TEXT_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 64
_SEPARATOR = "`"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WHITESPACE_PROBE = " One two  three,\tfour .\n\n5 6\r\nit 's\x0bé\x0c- - "


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer definition, shipped to executors, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoder:
        """Load a tokenizer file. The file only needs to exist on the machine that builds the query."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the text offsets.

        No other special tokens are added, and no truncation or padding is applied.
        """
        ids, offsets = _load_tokenizer(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and serialize each slice as a binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class _LoadedTokenizer:
    """A tokenizer instance local to one worker process.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In that
    case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = (
            self._encode_each(pa.array([_SEPARATOR])).flatten().to_pylist()
        )
        self._memo = (
            WordCache(self._encode_words) if self._drops_white_space() else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            id_lists = self._encode_each(texts)
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = TokenizedTexts.of(texts)
        id_lists = self._memo(words.distinct).take(words.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode batches of separator-terminated words as single texts to amortize the per-text overhead.

        Falls back to encoding words individually when the separator's token id is ambiguous.
        """
        if len(self._separator_ids) != 1 or not len(words):
            return self._encode_each(words)
        offsets = np.append(np.arange(0, len(words), _WORD_BATCH_SIZE), len(words))
        terminated = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        encoded = self._encode_each(
            pc.binary_join(pa.ListArray.from_arrays(offsets, terminated), " ")
        )
        ids = encoded.flatten().to_numpy()
        batch_idx = encoded.value_parent_indices().to_numpy()
        can_split = np.bincount(
            batch_idx[ids == self._separator_ids[0]], minlength=len(encoded)
        ) == np.diff(offsets)
        ids = ids[can_split[batch_idx]]
        is_batched = np.repeat(can_split, np.diff(offsets))
        ends = np.flatnonzero(ids == self._separator_ids[0])
        batched_ids = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        positions = (
            np.where(
                is_batched,
                is_batched.cumsum(),
                len(batched_ids) + (~is_batched).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, self._encode_each(words.filter(~is_batched))]
        ).take(positions)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = (
                texts[start : start + _TEXT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_WHITESPACE_PROBE, *(token.content for token in added_tokens)]
        )
        return (
            self._encode_each(pa.array([probe])).flatten()
            == self._encode_each(pa.array(probe.split())).flatten()
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _LoadedTokenizer:
    return _LoadedTokenizer(definition)
