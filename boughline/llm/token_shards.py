"""Store a tokenized corpus as wavelet-matrix shards that support document reads, token counts and search.

``path/shards`` holds the shard files, whose names sort in ascending ``doc_id`` order. The Parquet table
``path/manifest``, written last, records each shard's start offset in the corpus. Each file is self-contained:

    magic "BLWM0001", then little-endian 64-bit counts of planes, tokens and documents
    one Zstandard frame with a checksum:
        document ids (int64), token offsets of the document boundaries (int64),
        the bit-planes (each padded to whole 512-bit blocks), one byte per document (1 if its id is null)
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.llm.files import (
    create_output_folder,
    make_part_file_name,
    open_file,
    publish,
)
from boughline.llm.rows import select_identity_and_text
from boughline.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from boughline.llm.tokens import Encoder, ids_to_binary
from boughline.llm.wavelet import BitPlane, WaveletMatrix
from boughline.operators.ordered import with_running_aggregates, sum_before
from boughline.scratch import materialize
from boughline.sources.folders import Folder

SHARD_TOKENS = 1 << 21

_MAGIC = b"BLWM0001"
_HEADER = struct.Struct("<8sQQQ")
_MANIFEST_ARROW_SCHEMA = pa.schema(
    {
        "shard": "string",
        "n_docs": "int64",
        "n_tokens": "int64",
        "low_id": "int64",
        "high_id": "int64",
    }
)
_MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, low_id long, high_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SHARDS_PER_TASK = 8


class Shard(NamedTuple):
    """A shard of complete documents. Document ``doc_ids[i]`` spans the tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.offsets.astype("<i8"),
            *(plane.packed for plane in self.tokens.planes),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        header = _HEADER.pack(
            _MAGIC, len(self.tokens.planes), self.tokens.size, len(self.doc_ids)
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard, raising an error if the content is corrupt or is not a shard file."""
        magic, n_planes, n_tokens, n_docs = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        body = np.frombuffer(zstandard.decompress(content[_HEADER.size :]), np.uint8)
        doc_ids, offsets, planes, is_null = np.split(
            body, [8 * n_docs, 16 * n_docs + 8, len(body) - n_docs]
        )
        tokens = WaveletMatrix(
            [BitPlane(packed, n_tokens) for packed in planes.reshape(n_planes, -1)]
        )
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            offsets.view("<i8"),
            tokens,
        )


class TokenShards:
    """Reader for :func:`write_token_shards` output. Returns token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = Folder(spark, path).full_path()
        self.manifest = spark.read.parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
        return self._from_shards(self.manifest, _read_all_documents, _DOCUMENT_SCHEMA)

    def fetch(self, doc_ids: Sequence[int]) -> DataFrame:
        """Like :meth:`documents` for a few ids, opening only their shards and decoding only their tokens."""
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        pruned_manifest = self.manifest.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(F.col("low_id"), F.col("high_id")),
            )
        )
        return self._from_shards(
            pruned_manifest,
            partial(_read_documents_by_id, doc_ids=list(doc_ids)),
            _DOCUMENT_SCHEMA,
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return each ``token`` with its number of ``occurrences``. An empty corpus returns no rows."""
        query_shard = partial(_counts, tokens=sorted(set(tokens)))
        counts = self._from_shards(
            self.manifest, query_shard, "token long, occurrences long"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def locate(self, token: int) -> DataFrame:
        """Return each occurrence's ``doc_id``, ``offset`` in that document and ``position`` in the corpus."""
        query_shard = partial(_find_token_occurrences, token=token)
        return self._from_shards(
            self.manifest, query_shard, "doc_id long, offset long, position long"
        )

    def _from_shards(
        self,
        manifest: DataFrame,
        query_shard: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        shard_dir = f"{self._path}/shards"

        def scan_shards(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(f"{shard_dir}/{entry['shard']}") as file:
                        shard = Shard.from_bytes(file.read())
                    yield pa.record_batch(query_shard(shard, entry["start"]))

        n_partitions = max(
            manifest.sparkSession.sparkContext.defaultParallelism,
            manifest.count() // _SHARDS_PER_TASK,
        )
        return map_batches(
            manifest.select("shard", "start").repartitionByRange(n_partitions, "shard"),
            scan_shards,
            schema,
        )


def write_token_shards(
    docs: DataFrame, path: str, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
) -> TokenShards:
    """Tokenize all documents and write them in ascending ``doc_id`` order to the new or empty directory ``path``.

    A shard ends after the document that brings it to ``shard_tokens``, so documents are never split.
    Null or empty text is encoded as just the end token. Null ids sort first, rows with duplicate ids are
    all written, ordered by a hash of their text, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    shard_dir = create_output_folder(
        spark, f"{create_output_folder(spark, path)}/shards"
    )
    # The input partition id comes last in the range key, so even exact duplicates are spread across partitions.
    sorted_docs = (
        select_identity_and_text(docs)
        .select("identity.*", "text", F.spark_partition_id().alias("origin"))
        .repartitionByRange("doc_id", "content_key", "origin")
        .sortWithinPartitions("doc_id", "content_key")
    )

    def write_partition(batches: Batches) -> Batches:
        for shard_index, shard in enumerate(
            _build_shards(batches, encoder, shard_tokens)
        ):
            file_name = make_part_file_name(shard_index, ".wm")
            with publish(f"{shard_dir}/{file_name}") as file:
                file.write(shard.to_bytes())
            sorted_doc_ids = shard.doc_ids.drop_null().to_pylist() or [None]
            entry = [
                file_name,
                len(shard.doc_ids),
                shard.tokens.size,
                sorted_doc_ids[0],
                sorted_doc_ids[-1],
            ]
            yield pa.record_batch(
                [[value] for value in entry], schema=_MANIFEST_ARROW_SCHEMA
            )

    manifest = materialize(map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA))
    with_running_aggregates(
        manifest, [], ["shard"], start=sum_before("n_tokens")
    ).write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


def _build_shards(
    batches: Batches, encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    """Group sorted documents into shards whose boundaries do not depend on the input batching."""
    doc_ids = pa.array([], pa.int64())
    offsets = np.zeros(1, np.int64)
    token_ids = np.empty(0, np.uint32)
    for batch in slice_text_batches(batches):
        batch_token_ids, batch_offsets = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        offsets = np.concatenate([offsets, batch_offsets[1:] + len(token_ids)])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= shard_tokens:
            n_docs = int(np.searchsorted(offsets, shard_tokens))
            end = offsets[n_docs]
            yield Shard(
                doc_ids[:n_docs],
                offsets[: n_docs + 1],
                WaveletMatrix.of(token_ids[:end]),
            )
            doc_ids = doc_ids[n_docs:]
            offsets = offsets[n_docs:] - end
            token_ids = token_ids[end:]
    if len(doc_ids):
        yield Shard(doc_ids, offsets, WaveletMatrix.of(token_ids))


def _read_all_documents(shard: Shard, start: int) -> dict:
    token_ids = ids_to_binary(shard.tokens.decode(), shard.offsets)
    lengths = np.diff(shard.offsets)
    return {
        "doc_id": shard.doc_ids,
        "start": start + shard.offsets[:-1],
        "n_tokens": lengths,
        "ids": token_ids,
    }


def _read_documents_by_id(shard: Shard, start: int, doc_ids: list[int]) -> dict:
    doc_indices = np.flatnonzero(pc.is_in(shard.doc_ids, pa.array(doc_ids, pa.int64())))
    doc_starts = shard.offsets[doc_indices]
    lengths = np.diff(shard.offsets)[doc_indices]
    token_ids = ids_to_binary(
        shard.tokens.access(concat_ranges(doc_starts, lengths)),
        lengths_to_offsets(lengths),
    )
    return {
        "doc_id": shard.doc_ids.take(doc_indices),
        "start": start + doc_starts,
        "n_tokens": lengths,
        "ids": token_ids,
    }


def _counts(shard: Shard, _start: int, tokens: list[int]) -> dict:
    counts = [shard.tokens.count(token) for token in tokens]
    return {
        "token": pa.array(tokens, pa.int64()),
        "occurrences": pa.array(counts, pa.int64()),
    }


def _find_token_occurrences(shard: Shard, start: int, token: int) -> dict:
    positions = shard.tokens.occurrences(token)
    doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
    return {
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": positions - shard.offsets[doc_indices],
        "position": start + positions,
    }
