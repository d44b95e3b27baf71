"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into groups of bounded size. Each group reflects the corpus's length
distribution and is packed by a single task using only the lengths, so grouping adds an overhead of about
one sequence per group.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.llm.bin_search import pack
from boughline.llm.rows import broadcast_if_small, select_identity_and_text
from boughline.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    configure_workers,
    concat_ranges,
    slice_text_batches,
)
from boughline.llm.tokens import Encoder, ids_to_binary
from boughline.scratch import materialize, materialize_measuring

CAPACITY = 2048
PIECES_PER_GROUP = 1 << 15


def encode_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every piece except a document's last has ``capacity`` token ids, stored as little-endian unsigned
    32-bit integers. Null or empty text produces one piece containing only the end token. Duplicate rows
    produce duplicate pieces, and null document ids are preserved.
    """

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": ids_to_binary(ids, bounds),
                }
            )

    texts = select_identity_and_text(docs).select("identity.doc_id", "text")
    return map_batches(
        texts,
        split_into_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0.

    Existing columns with those names are overwritten and all others are preserved. Tied and duplicate
    rows each get their own position, and empty input returns no rows. Raises ``ValueError`` if any length
    is null or not between 1 and ``capacity``.
    """
    piece = F.struct("*").alias("piece")
    numbered, metrics = materialize_measuring(
        pieces.drop("sequence_id", "offset").select(
            piece, "length", F.monotonically_increasing_id().alias("number")
        ),
        pieces=F.count("*"),
        fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"Every piece needs a length between 1 and {capacity}.")

    group_id = F.pmod(
        F.xxhash64("number"), F.lit(metrics["pieces"] // group_pieces + 1)
    )
    configure_workers(pieces.sparkSession)
    assignments = (
        numbered.select(group_id.alias("group"), "number", "length")
        .groupBy("group")
        .applyInArrow(
            lambda table: _pack_group(table, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    return numbered.join(broadcast_if_small(materialize(assignments)), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``doc_ids``, ``offsets`` and token ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by("number")
    lengths = group["length"].to_numpy()
    bins = pack(lengths.tolist(), capacity)
    order = np.fromiter(chain.from_iterable(bins), int)
    counts = np.fromiter(map(len, bins), int)
    start_offsets = lengths_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "number": group["number"].take(order),
            "sequence_id": (group["group"][0].as_py() << 32)
            + np.repeat(np.arange(len(bins)), counts),
            "offset": start_offsets
            - np.repeat(start_offsets[lengths_to_offsets(counts)[:-1]], counts),
        }
    )
