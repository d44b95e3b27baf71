"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Fingerprints are deduplicated first, then indexed in one hash table per segment. Each bucket probes a
small Hamming ball around its key, and candidates are verified against the full Hamming distance.
Every matching pair is found, but each task emits only a spanning forest of its edges, so a large
cluster of near-duplicates is never output as all of its pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boughline.llm.hamming import BITS, MultiIndex
from boughline.llm.rows import select_identity_and_text, deduplicate_by_group
from boughline.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    concat_ranges,
    slices_within_budget,
)
from boughline.operators.graphs import connected_components
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIZE = 512

_CHECKS_PER_PROBE = 100
_CHECK_BATCH_SIZE = 1 << 19
_HASH_BATCH_SIZE = 1 << 15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``identity`` and its SimHash ``fingerprint`` as a long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, counting duplicates. Text with fewer than ``shingle_words`` words
    forms a single shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_texts(texts: pa.Array) -> list[np.ndarray]:
        bits = [
            _majority_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.packbits(bits, bitorder="little").view("<i8")]

    return map_texts(
        select_identity_and_text(docs), fingerprint_texts, "fingerprint long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Duplicate rows are preserved, ``component_id`` is null only if every id in the component is null,
    and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    return skew_safe_join(members, component_ids, "group").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. On a tie, only one row is kept."""
    survivor_agg = F.min_by(
        "identity", F.struct(F.isnull("identity.doc_id"), "identity")
    )
    return deduplicate_by_group(
        docs, _assign_components(docs, shingle_words, max_distance), survivor_agg
    )


def find_spanning_edges(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same components as all ``fingerprint`` pairs within ``max_distance``.

    ``n_segments`` affects only performance and defaults to the cheapest option for the number of
    fingerprints. Buckets are split into tiles of about ``tile_size``, which are searched by different tasks.
    """
    fingerprints = materialize(df.select("fingerprint").distinct())
    index = (
        MultiIndex(max_distance, n_segments)
        if n_segments
        else _choose_cheapest_index(max_distance, fingerprints.count())
    )
    tiles = materialize(_build_tiles(fingerprints, index, tile_size))

    # Probe only from the smaller key, so each pair of neighbouring buckets is compared once.
    probes = (
        tiles.select("*", F.explode(index.flips("key")).alias("flip"))
        .filter("key ^ flip > key OR flip = 0 AND (tiles > 1 OR size(members) > 1)")
        .selectExpr(
            "key ^ flip AS key",
            "if(flip = 0, tile, 0) AS first_tile",
            "members AS queries",
        )
    )
    buckets = tiles.select("key", "tiles").distinct()
    tile_probes = skew_safe_join(probes, buckets, "key").selectExpr(
        "key", "explode(sequence(first_tile, tiles - 1)) AS tile", "queries"
    )
    blocks = skew_safe_join(tile_probes, tiles, ["key", "tile"]).select(
        "queries", "members"
    )
    return map_batches(
        blocks, partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        fingerprints.selectExpr("*", "fingerprint AS vertex"),
        find_spanning_edges(fingerprints, max_distance),
    )
    return components.selectExpr("identity", "fingerprint", "component AS group")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _choose_cheapest_index(max_distance: int, n_fingerprints: int) -> MultiIndex:
    """Choose by estimated search cost between probe radius one and radius two, which allows longer segments."""
    candidates = (
        MultiIndex(max_distance, max(2, max_distance // (radius + 1) + 1))
        for radius in (1, 2)
    )
    return min(
        candidates,
        key=lambda index: index.search_cost(n_fingerprints, _CHECKS_PER_PROBE),
    )


def _build_tiles(
    fingerprints: DataFrame, index: MultiIndex, tile_size: int
) -> DataFrame:
    entries = fingerprints.select(
        "fingerprint", F.explode(index.keys("fingerprint")).alias("key")
    )
    buckets = entries.groupBy("key").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    members = F.collect_list("fingerprint").alias("members")
    return (
        skew_safe_join(entries, buckets, "key")
        .groupBy("key", "tiles", tile)
        .agg(members)
    )


def _verify_candidates(blocks: Batches, max_distance: int) -> Batches:
    """Compare each block's queries with its members, incrementally reducing matches to a spanning forest."""
    forest = np.empty((2, 0), np.int64)
    for block in blocks:
        queries = block["queries"].flatten().to_numpy()
        members = block["members"].values.to_numpy()
        row_indices = np.repeat(
            np.arange(len(block)), block["queries"].value_lengths().to_numpy()
        )
        starts = block["members"].offsets.to_numpy()[row_indices]
        counts = block["members"].value_lengths().to_numpy()[row_indices]
        for chunk in slices_within_budget(counts, _CHECK_BATCH_SIZE):
            pairs = np.stack(
                [
                    np.repeat(queries[chunk], counts[chunk]),
                    members[concat_ranges(starts[chunk], counts[chunk])],
                ]
            )
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            if is_match.any():
                forest = _to_star_edges(np.hstack([forest, pairs[:, is_match]]))
            if forest.shape[1] > _CHECK_BATCH_SIZE:
                yield pa.record_batch(list(forest), ["a", "b"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace each connected component's edges with a star graph rooted at its smallest vertex."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots != np.arange(len(vertices)))
    return np.stack([vertices[roots[leaves]], vertices[leaves]])
