"""Sum word votes for every (entity, label) pair without materializing the cross join.

Entities and labels are hash-partitioned into blocks, and each pair of blocks is a *tile* processed by one
task. Sums are computed in small batches within that task, so disk and memory usage do not scale with the
number of pairs, although runtime does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boughline.scratch import materialize_measuring

Runs = Iterator[tuple[slice, np.ndarray]]
"""Batches of a tile's entities, each a row slice and a matrix of vote sums with one column per label."""

TileReader = Callable[[pa.Table, pa.Table, Runs], pa.Table]
"""Builds output rows from a tile's entities, labels and vote sums.

Use a nested function, which is pickled by value, so that workers do not need this library installed.
"""

TILE_ENTRIES = 1 << 20
_PARALLEL_BLOCKS = 12
_VOTE_BATCH_SIZE = 1 << 16


def group_votes_by_label(evidence: DataFrame) -> DataFrame:
    """Aggregate rows of ``word``, ``label`` and ``vote`` into one ``votes`` array per label."""
    return evidence.groupBy("label").agg(
        F.expr("collect_list(struct(word, double(vote) AS vote)) AS votes")
    )


def tally_votes(
    entities: DataFrame, labels: DataFrame, reader: TileReader, schema: str
) -> DataFrame:
    """Apply ``reader`` to each tile of ``entities`` (with ``words``) and ``labels`` (with ``votes``).

    Each (entity, label) pair falls in exactly one tile, and labels are sorted within a tile. Additional
    columns are passed through to the reader.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_batches(words: pa.ListArray, votes: pa.ListArray) -> Runs:
        encoded = votes.flatten().field("word").dictionary_encode()
        num_labels = len(votes)
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        label_indices = votes.value_parent_indices().to_numpy()[order]
        weights = votes.flatten().field("vote").to_numpy()[order]
        labels_per_word = np.bincount(
            encoded.indices.to_numpy(), minlength=len(encoded.dictionary) + 1
        )

        word_ids = (
            pc.index_in(words.flatten(), value_set=encoded.dictionary)
            .fill_null(len(encoded.dictionary))
            .to_numpy()
        )
        rows = words.value_parent_indices().to_numpy()
        lengths = labels_per_word[word_ids]
        ends = labels_per_word.cumsum()[word_ids]
        row_offsets = np.searchsorted(rows, np.arange(len(words) + 1))
        cumulative_cost = (np.bincount(rows, lengths, len(words)) + num_labels).cumsum()
        for start, stop in pairwise(
            [
                *np.unique(cumulative_cost // _VOTE_BATCH_SIZE, return_index=True)[1],
                len(words),
            ]
        ):
            span = slice(row_offsets[start], row_offsets[stop])
            vote_indices = np.arange(lengths[span].sum()) + np.repeat(
                ends[span] - lengths[span].cumsum(), lengths[span]
            )
            cells = (
                np.repeat((rows[span] - start) * num_labels, lengths[span])
                + label_indices[vote_indices]
            )
            sums = np.bincount(
                cells, weights[vote_indices], (stop - start) * num_labels
            )
            yield slice(start, stop), sums.reshape(-1, num_labels)

    def read_tile(entities: pa.Table, labels: pa.Table) -> pa.Table:
        if not (len(entities) and len(labels)):
            return arrow_schema.empty_table()
        labels = labels.sort_by("label")
        result = reader(
            entities,
            labels,
            iter_batches(
                entities["words"].combine_chunks(), labels["votes"].combine_chunks()
            ),
        )
        return pa.concat_tables(
            [arrow_schema.empty_table(), result], promote_options="permissive"
        ).cast(arrow_schema)

    entities, entity_metrics = materialize_measuring(
        entities, entries=F.sum(F.size("words"))
    )
    labels, label_metrics = materialize_measuring(
        labels, entries=F.sum(F.size("votes"))
    )
    num_tokens = entity_metrics["entries"] or 0
    num_votes = label_metrics["entries"] or 0
    # Use smaller entity blocks on small inputs, so there are enough tiles to run in parallel.
    row_blocks = max(
        num_tokens // TILE_ENTRIES + 1,
        min(_PARALLEL_BLOCKS * num_tokens // TILE_ENTRIES + 1, _PARALLEL_BLOCKS),
    )
    column_blocks = num_votes // TILE_ENTRIES + 1

    def partition_by_tile(df: DataFrame, row_sql: str, column_sql: str) -> DataFrame:
        return df.selectExpr(
            "*", f"{row_sql} AS _row", f"{column_sql} AS _column"
        ).repartition(2 * row_blocks * column_blocks, "_row", "_column")

    left = partition_by_tile(
        entities,
        f"pmod(hash({entities.columns[0]}), {row_blocks})",
        f"explode(sequence(0, {column_blocks - 1}))",
    )
    right = partition_by_tile(
        labels,
        f"explode(sequence(0, {row_blocks - 1}))",
        f"pmod(hash(label), {column_blocks})",
    )
    return (
        left.groupBy("_row", "_column")
        .cogroup(right.groupBy("_row", "_column"))
        .applyInArrow(read_tile, schema)
    )
