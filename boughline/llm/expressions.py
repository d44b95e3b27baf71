"""Shared column expressions for operators implemented with Spark built-ins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MergeFunction = Callable[[Column, Column], Column]

CHUNK_SIZE = 64


def evaluate_once(**columns: Column | str) -> Column:
    """Project named Columns or SQL expressions so that each is evaluated exactly once per row.

    Spark may inline an ordinary projection into downstream filters and loops, which would rescan a long
    text for each of its words. Generator arguments are never inlined.
    """
    aliased = (
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    return F.inline(F.array(F.struct(*aliased)))


def accumulate(values: Column, initial: Column, merge: MergeFunction) -> Column:
    """Compute a prefix scan: like ``aggregate``, but return ``initial`` and the state after each value.

    Spark copies the whole state array on every append. To limit copying, first compute only the starting
    state of each small chunk, then scan the chunks independently.
    """

    def get_chunk(index: Column) -> Column:
        return F.slice(values, index * CHUNK_SIZE + 1, CHUNK_SIZE)

    def scan_chunk(state: Column, index: Column) -> Column:
        return F.slice(
            _accumulate_states(get_chunk(index), state, merge), 1, CHUNK_SIZE
        )

    num_full_chunks = (F.size(values) / CHUNK_SIZE).cast("int")
    chunk_indices = F.slice(F.sequence(F.lit(0), num_full_chunks), 1, num_full_chunks)
    start_states = _accumulate_states(
        chunk_indices,
        initial,
        lambda state, index: F.aggregate(get_chunk(index), state, merge),
    )
    return F.flatten(F.transform(start_states, scan_chunk))


def _accumulate_states(values: Column, initial: Column, merge: MergeFunction) -> Column:
    def append_state(states: Column, value: Column) -> Column:
        return F.array_append(states, merge(F.element_at(states, -1), value))

    return F.aggregate(values, F.array(initial), append_state)
