"""Track a stream's high-water mark, such as its maximum event time or seq."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.errors import InvalidInputError
from boughline.sources.batch_tables import CompactingLog
from boughline.sources.topics import NODES


class HighWaterMark:
    """A running maximum of integers that survives restarts and batch retries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._marks = CompactingLog(spark, path, "mark decimal(20, 0)")
        self._known: dict[int, int | None] = {0: None}

    def before(self, batch_id: int) -> int | None:
        """Return the maximum value across all earlier batches, or None if there is none."""
        if batch_id not in self._known:
            mark = self._marks.read(batch_id).agg(F.max("mark")).first()[0]
            self._known = {batch_id: None if mark is None else int(mark)}
        return self._known[batch_id]

    def advance(self, df: DataFrame, value_col: Column | str, batch_id: int) -> None:
        """Update the mark with the maximum of ``value_col`` in a batch."""
        self.advance_to(df.agg(F.max(value_col)).first()[0], batch_id)

    def advance_to(self, batch_max: int | None, batch_id: int) -> None:
        """Advance the mark to ``batch_max`` if it exceeds the previous mark."""
        prev_mark = self.before(batch_id)
        mark = max(
            (value for value in (prev_mark, batch_max) if value is not None),
            default=None,
        )
        if mark != prev_mark:
            self._marks.append(
                self._spark.sql(f"SELECT CAST('{mark}' AS decimal(20, 0)) AS mark"),
                batch_id,
            )
        self._known = {batch_id: prev_mark, batch_id + 1: mark}


class SeqOrderValidator:
    """Fails an order-dependent job when a batch arrives out of seq order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._last_turn = HighWaterMark(spark, path)

    def admit(self, messages: DataFrame, batch_id: int) -> None:
        """Raise unless all ``messages`` sort after those of earlier batches. Nodes sort first when seq is equal."""
        sort_key = F.expr(f"CAST(seq AS decimal(19, 0)) * 2 + int(topic <> '{NODES}')")
        min_key, max_key = messages.agg(F.min(sort_key), F.max(sort_key)).first()
        prev_max = self._last_turn.before(batch_id)
        if None not in (min_key, prev_max) and min_key <= prev_max:
            raise InvalidInputError(
                f"Batch {batch_id} is out of order: it has seq {int(min_key) // 2}, but {prev_max // 2} came before."
            )
        self._last_turn.advance_to(None if max_key is None else int(max_key), batch_id)
