"""Replay a stored table through a streaming job in similarly sized batches, as in a backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boughline.scratch import COMPACT, new_scratch_path
from boughline.sources.folders import Folder


def build_range_predicates(df: DataFrame, order_col: str, num_ranges: int) -> list[str]:
    """Return SQL predicates that split the integer ``order_col`` into ascending ranges with similar row counts.

    Equal values share a range, so fewer ranges are returned if there are too few distinct values.
    """
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or [])
    )[:-1]
    lower_bounds = ["true", *(f"{order_col} > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{order_col} <= {boundary}" for boundary in boundaries), "true"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


class FileReplay:
    """Stages a table's unmodified rows as files and moves them into the ``inbox`` directory one batch at a time.

    All batches are written in one parallel pass. Each is moved with a single rename, so a stream
    watching ``inbox`` sees all of a batch's files at once.
    """

    def __init__(
        self,
        df: DataFrame,
        order_col: str,
        num_batches: int = 3,
        partition_by: Sequence[str] = (),
    ) -> None:
        spark = df.sparkSession
        root = new_scratch_path(spark, "replay")
        predicates = build_range_predicates(df, order_col, num_batches)
        when_clauses = " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        batched_df = df.selectExpr("*", f"CASE {when_clauses} END AS delivery")
        batched_df.write.options(**COMPACT).partitionBy(
            "delivery", *partition_by
        ).parquet(f"{root}/held")

        self.inbox = f"{root}/inbox"
        self._held, self._inbox = Folder(spark, f"{root}/held"), Folder(
            spark, self.inbox
        )
        batch_dirs = (f"delivery={i}" for i in range(len(predicates)))
        self._undelivered = [name for name in batch_dirs if self._held.contains(name)]
        self._inbox.create()

    def deliver_next(self) -> bool:
        """Move the next staged batch into the inbox. Return False if none remain."""
        if not self._undelivered:
            return False
        self._held.hand_over(self._undelivered.pop(0), self._inbox)
        return True

    def feed(self, query: StreamingQuery) -> None:
        """Process each remaining batch as a separate micro-batch of the running query, then stop the query."""
        try:
            while self.deliver_next():
                query.processAllAvailable()
        finally:
            query.stop()
