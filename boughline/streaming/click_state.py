"""Stateful click deduplication and sessionization, with no limit on lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.clicks.journeys import VISITOR_KEY, clicks_to_visits, merge_visits
from boughline.clicks.parse import DEFAULT_COUNTRY, TEXT_FIELDS, parse_clicks
from boughline.functions.times import MINUTE
from boughline.operators.relational import anti_join
from boughline.scratch import materialize, materialize_with_range
from boughline.sources.batch_tables import BatchLog, CompactingLog, MergeTable
from boughline.streaming.job import MicroBatchJob


class ClickDedupJob(MicroBatchJob):
    """Appends each valid ``line_id`` to ``output/clicks`` exactly once.

    Duplicates within a batch are combined before the shuffle. Ids are mostly increasing, so
    deduplication against earlier batches can skip nearly all of their files.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        text_fields_ddl = ", ".join(f"{name} string" for name in TEXT_FIELDS)
        schema = (
            f"line_id bigint, logged_at timestamp, {text_fields_ddl}, time_spent int"
        )
        self._clicks = BatchLog(spark, f"{output}/clicks", schema)
        self._landed = CompactingLog(spark, self.state_path("landed"), "line_id bigint")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        clicks, in_range = materialize_with_range(
            parse_clicks(batch_df).distinct(), "line_id"
        )
        existing_ids = self._landed.read(
            batch_id, matching=clicks.select("line_id")
        ).filter(in_range)
        self._landed.append(
            self._clicks.append(anti_join(clicks, existing_ids), batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self._clicks.read()


class VisitJob(MicroBatchJob):
    """Sessionizes clicks by user and website into ``output/visits``. Late clicks may extend or merge visits."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        gap_seconds: int = MINUTE,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._gap_seconds = gap_seconds
        self._visits = MergeTable(
            spark,
            f"{output}/visits",
            "user_id string, website string, visit_start timestamp, visit_end timestamp,"
            " clicks bigint, total_time bigint",
            [*VISITOR_KEY, "visit_start"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            merge_visits(
                clicks_to_visits(parse_clicks(batch_df, self._country)),
                self._gap_seconds,
            )
        )
        existing = materialize(
            self._visits.read(batch_id, matching=incoming.select(*VISITOR_KEY))
        )
        merged = merge_visits(existing.unionByName(incoming), self._gap_seconds)
        superseded = anti_join(existing, merged.select(*self._visits.keys))
        self._visits.merge(anti_join(merged, existing), batch_id, delete=superseded)

    def result(self) -> DataFrame:
        return self._visits.read()
