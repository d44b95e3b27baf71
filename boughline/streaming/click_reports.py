"""Compute all five window reports in a single pass over the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boughline.clicks.parse import DEFAULT_COUNTRY, parse_clicks
from boughline.clicks.windows import (
    WINDOW_KEY,
    WINDOW_SECONDS,
    find_busiest_sites,
    find_quietest_sites,
    with_window,
)
from boughline.operators.relational import anti_join
from boughline.scratch import materialize_with_range
from boughline.sources.batch_tables import CompactingLog, MergeTable, SummaryTable
from boughline.streaming.click_counts import COUNT_SCHEMA
from boughline.streaming.job import MicroBatchJob

_WINDOW_SCHEMA = "window_start timestamp, website string"


class ClickReportJob(MicroBatchJob):
    """Maintains the ``clicks``, ``busiest``, ``quietest``, ``users`` and ``time`` tables under ``output``.

    Late clicks update their event-time window in every table. Distinct user counts are exact. Each window's
    users are stored as rows rather than one set per website, so a hot key is distributed across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        country: str = DEFAULT_COUNTRY,
        window_seconds: int = WINDOW_SECONDS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._country = country
        self._window_seconds = window_seconds
        self._seen = CompactingLog(
            spark, self.state_path("seen"), f"{_WINDOW_SCHEMA}, user_id string"
        )
        self._totals = SummaryTable(
            spark,
            self.state_path("totals"),
            f"{COUNT_SCHEMA}, total_time bigint, users bigint",
            WINDOW_KEY,
            clicks="sum(clicks)",
            total_time="sum(total_time)",
            users="sum(users)",
        )
        self.clicks = MergeTable(spark, f"{output}/clicks", COUNT_SCHEMA, WINDOW_KEY)
        self.busiest = MergeTable(
            spark, f"{output}/busiest", COUNT_SCHEMA, ["window_start"]
        )
        self.quietest = MergeTable(
            spark, f"{output}/quietest", COUNT_SCHEMA, ["window_start"]
        )
        self.users = MergeTable(
            spark, f"{output}/users", f"{_WINDOW_SCHEMA}, users bigint", WINDOW_KEY
        )
        self.time = MergeTable(
            spark, f"{output}/time", f"{_WINDOW_SCHEMA}, avg_time double", WINDOW_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        clicks = with_window(
            parse_clicks(batch_df, self._country), self._window_seconds
        )
        user_totals = clicks.groupBy(*WINDOW_KEY, "user_id").agg(
            F.expr("count(*) AS clicks"), F.expr("sum(time_spent) AS total_time")
        )
        user_totals, in_range = materialize_with_range(user_totals, "window_start")
        seen_users = self._seen.read(
            batch_id, matching=user_totals.select(*WINDOW_KEY)
        ).filter(in_range)
        new_users = self._seen.append(
            anti_join(user_totals, seen_users), batch_id
        ).selectExpr("*", "1 AS users")
        updated_totals = self._totals.add(
            user_totals.unionByName(new_users, allowMissingColumns=True), batch_id
        )

        for report in (self.clicks, self.users, self.time):
            report.merge(
                updated_totals.selectExpr("*", "total_time / clicks AS avg_time"),
                batch_id,
            )
        window_counts = self.clicks.read(
            batch_id + 1, matching=updated_totals.select("window_start")
        ).filter(in_range)
        self.busiest.merge(find_busiest_sites(window_counts), batch_id)
        self.quietest.merge(find_quietest_sites(window_counts), batch_id)

    def result(self) -> DataFrame:
        """Join the five reports into one row per window and website."""
        join_keys = list(WINDOW_KEY)
        return (
            self.clicks.read()
            .join(self.users.read(), join_keys)
            .join(self.time.read().select(*join_keys, "avg_time"), join_keys)
            .join(
                self.busiest.read().selectExpr(*join_keys, "true AS is_top"),
                join_keys,
                "left",
            )
            .join(
                self.quietest.read().selectExpr(*join_keys, "true AS is_bottom"),
                join_keys,
                "left",
            )
            .fillna(False)
        )
