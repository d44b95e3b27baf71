"""Measure how late log lines arrive, to help choose a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.functions.times import MICROS_PER_SECOND, micros_between
from boughline.operators.ordered import with_running_aggregates, max_before

_THRESHOLD_SECONDS = {"over_10s": 10, "over_2min": 120, "over_10min": 600}


def profile_lateness(lines: DataFrame) -> DataFrame:
    """Summarize per log how far its distinct lines lag behind the maximum event time seen earlier in any log."""
    distinct_lines = lines.select("line_id", "log_name", "logged_at").distinct()
    with_max_event_time = with_running_aggregates(
        distinct_lines, [], ["line_id"], latest=max_before("logged_at")
    )
    lateness_micros = F.greatest(micros_between("logged_at", "latest"), F.lit(0))
    return with_max_event_time.groupBy("log_name").agg(
        F.expr("count(*) AS line_count"),
        *(
            F.count_if(lateness_micros > seconds * MICROS_PER_SECOND).alias(name)
            for name, seconds in _THRESHOLD_SECONDS.items()
        ),
        F.max(lateness_micros).alias("max_late_micros"),
    )
