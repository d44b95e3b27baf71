"""Forecast each website's clicks in the next minute from its count in the current minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boughline.functions.times import MINUTE, period_number
from boughline.scratch import materialize_measuring


def forecast_next_minute(clicks: DataFrame) -> DataFrame:
    """Forecast next-minute clicks with a least-squares AR(1) model per website, fitted over the log's full time range.

    The fit needs only five sums, and minutes without clicks contribute nothing to them, so no gap
    filling is required and all websites are fitted in one aggregation. The sums use exact arithmetic.
    """
    counts = clicks.groupBy(
        "website", period_number("logged_at", MINUTE).alias("minute")
    ).count()
    counts, metrics = materialize_measuring(
        counts, first=F.min("minute"), last=F.max("minute")
    )
    first_minute = metrics["first"] or 0
    last_minute = metrics["last"] or 0
    num_samples = last_minute - first_minute

    next_minute_spec = (
        Window.partitionBy("website").orderBy("minute").rangeBetween(1, 1)
    )
    series = counts.withColumns(
        {
            "x": F.col("count").cast("decimal(18, 0)"),
            "y": F.sum("count").over(next_minute_spec),
        }
    )
    sums = series.groupBy("website").agg(
        F.expr(f"sum(if(minute < {last_minute}, x, 0)) AS x"),
        F.expr(f"sum(if(minute > {first_minute}, x, 0)) AS y"),
        F.expr(f"sum(if(minute < {last_minute}, x * x, 0)) AS xx"),
        F.expr("sum(x * coalesce(y, 0)) AS xy"),
        F.expr(f"sum(if(minute = {last_minute}, count, 0)) AS last_clicks"),
    )
    slope = f"coalesce(try_divide(double({num_samples} * xy - x * y), double({num_samples} * xx - x * x)), 0D)"
    intercept = f"coalesce(try_divide(y - slope * x, {num_samples}), last_clicks)"
    fitted = sums.withColumn("slope", F.expr(slope)).withColumn(
        "intercept", F.expr(intercept)
    )
    forecast = "intercept + slope * last_clicks AS forecast"
    return fitted.selectExpr("website", "slope", "intercept", "last_clicks", forecast)
