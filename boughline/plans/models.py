"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boughline.learning import (
    forecast,
    orphans,
    product_root,
    recommendations,
    segments,
    time_spent,
)
from boughline.plans.inputs import InputTables, output_path
from boughline.sources.tables import replace_table


def learn_product_root(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts a product's root from its name, then score held-out and unassigned products."""
    inputs = InputTables(spark, data_dir)
    model_path = output_path(spark, output, "root_model")
    return product_root.propose_roots(
        inputs.stored_products(), inputs.stored_nodes(), model_path
    )


def learn_orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a parent for each orphaned subtree from names and shared products, for manual review."""
    inputs = InputTables(spark, data_dir)
    return orphans.propose_parents(inputs.stored_nodes(), inputs.stored_products())


def learn_time_spent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts time spent from website, network and country, then score held-out clicks."""
    return time_spent.evaluate_time_model(
        InputTables(spark, data_dir).clicks(), output_path(spark, output, "time_model")
    )


def learn_user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into five behavioural segments, and write each segment's centroid and size."""
    segmented_users = segments.segment_users(InputTables(spark, data_dir).clicks())
    replace_table(
        segments.describe_segments(segmented_users),
        output_path(spark, output, "segments"),
    )
    return segmented_users.select("user_id", "clicks", "websites", "pace", "segment")


def learn_site_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new websites per user, alongside the website held out for evaluation."""
    return recommendations.evaluate_recommendations(
        InputTables(spark, data_dir).clicks()
    )


def learn_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per website to forecast the next minute's US clicks from the current minute."""
    return forecast.forecast_next_minute(InputTables(spark, data_dir).us_clicks())
