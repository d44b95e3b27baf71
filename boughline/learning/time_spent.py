"""Predict dwell time: how long a user stays before their next click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.functions.times import period_number
from boughline.operators.relational import skew_safe_join, union_all
from boughline.scratch import materialize, materialize_measuring, scratch_scope
from boughline.sources.tables import replace_table

FEATURES = ["website", "network_name", "user_country"]

# L2 regularization strength: shrinks each effect towards 0 with the weight of this many clicks.
_SHRINKAGE = 2


def evaluate_time_model(clicks: DataFrame, model_path: str) -> DataFrame:
    """Train on six sevenths of the clicks, save the model, and predict ``ln(1 + time_spent)`` for the rest.

    Clicks whose ``logged_at`` second is divisible by 7 are held out. Log lines are deduplicated, and
    those with negative times are dropped.
    """
    deduplicated = (
        clicks.filter("time_spent >= 0")
        .select("line_id", "logged_at", "time_spent", *FEATURES)
        .distinct()
    )
    is_held_out = period_number("logged_at", 1) % 7 == 0
    examples = materialize(
        deduplicated.withColumns(
            {"actual": F.log1p("time_spent"), "held_out": is_held_out}
        )
    )
    with scratch_scope(clicks.sparkSession):
        model = replace_table(fit(examples.filter("NOT held_out")), model_path)
    return predict(examples.filter("held_out"), model).select(
        "line_id", "actual", "predicted"
    )


def fit(examples: DataFrame, sweeps: int = 3) -> DataFrame:
    """Fit a ridge regression for ``actual`` and return a table with one ``effect`` per ``feature`` and ``value``.

    The row with a null feature stores the global mean. Backfitting updates one feature at a time, setting
    its effects to the regularized mean of the partial residuals. That is one grouped aggregation regardless
    of cardinality. Least squares needs only the mean and count of each feature combination, so the
    examples are pre-aggregated.
    """
    groups = examples.groupBy(*FEATURES).agg(
        F.expr("avg(actual) AS actual"), F.expr("count(*) AS weight")
    )
    groups, metrics = materialize_measuring(
        groups, mean=F.expr("sum(actual * weight) / sum(weight)")
    )
    mean = F.lit(metrics["mean"] or 0.0)
    groups = groups.withColumns({f"of_{feature}": F.lit(0.0) for feature in FEATURES})
    for feature in FEATURES * sweeps:
        residual = F.col("actual") - sum(
            (F.col(f"of_{other}") for other in FEATURES if other != feature), mean
        )
        effect = F.sum(residual * F.col("weight")) / (F.sum("weight") + _SHRINKAGE)
        effects = groups.groupBy(feature).agg(effect.alias(f"of_{feature}"))
        groups = materialize(
            skew_safe_join(groups.drop(f"of_{feature}"), effects, feature)
        )
    effects = (
        groups.selectExpr(
            f"'{name}' AS feature", f"{name} AS value", f"of_{name} effect"
        )
        for name in FEATURES
    )
    return (
        union_all(effects)
        .distinct()
        .union(groups.sparkSession.range(1).select(F.lit(None), F.lit(None), mean))
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` column: the global mean plus each feature value's effect. Unseen values contribute 0."""
    df = df.withColumn(
        "predicted", F.lit(model.filter("feature IS NULL").first().effect)
    )
    for feature in FEATURES:
        effects = model.filter(F.col("feature") == feature).selectExpr(
            f"value AS {feature}", "effect"
        )
        joined = skew_safe_join(df, effects, feature, "left")
        df = joined.withColumn(
            "predicted", F.expr("predicted + zeroifnull(effect)")
        ).drop("effect")
    return df
