"""Expected request latency, modelled as a product of host, server, method and hour-of-day effects.

The effects are additive on a log scale. They are fitted stagewise, each as the regularised mean residual of the
previous stages. Host cardinality is too high for a coefficient vector, so each stage stores a table of effects.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log,
    pmod,
    sqrt,
    stddev_pop,
)

from accesswatch.functions.periods import DAY, HOUR
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.files import Location
from accesswatch.storage.scratch import materialize


class Stage(NamedTuple):
    """Factors fitted in one stage. ``prior`` is a pseudo-count that shrinks the effects of rare levels toward zero."""

    name: str
    factors: tuple[str, ...]
    prior: float
    half_life_days: float = float("inf")


# The last stage applies time decay to track hosts whose latency changed with a release.
STAGES = (
    Stage("host", ("host",), prior=1),
    Stage("circumstances", ("server", "method", "hour_of_day"), prior=20),
    Stage("recent_host", ("host",), prior=5, half_life_days=1.5),
)

_EFFECTS_SCHEMA = "factor string, level string, effect double"


def _with_features(events: DataFrame) -> DataFrame:
    hour_of_day = floor(pmod("event_sec", lit(DAY)) / HOUR).cast("string")
    return events.filter(col("request_time") > 0).withColumns(
        {"log_time": log("request_time"), "hour_of_day": hour_of_day}
    )


def _regularised_mean_residual(stage: Stage) -> Column:
    weight = col("requests") * F.pow(0.5, col("age_days") / stage.half_life_days)
    return F.sum(weight * (col("log_time") - col("predicted_log_time"))) / (
        F.sum(weight) + stage.prior
    )


class LatencyModel:
    """A persisted latency model. :meth:`fit` writes to a new folder, and :meth:`predict` loads all state from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def fit(self, events: DataFrame, cutoff_sec: int) -> "LatencyModel":
        """Fit the model on events before the cutoff that have a positive request time."""
        age_days = floor((cutoff_sec - 1 - col("event_sec")) / DAY).alias("age_days")
        training_stats = (
            _with_features(events.filter(col("event_sec") < cutoff_sec))
            .groupBy(
                *dict.fromkeys(factor for stage in STAGES for factor in stage.factors),
                age_days,
            )
            .agg(count("*").alias("requests"), avg("log_time").alias("log_time"))
        )
        training_stats = materialize(training_stats, "cells")
        (overall_mean,) = training_stats.agg(
            F.sum(col("requests") * col("log_time")) / F.sum("requests")
        ).first()
        if not self.folder.add_file("overall_mean", repr(overall_mean or 0.0)):
            raise FileExistsError(f"{self.folder.path} already holds a model")
        for stage_index, stage in enumerate(STAGES):
            levels = array(
                *[
                    expr(f"struct('{name}' AS factor, {name} AS level)")
                    for name in stage.factors
                ]
            )
            residuals = self._apply(training_stats, STAGES[:stage_index]).select(
                "*", inline(levels)
            )
            effects = residuals.groupBy("factor", "level").agg(
                _regularised_mean_residual(stage).alias("effect")
            )
            effects.write.parquet((self.folder / stage.name).path)
        return self

    def predict(self, events: DataFrame) -> DataFrame:
        """Return events with a positive request time, adding ``log_time`` and ``predicted_log_time``."""
        return self._apply(_with_features(events), STAGES).drop("hour_of_day")

    def _apply(self, df: DataFrame, stages: tuple[Stage, ...]) -> DataFrame:
        """Compute ``predicted_log_time`` from the given stages. Levels unseen in training contribute zero."""
        df = df.withColumn(
            "predicted_log_time", lit(float((self.folder / "overall_mean").read_text()))
        )
        for stage in stages:
            effects = self.spark.read.schema(_EFFECTS_SCHEMA).parquet(
                (self.folder / stage.name).path
            )
            for name in stage.factors:
                factor_effects = effects.filter(col("factor") == name).select(
                    col("level").alias(name), "effect"
                )
                df = (
                    null_safe_join(df, factor_effects, [name], "left")
                    .withColumn(
                        "predicted_log_time",
                        col("predicted_log_time") + coalesce("effect", lit(0.0)),
                    )
                    .drop("effect")
                )
        return df


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count, bias, RMSE and standard deviation of the target ``log_time``."""
    error = col("predicted_log_time") - col("log_time")
    return predictions.agg(
        count("*").alias("events"),
        avg(error).alias("bias"),
        sqrt(avg(error * error)).alias("rmse"),
        stddev_pop("log_time").alias("log_time_sd"),
    )
