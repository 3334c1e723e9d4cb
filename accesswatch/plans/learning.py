"""Machine learning plans over historical data: classification, clustering, forecasting and anomaly detection.

A plan that saves a model publishes it, with its holdout metrics, as the next ``edition=<n>`` under ``out_dir``.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accesswatch.functions.periods import epoch_of
from accesswatch.models import abuse
from accesswatch.models.anomalies import compute_anomaly_scores
from accesswatch.models.clusters import cluster_clients
from accesswatch.models.expected_latency import LatencyModel, evaluate_predictions
from accesswatch.models.forecast import forecast_next_day
from accesswatch.sources.tables import read_table, stored_events
from accesswatch.storage.files import Location, OwnLocation
from accesswatch.storage.scratch import materialize, resolve_output_folder

QUALITY_FILE = "quality.json"

_log = logging.getLogger(__name__)


def _publish_model(
    staging_dir: OwnLocation, metrics: DataFrame, editions_dir: Location
) -> None:
    metrics_json = json.dumps(metrics.first().asDict())
    staging_dir.add_file(QUALITY_FILE, metrics_json)
    staging_dir.publish_as(edition := editions_dir.next_edition())
    _log.info("held-out quality of the model in %s: %s", edition.path, metrics_json)


def abusive_client_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-11-07T00:00:00Z",
) -> DataFrame:
    """Train on labels before ``cutoff``, save the model and its holdout metrics, and score every client."""
    editions_dir = Location(spark, resolve_output_folder(spark, out_dir))
    labels = read_table(spark, data_dir, "client_labels")
    events = stored_events(spark, data_dir)
    examples = materialize(
        abuse.build_labelled_examples(events, labels, epoch_of(cutoff)), "examples"
    )
    with editions_dir.draft() as staging_dir:
        abuse.train(examples, f"{staging_dir.path}/model")
        scored = abuse.score(examples, f"{staging_dir.path}/model")
        _publish_model(staging_dir, abuse.evaluate_holdout(scored), editions_dir)
    return scored.drop("label")


def expected_latency_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-11-03T00:00:00Z",
) -> DataFrame:
    """Train on events before ``cutoff``, save the model and its holdout metrics, and predict latency for the rest."""
    editions_dir = Location(spark, resolve_output_folder(spark, out_dir))
    events = stored_events(spark, data_dir)
    with editions_dir.draft() as staging_dir:
        model = LatencyModel(spark, f"{staging_dir.path}/model").fit(
            events, epoch_of(cutoff)
        )
        predictions = model.predict(events.filter(col("event_sec") >= epoch_of(cutoff)))
        predictions = materialize(
            predictions.select("record_id", "log_time", "predicted_log_time"),
            "predictions",
        )
        _publish_model(staging_dir, evaluate_predictions(predictions), editions_dir)
    return predictions


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into six clusters by volume, hosts, peak rate and errors."""
    return cluster_clients(stored_events(spark, data_dir))


def host_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-11-03T00:00:00Z"
) -> DataFrame:
    """Forecast each host's requests for the 24 hours from ``cutoff``, alongside the actual counts."""
    return forecast_next_day(stored_events(spark, data_dir), epoch_of(cutoff))


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per host and minute from volume, errors, clients, countries and latency."""
    return compute_anomaly_scores(stored_events(spark, data_dir))
