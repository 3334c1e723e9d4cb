"""Abuse classifier trained on analyst labels. Features describe client behaviour and never include the IP address."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, try_divide, unix_seconds, when

from accesswatch.functions.statuses import CLIENT_ERROR, SERVER_ERROR
from accesswatch.models.profiles import build_client_profiles
from accesswatch.operators.ranks import latest_per_key
from accesswatch.storage.files import Location

NEUTRAL_SCORE = 0.5

_SCORE_DIGITS = 4


def build_labelled_examples(
    events: DataFrame, labels: DataFrame, holdout_sec: int
) -> DataFrame:
    """Return each client's ``features``, latest ``label`` and dataset ``split``.

    A client last labelled at or after ``holdout_sec`` is held out entirely: its earlier labels aren't trained on.
    """
    count_conditions = {
        "client_errors": CLIENT_ERROR.matches(),
        "server_errors": SERVER_ERROR.matches(),
        "denied": col("status").isin(401, 403),
        "not_found": col("status") == 404,
        "throttled": col("status") == 429,
        "posts": col("method") == "POST",
    }
    log_counts = [
        log1p(name)
        for name in (
            "requests",
            "hosts",
            "peak_minute",
            "active_minutes",
            *count_conditions,
        )
    ]
    rates = [col(name) / col("requests") for name in count_conditions]
    latest_labels = latest_per_key(
        labels.dropna(), ["client_ip"], ["labeled_at", "abusive"]
    )
    split = (
        when(col("abusive").isNull(), "unlabeled")
        .when(unix_seconds("labeled_at") < holdout_sec, "train")
        .otherwise("test")
    )
    return (
        build_client_profiles(events, count_conditions)
        .join(latest_labels, "client_ip", "left")
        .select(
            "client_ip",
            split.alias("split"),
            col("abusive").cast("int").alias("label"),
            array(*log_counts, *rates).alias("features"),
        )
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to a new path. Skipped unless the training split has both classes."""
    training = examples.filter("split = 'train'")
    if tuple(training.agg(F.min("label"), F.max("label")).first()) == (0, 1):
        LogisticRegression(regParam=0.02, tol=1e-4).fit(
            _vectorize_features(training)
        ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Replace ``features`` with ``score``: the predicted probability of abuse, or 0.5 if there is no saved model."""
    passthrough_cols = [name for name in examples.columns if name != "features"]
    if not Location(examples.sparkSession, model_path).exists():
        return examples.select(*passthrough_cols, lit(NEUTRAL_SCORE).alias("score"))
    predictions = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(examples)
    )
    return predictions.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row with the holdout set's client count per class and its area under the ROC curve (``auc``).

    Scores are rounded to four decimal places, so the unpartitioned window sorts at most 10,001 rows.
    """
    score_buckets = (
        scored.filter("split = 'test'")
        .groupBy(F.round("score", _SCORE_DIGITS).alias("level"))
        .agg(F.sum("label").alias("abusive"), F.sum(1 - col("label")).alias("others"))
    )
    negatives_below = F.sum("others").over(Window.orderBy("level")) - col("others") / 2
    positives = F.sum("abusive")
    negatives = F.sum("others")
    return score_buckets.withColumn("wins", col("abusive") * negatives_below).agg(
        positives.alias("abusive_clients"),
        negatives.alias("other_clients"),
        try_divide(try_divide(F.sum("wins"), positives), negatives).alias("auc"),
    )
