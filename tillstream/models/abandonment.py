"""Predict the probability of cart abandonment as of a session's first add-to-cart event."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tillstream.functions.sql import literal, named_columns
from tillstream.operators.dedup import first_per_key, latest_versions
from tillstream.operators.rollups import IN_SESSION
from tillstream.operators.scoring import UNKNOWN
from tillstream.schemas import EVENT_TYPES
from tillstream.scratch import create_local_df

# Session features as of the first cart event. Price and brand come from the most expensive product added at that time.
FEATURES = {
    "cart_price": "log1p(greatest(price, 0))",
    "cart_unpriced": "price = 0",
    "cart_unbranded": f"brand = '{UNKNOWN}'",
    "seconds_before": "log1p(unix_seconds(first_cart_at) - unix_seconds(first_event_at))",
    "viewed_before": "(first_view_at <= first_cart_at) IS TRUE",
    "purchased_before": "(first_purchase_at <= first_cart_at) IS TRUE",
}


def build_examples(stored_facts: DataFrame) -> DataFrame:
    """Build one row per session with a cart event, containing ``first_cart_at``, ``first_purchase_at`` and `FEATURES`.

    Duplicates do not affect minimum timestamps, so only cart events are deduplicated. The join is one-to-one on session.
    """
    facts = stored_facts.filter(IN_SESSION)
    first_time_aggs = {
        f"first_{step}_at": f"min(IF(event_type = '{step}', event_time, NULL))"
        for step in EVENT_TYPES
    }
    first_times = facts.groupBy("user_session").agg(
        *named_columns(first_event_at="min(event_time)", **first_time_aggs)
    )
    carts = latest_versions(facts.filter("event_type = 'cart'"))
    first_carts = first_per_key(
        carts, ["user_session"], ["event_time", "price DESC", "brand"]
    )
    feature_cols = named_columns(
        **{name: f"CAST({expr} AS DOUBLE)" for name, expr in FEATURES.items()}
    )
    sessions = first_carts.join(first_times, "user_session")
    return sessions.select(
        "user_session", "first_cart_at", "first_purchase_at", *feature_cols
    )


def train(examples: DataFrame, until: datetime, model_path: str) -> None:
    """Fit a logistic regression on the `build_examples` rows before ``until`` and save it to a new directory.

    Purchases at or after the cutoff are ignored to avoid label leakage. One synthetic example per class is added, with
    mean feature values, so training succeeds even when the data is empty or has only one class.
    """
    labelled = examples.filter(f"first_cart_at < {literal(until)}").selectExpr(
        *FEATURES, f"IF(first_purchase_at < {literal(until)}, 0D, 1D) AS label"
    )
    feature_means = labelled.agg(
        *named_columns(**{name: f"coalesce(avg({name}), 0)" for name in FEATURES})
    )
    training = labelled.unionByName(
        feature_means.selectExpr("*", "explode(array(0D, 1D)) AS label")
    )
    LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        _with_feature_vector(training)
    ).save(model_path)


def score(examples: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Return the outcome and ``abandon_probability`` of `build_examples` rows whose first cart is at or after ``since``."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(
        _with_feature_vector(examples.filter(f"first_cart_at >= {literal(since)}"))
    ).select(
        "user_session",
        "first_cart_at",
        *named_columns(abandoned="first_purchase_at IS NULL"),
        vector_to_array(col("probability"))[1].alias("abandon_probability"),
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return a single row of ranking (ROC AUC) and calibration metrics for the scored sessions."""
    labelled = scores.selectExpr(
        "CAST(abandoned AS DOUBLE) AS label", "abandon_probability"
    )
    metrics = labelled.selectExpr(
        "count(*) AS sessions",
        "avg(label) AS abandoned_share",
        "avg(abandon_probability) AS mean_probability",
        "avg(pow(abandon_probability - label, 2)) AS brier_score",
    ).first()
    roc_auc = None
    if metrics.sessions and 0 < metrics.abandoned_share < 1:
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="abandon_probability"
        ).evaluate(labelled)
    schema = "sessions BIGINT, abandoned_share DOUBLE, mean_probability DOUBLE, brier_score DOUBLE, roc_area DOUBLE"
    return create_local_df(
        scores.sparkSession, [{**metrics.asDict(), "roc_area": roc_auc}], schema
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))
