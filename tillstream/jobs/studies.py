"""Run the cart abandonment and buyer segmentation models, and save their artifacts."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tillstream.models import abandonment, segments
from tillstream.scratch import materialize


def train_cart_model(
    stored_facts: DataFrame, training_cutoff: datetime, artifact_dir: str
) -> DataFrame:
    """Train the abandonment model on facts before the cutoff, and return scores for carts started at or after it.

    Writes the ``model`` for `score_carts`, and its ``quality`` metrics on the holdout sessions, to ``artifact_dir``.
    """
    examples = materialize(abandonment.build_examples(stored_facts))
    abandonment.train(examples, training_cutoff, f"{artifact_dir}/model")
    scores = abandonment.score(examples, training_cutoff, f"{artifact_dir}/model")
    abandonment.evaluate(scores).write.parquet(f"{artifact_dir}/quality")
    return scores


def score_carts(
    stored_facts: DataFrame, since: datetime, artifact_dir: str
) -> DataFrame:
    """Score sessions whose first cart event is at or after ``since``, using the model saved by `train_cart_model`."""
    return abandonment.score(
        abandonment.build_examples(stored_facts), since, f"{artifact_dir}/model"
    )


def segment_buyers(
    current_facts: DataFrame, as_of: date, artifact_dir: str
) -> DataFrame:
    """Return each buyer's metrics and segment. Writes sizes and centroids to ``segments`` under ``artifact_dir``."""
    buyers = segments.assign_segments(current_facts, as_of)
    segments.summarize_segments(buyers).write.parquet(f"{artifact_dir}/segments")
    return buyers.drop(*segments.COORDINATES)
