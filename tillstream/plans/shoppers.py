"""Shopper analytics: identity resolution, purchase prediction and buyer segmentation."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import studies
from tillstream.models import linked_users, purchase_odds
from tillstream.plans import inputs
from tillstream.schemas import FACTS
from tillstream.scratch import create_scratch_dir

TRAINING_ENDS = datetime(2019, 10, 22, tzinfo=UTC)

LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE visits AS (SELECT DISTINCT user_id, user_session FROM event_facts WHERE user_id > 0),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM visits a JOIN visits b USING (user_session) WHERE user_session <> ''
),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM visits
    UNION SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_users FROM reached GROUP BY user_id"""


def linked_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group user IDs linked by shared sessions, to measure how much distinct-user counts overstate unique shoppers."""
    return linked_users.user_groups(inputs.read(spark, sf_dir, FACTS))


def purchase_reach_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate a session's purchase probability per primary category and funnel step from observed transitions."""
    return purchase_odds.purchase_probabilities(inputs.facts(spark, sf_dir))


def cart_abandonment_model(
    spark: SparkSession, sf_dir: str, training_ends: datetime = TRAINING_ENDS
) -> DataFrame:
    """Train on earlier sessions, predict abandonment at later sessions' first cart, and save the model and metrics."""
    return studies.train_cart_model(
        inputs.read(spark, sf_dir, FACTS),
        training_ends,
        create_scratch_dir(spark, "carts"),
    )


def buyer_segments(
    spark: SparkSession, sf_dir: str, as_of: date = inputs.AS_OF.date()
) -> DataFrame:
    """Return each buyer's recency, purchases, spend and segment (one of five), and save segment sizes and centroids."""
    return studies.segment_buyers(
        inputs.facts(spark, sf_dir), as_of, create_scratch_dir(spark, "segments")
    )
