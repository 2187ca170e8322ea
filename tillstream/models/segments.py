"""Segment buyers using k-means over recency, frequency and observed spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tillstream.functions.sql import literal, named_columns
from tillstream.operators.revenue import buyer_totals
from tillstream.scratch import materialize

MEASURES = ("recency_days", "purchases", "spent")
COORDINATES = tuple(f"{measure}_score" for measure in MEASURES)


def assign_segments(
    facts: DataFrame, as_of: date, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return one row per buyer in the current facts, with `MEASURES`, scaled features (`COORDINATES`) and ``segment``.

    Each measure is log1p-transformed and standardized across all buyers, so that neither spending outliers nor the
    choice of unit dominates the clustering.
    """
    recency_expr = (
        f"greatest(datediff({literal(as_of)}, last_purchase_date), 0) AS recency_days"
    )
    buyers = materialize(
        buyer_totals(facts).selectExpr("user_id", recency_expr, "purchases", "spent")
    )
    log_exprs = [f"log1p(greatest({measure}, 0))" for measure in MEASURES]
    stats = buyers.selectExpr(
        *(
            f"struct(avg({x}) AS mean, IF(min({x}) < max({x}), stddev_pop({x}), 0) AS spread)"
            for x in log_exprs
        )
    ).first()
    z_score_exprs = [
        f"({log_expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for log_expr, (mean, stddev) in zip(log_exprs, stats, strict=True)
    ]
    scaled = buyers.select(
        "*", *named_columns(**dict(zip(COORDINATES, z_score_exprs, strict=True)))
    )
    if not any(stddev for _, stddev in stats):
        return scaled.selectExpr("*", "0 AS segment")
    vectors = scaled.withColumn("features", array_to_vector(array(*COORDINATES)))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=200, tol=2e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def summarize_segments(segmented_buyers: DataFrame) -> DataFrame:
    """Return the buyer count and centroid of each segment."""
    centroid_aggs = {coordinate: f"avg({coordinate})" for coordinate in COORDINATES}
    return segmented_buyers.groupBy("segment").agg(
        *named_columns(buyers="count(*)", **centroid_aggs)
    )
