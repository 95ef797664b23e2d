"""Viewer segmentation by k-means clustering of genre distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from viewtally.models.tastes import GenreMixes, genre_counts, genre_mixes
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import TableSpec
from viewtally.workspace import materialize

SEGMENT_MIXES = TableSpec("viewer_segments/mixes", key=["segment", "category"])


def viewer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = 8,
    seed: int = 0,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Assign each viewer to a segment, and write each segment's size and mean genre distribution.

    All genres are used, both for k-means and for a viewer's squared ``distance`` to the centroid.
    """
    views = Inputs(spark, data_dir, span).views().filter("category IS NOT NULL")
    counts = genre_counts(views)
    assignments = _cluster_viewers(genre_mixes(counts), segments, seed)
    shares = (
        counts.withColumnRenamed("views", "of_genre")
        .join(assignments, "user_id")
        .withColumn("share", expr("of_genre / views"))
    )
    sizes = assignments.groupBy("segment").agg(expr("count(*) AS viewers"))
    means = (
        shares.groupBy("segment", "category")
        .agg(expr("sum(share) AS shares"))
        .join(broadcast(sizes), "segment")
        .selectExpr("segment", "viewers", "category", "shares / viewers AS mean_share")
    )
    centroids = SEGMENT_MIXES.at(spark, out_dir).overwrite(means).read()

    # |x - m|^2 = |m|^2 + sum of x * (x - 2m), where the sum needs only the viewer's own genres.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS length")
    )
    return (
        shares.join(centroids, ["segment", "category"])
        .groupBy("user_id", "views", "segment")
        .agg(expr("sum(share * (share - 2 * mean_share)) AS own"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "user_id", "views", "segment", "greatest(length + own, 0) AS distance"
        )
    )


def _cluster_viewers(mixes: GenreMixes, num_segments: int, seed: int) -> DataFrame:
    vectors = materialize(
        mixes.viewers.withColumn("features", mixes.vector()).drop("mix")
    )
    if vectors.isEmpty():
        return vectors.selectExpr("user_id", "views", "0 AS segment")
    model = KMeans(k=num_segments, seed=seed, tol=0.005, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).select("user_id", "views", "segment")
