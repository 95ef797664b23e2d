"""Per-viewer genre distributions, as rows and as sparse vectors with one dimension per genre."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from viewtally.operators.rankings import count_views, rank_all
from viewtally.operators.skew import salted_lookup_join
from viewtally.workspace import materialize


class GenreMixes(NamedTuple):
    """Each viewer's total ``views`` and ``mix``: the vector index and share of each genre watched."""

    viewers: DataFrame
    genres: int

    def vector(self, extra_features: Sequence[Column] = ()) -> Column:
        """Build a sparse vector of a viewer's genre shares followed by ``extra_features``.

        Spark has no SQL function to build a sparse vector. Parsing it from JSON avoids a Python UDF.
        """
        extra_indices = lit(list(range(self.genres, self.genres + len(extra_features))))
        fields = struct(
            lit(0).alias("type"),
            lit(self.genres + len(extra_features)).alias("size"),
            concat("mix.place", extra_indices).alias("indices"),
            concat("mix.share", array(*extra_features)).alias("values"),
        )
        vector_json = to_json(struct(fields.alias("vector")))
        return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def genre_counts(views: DataFrame) -> DataFrame:
    """Count ``views`` per ``user_id`` and ``category``, and materialize the result."""
    return materialize(
        count_views(views.filter("user_id IS NOT NULL"), "user_id", "category")
    )


def genre_mixes(counts: DataFrame) -> GenreMixes:
    """Build genre distributions from ``genre_counts``. Null genres count only towards the total."""
    totals = counts.dropna().groupBy("category").agg(expr("sum(views) AS total"))
    ranked = rank_all(totals, "total", ["category"], by=())
    genre_indices = materialize(ranked.selectExpr("category", "int(rank) - 1 AS place"))
    watched = (
        "sort_array(collect_list((place, views)) FILTER (WHERE place IS NOT NULL))"
    )
    shares = "transform(watched, genre -> (genre.place AS place, genre.views / views AS share))"
    viewers = (
        salted_lookup_join(counts, {"category": genre_indices})
        .groupBy("user_id")
        .agg(expr("sum(views) AS views"), expr(f"{watched} AS watched"))
        .selectExpr("user_id", "views", f"{shares} AS mix")
    )
    return GenreMixes(viewers, genre_indices.count())
