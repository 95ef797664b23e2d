"""Viewing sequence analytics: sessions, transitions and funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewtally.operators.graphs import page_rank
from viewtally.operators.grids import fill_grid
from viewtally.operators.sequences import (
    MAX_TRANSITION_SECONDS,
    episode_continuation,
    title_moves,
    title_starts,
    aggregate_transitions,
)
from viewtally.operators.sessions import SESSION_GAP_SECONDS, sessionize
from viewtally.periods import Period
from viewtally.settings import REPORTING_SPAN
from viewtally.sources.inputs import Inputs
from viewtally.workspace import materialize


def viewing_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    pause: int = SESSION_GAP_SECONDS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Sessionize each viewer's views, splitting on inactivity gaps over ``pause`` seconds."""
    return sessionize(Inputs(spark, data_dir, span).views(), pause)


def title_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    within: int = MAX_TRANSITION_SECONDS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Aggregate viewer transitions from each title to the next title watched."""
    return aggregate_transitions(Inputs(spark, data_dir, span).views(), within)


def episode_funnel(
    spark: SparkSession, data_dir: str, *, span: Period = REPORTING_SPAN
) -> DataFrame:
    """Compute audience drop-off between consecutive episodes of each series."""
    return episode_continuation(Inputs(spark, data_dir, span).views())


def title_flow_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    within: int = MAX_TRANSITION_SECONDS,
    span: Period = REPORTING_SPAN,
) -> DataFrame:
    """Score each title by weighted PageRank over the title transition graph."""
    views = Inputs(spark, data_dir, span).views()
    transition_counts = (
        title_moves(views, within).groupBy("from_title", "to_title").count()
    )
    edges = materialize(transition_counts.toDF("source", "target", "weight"))
    nodes = materialize(title_starts(views).selectExpr("title AS node").distinct())
    weighted_in_degree = edges.groupBy(expr("target AS node")).agg(
        expr("sum(weight) AS moves_in")
    )
    scores = fill_grid(page_rank(nodes, edges, damping), ["node"], weighted_in_degree)
    return scores.selectExpr("node AS title", "moves_in", "score")
