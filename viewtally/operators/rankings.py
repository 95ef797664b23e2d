"""Top-k rankings of tag values and programmes. Ties are broken by ascending label, nulls last."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from viewtally.functions.measures import ADDITIVE_MEASURES, ratio, whole_minutes
from viewtally.operators.gathering import viewer_group_columns
from viewtally.operators.kpis import audience_kpis, view_totals, with_share
from viewtally.operators.tags import Tags, unpivot_tags
from viewtally.sources.schemas import require_known
from viewtally.workspace import materialize

METRICS = ("views", "minutes", "completion", "user_minutes")

# A completion ratio is ranked only if the number of completed views exceeds this threshold.
MIN_COMPLETED_VIEWS = 100

# The hours in which a view must start to count as late-night viewing.
LATE_NIGHT_HOURS = (22, 23, 0)

# Synthetic constant tag added to every view so that group totals are computed in the same pass.
_ALL_VIEWS = "every_view"


def top_k(
    df: DataFrame,
    order_col: str,
    tiebreakers: Sequence[str],
    limit: int | None,
    by: Sequence[str] = (),
    ascending: bool = False,
) -> DataFrame:
    """Return each group's top ``limit`` rows with a ``rank``, or all rows if ``limit`` is None.

    With a limit, each task keeps only its local top rows before the shuffle.
    """
    sort_order = [
        asc(order_col) if ascending else desc(order_col),
        *map(asc_nulls_last, tiebreakers),
    ]
    if limit is not None and not by:
        df = df.orderBy(*sort_order).limit(limit)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    )
    return ranked if limit is None else ranked.filter(f"rank <= {limit}")


def rank_all(
    df: DataFrame, order_col: str, tiebreakers: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Rank all rows like ``top_k``, for groups too large for one task. ``by`` must not be null.

    Rows are range partitioned, numbered within each partition and offset by the group's row count
    in preceding partitions. The partitioning is materialized because range boundaries are
    nondeterministic and could change on recomputation.
    """
    sort_order = [desc(order_col), *map(asc_nulls_last, tiebreakers)]
    repartitioned = df.repartitionByRange(*by, *sort_order)
    materialized = materialize(repartitioned.withColumn("part", spark_partition_id()))
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy("part"))
    offsets = (
        materialized.groupBy(*by, "part")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    local_rank = row_number().over(Window.partitionBy(*by, "part").orderBy(*sort_order))
    ranked = materialized.join(offsets, [*by, "part"]).withColumn(
        "rank", col("earlier") + local_rank
    )
    return ranked.select(*df.columns, "rank")


def count_views(views: DataFrame, *columns: str) -> DataFrame:
    return views.groupBy(*columns).agg(expr("sum(started_views) AS views"))


def rank_tags(
    views: DataFrame,
    tags: Tags,
    metrics: Sequence[str] = METRICS,
    limit: int = 10,
    by: Sequence[str] = (),
    min_finished: int = MIN_COMPLETED_VIEWS,
    share_of: Literal["all", "tagged", "top"] | None = None,
    viewer_tags: Sequence[str] | None = None,
) -> DataFrame:
    """Rank each tag's top values by each metric, returning ``tag, metric, rank, tag_value, value``.

    The metrics are ``views``, ``minutes`` (rounded down but ranked by seconds), ``completion``
    (for values with more than ``min_finished`` completed views) and ``user_minutes`` (time per
    viewer). ``user_minutes`` shuffles one row per viewer and tag value; use ``viewer_tags`` to
    restrict it to specific tags.

    ``share_of`` adds a ``share`` to views and minutes and selects its denominator: ``all`` of the
    group's views, only the ``tagged`` views, or the ``top`` rows returned.
    """
    require_known("metrics", metrics, METRICS)
    group_keys = [*by, "tag", "tag_value"]
    viewer_cols = viewer_group_columns(views) if "user_minutes" in metrics else []
    tag_names = list(tags)
    tags_to_unpivot = (
        [*tag_names, _ALL_VIEWS] if share_of == "all" and tag_names else tag_names
    )
    derived_cols = {**(tags if isinstance(tags, Mapping) else {}), _ALL_VIEWS: lit("")}
    unpivoted = unpivot_tags(
        views.withColumns(derived_cols),
        tags_to_unpivot,
        keep=[*by, *viewer_cols, *ADDITIVE_MEASURES],
    )
    non_viewer_tags = set(tags_to_unpivot) - set(
        tag_names if viewer_tags is None else viewer_tags
    )
    if viewer_cols and non_viewer_tags:
        is_viewer_tag = ~col("tag").isin(sorted(non_viewer_tags))
        unpivoted = unpivoted.withColumn("user_id", when(is_viewer_tag, col("user_id")))
    kpis = (
        audience_kpis(unpivoted, group_keys)
        if viewer_cols
        else view_totals(unpivoted, group_keys)
    )
    scores = _unpivot_metric_scores(kpis, group_keys, metrics, min_finished)
    rank_keys = [*by, "tag", "metric"]
    if share_of == "tagged":
        total = F.sum("score").over(Window.partitionBy(*rank_keys))
        scores = scores.withColumn("share", ratio("value", _display_value(total)))
    ranked = top_k(scores, "score", ["tag_value"], limit, by=rank_keys)
    output_cols = [*rank_keys, "rank", "tag_value", "value"]
    if share_of is None:
        return ranked.select(*output_cols)

    if share_of == "top":
        ranked = with_share(ranked, "value", by=rank_keys)
    elif share_of == "all":
        is_total = col("tag") == _ALL_VIEWS
        total = F.max(when(is_total, col("value"))).over(
            Window.partitionBy(*by, "metric")
        )
        ranked = ranked.withColumn("share", ratio("value", total)).filter(~is_total)
    return ranked.selectExpr(
        *output_cols, "if(metric IN ('views', 'minutes'), share, NULL) AS share"
    )


def _display_value(score: Column) -> Column:
    return when(col("metric") == "minutes", floor(score / 60)).otherwise(score)


def _unpivot_metric_scores(
    kpis: DataFrame,
    group_keys: Sequence[str],
    metrics: Sequence[str],
    min_finished: int,
) -> DataFrame:
    """Unpivot to one row per applicable metric, with a ranking ``score`` and display ``value``."""
    metric_sql = {
        "views": "started_views",
        "minutes": "total_seconds",
        "completion": f"if(completed_views > {min_finished}, completion_ratio, NULL)",
        "user_minutes": "user_minutes",
    }
    pairs = [
        f"'{name}', double({sql})"
        for name, sql in metric_sql.items()
        if name in metrics
    ]
    return (
        kpis.select(
            *group_keys,
            expr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric, score)"),
        )
        .filter("score IS NOT NULL")
        .withColumn("value", _display_value(col("score")))
    )


def views_by_action(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank every delivery mode, including unknown, by ``views`` and add its ``share``."""
    counts = with_share(count_views(views, *by, "action_type"), "views", by)
    return top_k(counts, "views", ["action_type"], None, by)


def top_programs_by_views(
    views: DataFrame,
    limit: int = 10,
    by: Sequence[str] = (),
    channel: Sequence[str] = ("channel_name", "channel_id"),
) -> DataFrame:
    """Return the top title and ``channel`` combinations by views. The same columns break ties."""
    program_keys = ["title", *channel]
    counts = count_views(views.filter("title IS NOT NULL"), *by, *program_keys)
    return top_k(counts, "views", program_keys, limit, by)


def top_programs_by_minutes(
    views: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top title and channel id combinations by viewing time, in whole ``minutes``."""
    totals = view_totals(
        views.filter("title IS NOT NULL"), [*by, "title", "channel_id"]
    )
    ranked = top_k(totals, "total_seconds", ["title", "channel_id"], limit, by)
    minutes = whole_minutes("total_seconds").alias("minutes")
    return ranked.select(*by, "rank", "title", "channel_id", "total_seconds", minutes)


def late_night_programs(
    views: DataFrame,
    limit: int = 10,
    by: Sequence[str] = (),
    hours: Sequence[int] = LATE_NIGHT_HOURS,
) -> DataFrame:
    """Return the most started titles during ``hours``, each with its top channel in those hours."""
    late_night_views = views.filter("title IS NOT NULL").filter(
        col("hour").isin(*hours)
    )
    title_counts = (
        count_views(late_night_views, *by, "title", "channel_id")
        .groupBy(*by, "title")
        .agg(
            expr(
                "min_by(channel_id, (-views, channel_id IS NULL, channel_id)) AS channel_id"
            ),
            expr("sum(views) AS views"),
        )
    )
    return top_k(title_counts, "views", ["title"], limit, by)


def weekly_rank_changes(views: DataFrame, tag: str, limit: int = 10) -> DataFrame:
    """Return each week's top tag values with their previous week's rank, even if beyond ``limit``.

    To avoid a full sort, the previous rank is computed as one plus the number of values that
    outranked the entry that week. Only the top ``limit`` entries per week are compared with the
    rest.
    """
    counts = materialize(count_views(views.dropna(subset=[tag]), "week_end", tag))
    weekly_top = top_k(counts, "views", [tag], limit, by=["week_end"])
    previous_counts = counts.selectExpr(
        "date_add(week_end, 7) AS week_end", f"`{tag}`", "views AS previous_views"
    )
    returning_entries = previous_counts.join(
        broadcast(weekly_top.select("week_end", tag)), ["week_end", tag]
    )
    previous_ranks = (
        previous_counts.toDF("week_end", "rival", "rival_views")
        .join(broadcast(returning_entries), "week_end")
        .filter(
            f"rival_views > previous_views OR rival_views = previous_views AND rival <= `{tag}`"
        )
        .groupBy("week_end", tag, "previous_views")
        .agg(expr("int(count(*)) AS previous_rank"))
    )
    weeks_in_chart = row_number().over(Window.partitionBy(tag).orderBy("week_end"))
    return (
        weekly_top.join(previous_ranks, ["week_end", tag], "left")
        .fillna(0, ["previous_views"])
        .select("week_end", "rank", tag, "views", "previous_rank", "previous_views")
        .withColumn("weeks_in_chart", weeks_in_chart)
    )


@dataclass(frozen=True)
class OverviewFilter:
    """Overview filter and sort options. Bounds on completion and lifetime views are exclusive."""

    completion_above: float | None = None
    completion_below: float | None = None
    views_above: int | None = None
    views_below: int | None = None
    order_by: str = "completion_ratio"
    ascending: bool = True
    limit: int | None = 10


def filter_and_rank_entities(
    overview: DataFrame, entity_col: str, criteria: OverviewFilter
) -> DataFrame:
    """Filter and rank overview rows by ``criteria``, adding the ranking metric as ``value``."""
    bounds = {
        "completion_ratio >": criteria.completion_above,
        "completion_ratio <": criteria.completion_below,
        "lifetime_views >": criteria.views_above,
        "lifetime_views <": criteria.views_below,
    }
    for comparison, bound in bounds.items():
        if bound is not None:
            overview = overview.filter(f"{comparison} {bound}")
    scored = overview.withColumn("value", col(criteria.order_by).cast("double"))
    return top_k(
        scored, "value", [entity_col], criteria.limit, ascending=criteria.ascending
    )
