"""Break down views by several tags in one pass. A tag is a categorical column of the views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewtally.sources.schemas import require_known

# Column names, or a mapping from output tag name to column expression.
Tags = Sequence[str] | Mapping[str, Column]


def unpivot_tags(views: DataFrame, tags: Tags, keep: Sequence[str]) -> DataFrame:
    """Unpivot tags to one row per view and non-null tag value.

    The result has the ``keep`` columns, ``tag`` and ``tag_value``. Array tags are exploded to one
    row per distinct element.
    """
    if isinstance(tags, Mapping):
        views = views.withColumns(dict(tags))
    tag_names = list(dict.fromkeys(tags))
    if not tag_names:
        raise ValueError("name at least one tag")
    require_known("tags", tag_names, views.columns)

    array_tags = [
        name for name in tag_names if isinstance(views.schema[name].dataType, ArrayType)
    ]
    explode_exprs = {
        name: f"explode(array_distinct(`{name}`)) AS tag_value" for name in array_tags
    }
    tag_dfs = [
        views.selectExpr(*keep, f"'{name}' AS tag", explode_exprs[name])
        for name in array_tags
    ]
    scalar_exprs = [
        f"{_quote_sql_string(name)}, string(`{name}`)"
        for name in tag_names
        if name not in array_tags
    ]
    if scalar_exprs:
        # Use stack because Spark loses track of the input partitioning after unpivot.
        stack_expr = (
            f"stack({len(scalar_exprs)}, {', '.join(scalar_exprs)}) AS (tag, tag_value)"
        )
        tag_dfs.append(views.selectExpr(*keep, stack_expr))
    return reduce(DataFrame.union, tag_dfs).filter("tag_value IS NOT NULL")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
