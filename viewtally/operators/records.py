"""Conversions between the nested and long forms of a report.

Reports are stored as records with ranked lists nested as arrays, so writing a shorter list fully
replaces a longer one. They are read in long form, with one row per metric or list entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, struct
from pyspark.sql.types import ArrayType

from viewtally.operators.grids import value_grid


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def collect_ranked_list(
    ranked: DataFrame, by: Sequence[str], name: str, **fields: str
) -> DataFrame:
    """Collect each group's ranked rows into the array column ``name``, in rank order.

    ``fields`` maps each struct field to its source column.
    """
    fields_sql = ", ".join(
        f"`{column}` AS `{field}`" for field, column in fields.items()
    )
    entries_sql = f"sort_array(collect_list(struct(rank AS position, {fields_sql})))"
    return ranked.groupBy(*by).agg(expr(entries_sql).alias(name))


def to_long_form(
    records: DataFrame,
    key_cols: Sequence[str],
    sections: Mapping[str, str],
    details: Sequence[str] = ("label",),
) -> DataFrame:
    """Explode nested records into rows of ``key_cols, section, position, details, value``.

    ``sections`` maps each section to its source column: either a number, or an array of structs
    with a ``value`` and any of the ``details`` fields.
    """

    def build_entries_sql(column: str) -> str:
        data_type = records.schema[column].dataType
        is_array = isinstance(data_type, ArrayType)
        field_names = data_type.elementType.names if is_array else ()
        detail_exprs = [
            f"{'entry.' + d if d in field_names else 'string(NULL)'} AS {d}"
            for d in details
        ]
        value_sql = "entry.value" if is_array else column
        entry_sql = f"struct({', '.join(detail_exprs)}, double({value_sql}) AS value)"
        return (
            f"transform({column}, entry -> {entry_sql})"
            if is_array
            else f"array({entry_sql})"
        )

    map_args = ", ".join(
        f"'{section}', {build_entries_sql(column)}"
        for section, column in sections.items()
    )
    return (
        records.selectExpr(*key_cols, f"explode(map({map_args})) AS (section, entries)")
        .selectExpr(*key_cols, "section", "posexplode(entries) AS (index, entry)")
        .selectExpr(*key_cols, "section", "index + 1 AS position", "entry.*")
    )


def to_sections(df: DataFrame, name: str, sections: Sequence[str]) -> DataFrame:
    """Group long-form rows by the section column ``name`` and collect them into ``entries``.

    Entries are sorted by the first remaining column. A listed section with no rows gets an empty
    record, so writing it clears any entries left by a previous run.
    """
    fields = [column for column in df.columns if column != name]
    entries = df.select(name, struct(*fields).alias("entry"))
    return (
        union_all([entries, value_grid(df.sparkSession, name, sections)])
        .groupBy(name)
        .agg(expr("sort_array(collect_list(entry)) AS entries"))
    )


def from_sections(records: DataFrame, name: str, sections: Sequence[str]) -> DataFrame:
    """Explode the records of the given sections into long-form rows."""
    return records.filter(col(name).isin(*sections)).select(name, inline("entries"))
