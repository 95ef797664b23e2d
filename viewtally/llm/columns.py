"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds. Empty text yields one empty line."""
    return split(text, "\n")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` lazily and at most once per row.

    Spark would otherwise re-evaluate the expression for every array element when it is used in a
    lambda, and for every reference to it in a filter.
    """
    return transform(array(value), lambda x: func(x))[0]


def row_key(row_id: Column, content: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        row_id.isNull().alias("anonymous"),
        row_id.alias("id"),
        xxhash64(content).alias("content"),
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"_{prefix}{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
