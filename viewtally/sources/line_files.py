"""Parsers for semicolon-delimited text files: billing system packages and the channel list.

Neither has a header or quoting, and both contain malformed lines. They are therefore read as
plain text and split here, which preserves rejected lines verbatim.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, posexplode, regexp_replace, split

from viewtally.functions.text import strip_ascii_space


class ParseResult(NamedTuple):
    """The parsed fields of valid lines, and the unmodified rejected lines."""

    accepted: DataFrame
    rejected: DataFrame


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a new directory."""
    lines.select("line").write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column. Lines are split on LF only, not CR."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one small text file, such as the channel list, as ``line_no`` (1-based) and ``line``."""
    text_df = spark.read.text(path, wholetext=True)
    if len(text_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} must be a single file, as the order of its lines matters"
        )
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    return text_df.select(posexplode(lines)).selectExpr(
        "pos + 1L AS line_no", "col AS line"
    )


def parse_package_lines(lines: DataFrame) -> ParseResult:
    """Parse lines of exactly ``user_id;code``. Fields are not trimmed and may be empty."""
    split_df = lines.withColumn("fields", split("line", ";"))
    fields = ["get(fields, 0) AS user_id", "get(fields, 1) AS code"]
    return ParseResult(
        split_df.filter("size(fields) = 2").selectExpr(*fields),
        split_df.filter("size(fields) != 2").drop("fields"),
    )


def parse_channel_lines(lines: DataFrame) -> ParseResult:
    """Parse numbered lines of ``number;name;guide key;channel id``. Extra fields are ignored."""
    split_df = lines.withColumn("fields", split(strip_ascii_space("line"), ";"))
    fields = [
        "line_no",
        "get(fields, 3) AS channel_id",
        "get(fields, 1) AS channel_name",
    ]
    return ParseResult(
        split_df.filter("size(fields) >= 4").selectExpr(*fields),
        split_df.filter("size(fields) < 4").drop("fields"),
    )


def channel_names(lines: DataFrame) -> DataFrame:
    """Return one ``channel_name`` per ``channel_id``, using the last line for renamed channels."""
    by_id = parse_channel_lines(lines).accepted.groupBy("channel_id")
    return by_id.agg(
        expr("max_by(channel_name, line_no) AS channel_name"),
        expr("count(*) AS line_count"),
    )


def with_channel_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill missing ``channel_name`` values from the channel list, keeping unmatched rows."""
    lookup_df = channel_names(lines).selectExpr(
        "channel_id", "channel_name AS listed_name"
    )
    existing_cols = ["channel_name"] if "channel_name" in df.columns else []
    return (
        df.join(lookup_df, "channel_id", "left")
        .withColumn("channel_name", coalesce(*existing_cols, "listed_name"))
        .select(*dict.fromkeys([*df.columns, "channel_name"]))
    )
