"""Sample a corpus to match target token shares by source, language and topic simultaneously."""

from __future__ import annotations

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viewtally.llm.columns import bind, unique_column_name, sanitize_text, extract_words
from viewtally.llm.joins import skew_join_groups
from viewtally.workspace import materialize

log = logging.getLogger(__name__)

# Without a cap, the weight of a cell that cannot fill its quota would grow on every iteration.
_MAX_WEIGHT = 1e9

# Shorter words are mostly stop words, which carry no topic information.
_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class Margin:
    """The target marginal distribution of one column or expression.

    With ``weights``, shares are proportional to them, and unlisted values get a share of zero.
    Otherwise shares are proportional to each value's token count raised to ``exponent``: 1 keeps
    the corpus distribution and 0 makes it uniform. Null is a regular value, keyed by None.
    """

    by: str | Column
    weights: Mapping[Hashable, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(not weight >= 0 for weight in (self.weights or {}).values()):
            raise ValueError("weights must not be negative")

    def target(self, value: Column, token_count: Column) -> Column:
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        weight_cases = [
            when(value.eqNullSafe(key), float(w)) for key, w in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))


@dataclass(frozen=True)
class RakingConfig:
    """Settings for raking (iterative proportional fitting) and sampling.

    ``keep_share`` is the target fraction of all tokens, and ``seed`` determines which documents
    are sampled. Fitting converges once no probability's relative change in an iteration exceeds
    ``tolerance``. Otherwise it stops with a warning after ``max_sweeps`` iterations, for example
    when the margins conflict.
    """

    keep_share: float = 0.5
    seed: int = 0
    tolerance: float = 0.002
    max_sweeps: int = 25

    def __post_init__(self) -> None:
        if not 0 < self.keep_share <= 1 or self.max_sweeps < 1:
            raise ValueError(
                "keep_share must be above 0 and at most 1, and max_sweeps positive"
            )


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: str | Column,
    config: RakingConfig = RakingConfig(),
    *,
    id_col: str = "doc_id",
    probability_col: str = "probability",
    sampled_col: str = "sampled",
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to every row.

    Token counts are aggregated into one cell per combination of margin values. Iterative
    proportional fitting scales the cells to each margin in turn until the expected sample matches
    them all. Sampling is without replacement, so a value with fewer tokens than its quota is
    included in full, and the other values keep their proportions.

    Rows with a null or zero token count have probability 0. Sampling uses a hash of the seed and
    the row's id, cell and token count, so it is deterministic across reruns and task retries, and
    duplicate rows get the same result.
    """
    cell_col, tokens_col, rate_col = (
        unique_column_name(docs, base_name) for base_name in ("cell", "tokens", "rate")
    )
    # Wrap each value in a struct to make the join keys null-safe.
    margin_values = [
        struct(_to_column(margin.by).alias("value")).alias(f"margin{index}")
        for index, margin in enumerate(margins)
    ]
    docs_with_cells = docs.withColumns(
        {
            cell_col: struct(*margin_values),
            tokens_col: greatest(_to_column(token_count).cast("long"), lit(0)),
        }
    )
    cells = docs_with_cells.groupBy(col(cell_col).alias("cell")).agg(
        F.sum(tokens_col).alias("tokens"), count("*").alias("size")
    )
    weighted_cells = _rake(materialize(cells.filter("tokens > 0")), margins, config)
    rates = weighted_cells.select(
        col("cell").alias(cell_col), "size", _sampling_probability().alias(rate_col)
    )

    sample_hash = xxhash64(lit(config.seed), id_col, cell_col, tokens_col)
    uniform = shiftrightunsigned(sample_hash, 11) / float(2**53)
    probability = coalesce(when(col(tokens_col) > 0, col(rate_col)), lit(0.0))
    docs_with_rates = skew_join_groups(
        docs_with_cells, rates, cell_col, sample_hash, "left"
    )
    output_columns = {probability_col: probability, sampled_col: uniform < probability}
    return docs_with_rates.withColumns(output_columns).drop(
        cell_col, tokens_col, rate_col
    )


def text_profile(text_col: str = "text", num_topics: int = 8) -> Column:
    """Return a struct of proxy token counts and topic labels for a corpus that lacks them.

    ``n_tokens`` is the word count. ``topic`` is one of ``num_topics`` buckets, derived from the
    minimum hash of the long words, so texts with more vocabulary overlap are more likely to share
    a topic. It is null if the text has no long words.
    """

    def build_profile(words: Column) -> Column:
        hashes = transform(
            words,
            lambda word: when(octet_length(word) >= _TOPIC_WORD_BYTES, xxhash64(word)),
        )
        return struct(
            size(words).cast("long").alias("n_tokens"),
            pmod(array_min(hashes), lit(num_topics)).cast("int").alias("topic"),
        )

    return bind(extract_words(sanitize_text(text_col)), build_profile)


def balanced_margins(topic: str | Column = "topic") -> list[Margin]:
    """Return margins that downweight the largest sources, languages and topics, preserving rank."""
    return [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin(topic, exponent=0.7),
    ]


def sample_balanced(
    docs: DataFrame,
    config: RakingConfig = RakingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows sampled by ``mix_documents`` using ``text_profile`` and balanced margins."""
    profile_col, probability_col, sampled_col = (
        unique_column_name(docs, base_name) for base_name in ("profile", "p", "sampled")
    )
    mixed_df = mix_documents(
        docs.withColumn(profile_col, text_profile(text_col)),
        balanced_margins(col(profile_col)["topic"]),
        col(profile_col)["n_tokens"],
        config,
        id_col=id_col,
        probability_col=probability_col,
        sampled_col=sampled_col,
    )
    return mixed_df.filter(col(sampled_col)).drop(
        profile_col, probability_col, sampled_col
    )


def _rake(
    cells: DataFrame, margins: Sequence[Margin], config: RakingConfig
) -> DataFrame:
    """Fit each cell's ``weight`` to all margins. Only scalars are collected to the driver."""
    scales = _quota_scales(cells, margins, config.keep_share)
    cells = cells.withColumn("weight", lit(float(config.keep_share)))
    relative_change = try_divide(
        F.abs(_sampling_probability() - col("before")), col("before")
    )
    for _ in range(config.max_sweeps):
        cells = cells.withColumn("before", _sampling_probability())
        for index, margin in enumerate(margins):
            cells = _scale_to_margin(cells, index, margin, scales[index])
        cells = materialize(cells)
        if cells.filter(relative_change > config.tolerance).isEmpty():
            return cells
    log.warning(
        "the mix still moves after %d sweeps; its margins may conflict",
        config.max_sweeps,
    )
    return cells


def _quota_scales(
    cells: DataFrame, margins: Sequence[Margin], keep_share: float
) -> dict[int, float]:
    """Compute the number of tokens to sample per unit of target weight for each margin."""
    scale_dfs = []
    for index, margin in enumerate(margins):
        totals = cells.groupBy(_margin_value(index)).agg(
            F.sum("tokens").alias("tokens")
        )
        total_weight = F.sum(margin.target(col("margin.value"), col("tokens")))
        scale = coalesce(
            try_divide(keep_share * F.sum("tokens"), total_weight), lit(0.0)
        )
        scale_dfs.append(totals.agg(lit(index), scale))
    return dict(reduce(DataFrame.union, scale_dfs).collect())


def _scale_to_margin(
    cells: DataFrame, index: int, margin: Margin, scale: float
) -> DataFrame:
    keyed_df = cells.select("*", _margin_value(index))
    quota = scale * margin.target(col("margin.value"), F.sum("tokens"))
    factor = coalesce(
        try_divide(quota, F.sum(col("tokens") * _sampling_probability())), lit(0.0)
    )
    # If a value's quota needs all of its tokens or more, saturate its probability in one step.
    factor = when(quota >= F.sum("tokens"), _MAX_WEIGHT).otherwise(factor)
    joined_df = keyed_df.join(
        keyed_df.groupBy("margin").agg(factor.alias("factor")), "margin"
    )
    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    return joined_df.withColumn("weight", weight).drop("margin", "factor")


def _margin_value(index: int) -> Column:
    return col("cell")[f"margin{index}"].alias("margin")


def _sampling_probability() -> Column:
    return least(col("weight"), lit(1.0))


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
