"""Text quality filters, applied as a cascade ordered by rejections per unit of cost.

Every rule is a row-level column expression, so the corpus is never shuffled.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    flatten,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from viewtally.llm.columns import (
    WORD_PATTERN,
    bind,
    split_lines,
    unique_column_name,
    sanitize_text,
    extract_words,
)
from viewtally.workspace import materialize

log = logging.getLogger(__name__)

Measure = Callable[[Column], Column]

SAMPLE_ROWS = 1000

# Timings below this many seconds are noise.
_MIN_COST = 0.005


def n_words(text: Column) -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN))


def word_chars(text: Column) -> Column:
    """Count the code points in words."""
    return length(regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def n_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup and tables."""
    return regexp_count(text, lit("[#*$%&|<>]"))


def n_capitals(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}"))


def n_non_letters(text: Column) -> Column:
    """Count the code points in words that are neither letters nor combining marks."""
    return regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]"))


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return bind(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(text: Column) -> Column:
    """Count the words covered by any repeated word trigram, including its first occurrence."""

    def build_sorted_trigrams(words: Column) -> Column:
        def build_trigram(word: Column, i: Column) -> Column:
            space = lit(" ")
            phrase = concat(word, space, get(words, i + 1), space, get(words, i + 2))
            return struct(phrase.alias("phrase"), i.alias("start"))

        return sort_array(transform(words, build_trigram))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            previous = get(trigrams, i - 1)["phrase"]
            following = get(trigrams, i + 1)["phrase"]
            return (trigram["phrase"] == previous) | (trigram["phrase"] == following)

        starts = F.filter(trigrams, is_repeated)["start"]
        positions = flatten(transform(starts, lambda start: sequence(start, start + 2)))
        return size(array_distinct(positions))

    return bind(bind(extract_words(text), build_sorted_trigrams), count_covered_words)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``rejects``, called with the text's ``measures`` as longs, is true."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., Column]


TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive", (n_repeat_words, n_words), lambda repeats, words: 2 * repeats > words
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", (n_symbols, n_words), lambda symbols, words: 10 * symbols > words),
    Rule(
        "repeated_lines",
        (n_dup_lines, n_lines),
        lambda repeats, lines: 2 * repeats > lines,
    ),
    Rule(
        "shouting",
        (n_capitals, word_chars),
        lambda capitals, chars: 3 * capitals > chars,
    ),
    Rule(
        "few_letters",
        (n_non_letters, word_chars),
        lambda non_letters, chars: 2 * non_letters > chars,
    ),
    Rule(
        "odd_word_length",
        (word_chars, n_words),
        lambda chars, words: ~chars.between(2 * words, 20 * words),
    ),
)


@dataclass(frozen=True)
class Trial:
    """A rule's execution time on the sample and the ids of the sampled rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Profile each rule on a random sample of at most ``sample_rows`` texts, and order the rules.

    The order affects the evaluation cost and which rule is reported when several reject a text.
    It never affects whether a text is kept.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    fraction = min(1.0, sample_rows / max(texts.count(), 1))
    sampled_texts = texts.sample(fraction, seed=0).repartition(1).limit(sample_rows)
    sample = materialize(sampled_texts.withColumn("row", monotonically_increasing_id()))

    def profile_filter(predicate: Column) -> tuple[float, frozenset[int]]:
        rejected_rows = sample.filter(predicate).select("row")
        start_time = time.perf_counter()
        rejected_ids = frozenset(row_id for (row_id,) in rejected_rows.collect())
        return time.perf_counter() - start_time, rejected_ids

    overhead = min(profile_filter(octet_length("text") < 0)[0] for _ in range(2))
    profiles = []
    for rule in rules:
        seconds, rejected_ids = profile_filter(
            first_rejection([rule], col("text")).isNotNull()
        )
        profiles.append(Trial(rule, max(seconds - overhead, _MIN_COST), rejected_ids))
        log.info(
            "%s rejects %d sampled texts in %.3f s",
            rule.name,
            len(rejected_ids),
            seconds,
        )
    return order_rules(profiles)


def order_rules(profiles: Sequence[Trial]) -> list[Rule]:
    """Order rules greedily by how many of the remaining rows they reject per second.

    Ties are broken by lower cost, then by input order.
    """
    remaining, rejected_ids, ordered_rules = list(profiles), set(), []
    while remaining:
        best = min(
            remaining,
            key=lambda p: (-len(p.rejected - rejected_ids) / p.seconds, p.seconds),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def first_rejection(
    cascade: Sequence[Rule],
    text: Column,
    precomputed: Mapping[Measure, Column] | None = None,
) -> Column:
    """Return the name of the first rule that rejects the text, or null if none does.

    Measures not in ``precomputed`` are evaluated lazily, at the first rule that needs them.
    """
    precomputed = precomputed or {}
    if not cascade:
        return lit(None).cast("string")
    rule = cascade[0]
    missing = next(
        (measure for measure in rule.measures if measure not in precomputed), None
    )
    if missing:
        return bind(
            missing(text).cast("long"),
            lambda value: first_rejection(
                cascade, text, {**precomputed, missing: value}
            ),
        )
    is_rejected = rule.rejects(*(precomputed[measure] for measure in rule.measures))
    return when(is_rejected, rule.name).otherwise(
        first_rejection(cascade[1:], text, precomputed)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[Measure] = (),
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each measure in ``report`` to every row.

    Rows are evaluated independently on their text, so ids, duplicates and other columns have no
    effect. All measures are 0 for null or empty text, which the default rules reject as too short.
    """
    cascade = plan_cascade(docs, rules, text_col=text_col, sample_rows=sample_rows)
    sanitized_col = unique_column_name(docs, "text")
    measured = docs.withColumn(sanitized_col, sanitize_text(text_col)).withColumns(
        {
            measure.__name__: measure(col(sanitized_col)).cast("long")
            for measure in report
        }
    )
    precomputed = {measure: col(measure.__name__) for measure in report}
    evaluated = measured.withColumn(
        "rejected_by", first_rejection(cascade, col(sanitized_col), precomputed)
    )
    return evaluated.withColumn("kept", isnull("rejected_by")).drop(sanitized_col)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    cascade = plan_cascade(docs, rules, text_col=text_col, sample_rows=sample_rows)
    return docs.filter(first_rejection(cascade, sanitize_text(text_col)).isNull())
