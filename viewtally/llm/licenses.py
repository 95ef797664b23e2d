"""Licence detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of each template word. The second pass looks up a
document's words in the index. Each posting votes for the position where its template would start,
and only positions with at least two votes are verified. The index is embedded in the query plan,
so no text or position is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from viewtally.llm.columns import (
    ascii_lower,
    bind,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from viewtally.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limits the size of the word counts collected to the driver and of the index sent to every task.
MAX_TEMPLATE_WORDS = 100_000

# For fuzzy templates: the number of words to index and the maximum shift in word positions.
_RARE_WORDS = 8
_POSITION_TOLERANCE = 4

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: long>>>"
_ENTRIES_SCHEMA = """array<struct<
    label: string, slack: int, words: array<string>, weights: array<double>,
    phrases: array<struct<offset: int, words: array<string>>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position.

    Each match has a zero-based ``start`` word position, a ``template`` index into ``templates``,
    a ``label`` and a ``score``: the fraction of template words found, weighted by inverse document
    frequency. A match must contain all key phrases and score at least ``min_score``.

    Null or empty text has no words and no matches. Rows are scanned individually, ignoring ids and
    other columns, so each duplicate row counts towards the document frequencies.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    if (
        min(map(len, template_tokens), default=0) < 2
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need 2 words each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    words = extract_words(ascii_lower(sanitize_text(text_col)), _WORD_PATTERN)
    idf = _inverse_frequencies(
        docs, words, {word for tokens in template_tokens for word in tokens}
    )
    entries = _nested_literal(
        [_build_template_entry(template, idf) for template in templates],
        _ENTRIES_SCHEMA,
    )
    postings = _build_postings(templates, idf)

    def scan(words: Column) -> Column:
        def score_candidate(candidate: Column) -> Column:
            template_index = pmod(candidate, lit(len(templates))).cast("int")
            start = floor(candidate / len(templates)).cast("int")
            return struct(
                greatest(start, lit(0)).cast("long").alias("start"),
                template_index.alias("template"),
                entries[template_index]["label"].alias("label"),
                bind(
                    entries[template_index], lambda entry: _score(words, start, entry)
                ).alias("score"),
            )

        candidates = transform(
            _candidate_positions(words, postings, len(templates)), score_candidate
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            F.filter(
                candidates, lambda candidate: candidate["score"] >= min_score
            ).alias("licenses"),
        )

    return with_struct_fields(docs, bind(words, scan))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), schema)


def _inverse_frequencies(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over the corpus."""
    matched_words = array_intersect(
        words, _nested_literal(sorted(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    counts_df = (
        docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = defaultdict(int, counts_df.collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _build_template_entry(template: Template, idf: Mapping[str, float]) -> dict:
    """Build the template metadata needed to verify a candidate match."""
    words, phrases = _tokenize(template.text), []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        offsets = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not offsets:
            raise ValueError(
                f"the key phrase {phrase} is not in its {template.label} template"
            )
        phrases.append({"offset": offsets[0], "words": phrase})
    return {
        "label": template.label,
        "slack": _POSITION_TOLERANCE if template.key_phrases else 0,
        "words": words,
        "weights": [idf[word] for word in words],
        "phrases": phrases,
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list]:
    """Index the offsets of each template's rarest words. Exact-match templates need only two."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        ranked = sorted(
            enumerate(_tokenize(template.text)), key=lambda pair: -idf[pair[1]]
        )
        for offset, word in ranked[: _RARE_WORDS if template.key_phrases else 2]:
            postings[word].append({"template": template_index, "offset": offset})
    return postings


def _candidate_positions(
    words: Column, postings: Mapping[str, list], num_templates: int
) -> Column:
    """Return sorted candidates with at least two votes, as ``start * num_templates + template``."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)

    def get_votes(word: Column, position: Column) -> Column:
        def encode_vote(posting: Column) -> Column:
            return (position - posting["offset"]) * num_templates + posting["template"]

        return when(word.isin(list(postings)), transform(index[word], encode_vote))

    def find_repeated_votes(votes: Column) -> Column:
        return array_distinct(
            F.filter(votes, lambda vote, i: vote == get(votes, i - 1))
        )

    return bind(
        sort_array(flatten(array_compact(transform(words, get_votes)))),
        find_repeated_votes,
    )


def _score(words: Column, start: Column, entry: Column) -> Column:
    """Return the IDF-weighted fraction of template words found near their expected positions.

    The result is null if any key phrase is missing.
    """
    starts = sequence(start - entry["slack"], start + entry["slack"])

    def has_phrase(phrase: Column) -> Column:
        def get_words_at(pos: Column) -> Column:
            return transform(phrase["words"], lambda _, i: get(words, pos + i))

        return exists(
            starts, lambda pos: get_words_at(pos + phrase["offset"]) == phrase["words"]
        )

    def get_matched_weight(word: Column, offset: Column) -> Column:
        is_matched = exists(starts, lambda pos: get(words, pos + offset) == word)
        return when(is_matched, entry["weights"][offset]).otherwise(0.0)

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    score = sum_weights(transform(entry["words"], get_matched_weight)) / sum_weights(
        entry["weights"]
    )
    return when(forall(entry["phrases"], has_phrase), score)
