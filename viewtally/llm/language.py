"""Language identification by lowest cross-entropy under per-language character models."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from viewtally.llm.batches import sliced_udf
from viewtally.llm.columns import sanitize_text, with_struct_fields
from viewtally.llm.kneser_ney import CharacterModel, cross_entropies, fit_models

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Languages with at least this many distinct texts hold out one in _HOLDOUT_MODULUS to calibrate
# their rejection threshold.
_MIN_CALIBRATION_TEXTS = 50
_HOLDOUT_MODULUS = 10

# Minimum threshold as a multiple of the median, in case the holdout set is small or homogeneous.
_MIN_REJECTION_LIMIT = 1.15

_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("cross_entropy", pa.float64()),
        ("confidence", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Sorted languages with their models and rejection thresholds in bits per character."""

    languages: list[str]
    models: list[CharacterModel]
    limits: list[float]

    def classify(self, texts: list[str]) -> pa.Array:
        predictions = [(UNDETERMINED, None, 0.0, True)] * len(texts)
        scorable_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if scorable_rows and self.languages:
            entropies = cross_entropies(
                self.models, [texts[row] for row in scorable_rows]
            )
            best_labels = entropies.argmin(axis=1)
            min_entropies = entropies.min(axis=1)
            thresholds = np.array(self.limits)[best_labels]
            # Treat "unknown language" as an extra class scoring at the threshold. Characters are
            # far from independent, so scale the evidence by only the square root of the length.
            length_scale = np.sqrt([[len(texts[row])] for row in scorable_rows])
            logits = (
                min_entropies[:, None] - np.column_stack([entropies, thresholds])
            ) * length_scale
            confidence = np.exp2(-np.logaddexp2.reduce(logits, axis=1))
            for row, label, *fields in zip(
                scorable_rows,
                best_labels,
                min_entropies,
                confidence,
                min_entropies > thresholds,
            ):
                predictions[row] = (self.languages[label], *fields)
        return pa.array(predictions, _PREDICTION_TYPE)


def fit_languages(
    labelled_docs: DataFrame,
    *,
    rejection_rate: float = 0.01,
    max_ngrams: int = 1_000_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a language and at least one letter, including duplicates.

    ``max_ngrams`` limits the total model size. A tenth of each language's texts is held out, and
    its threshold is calibrated to reject ``rejection_rate`` of them. A language with too few texts
    to calibrate trains on all of them and uses the highest calibrated threshold, if there is one.
    """
    texts = labelled_docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts = texts.groupBy("lang").agg(approx_count_distinct("text"))
    counts_by_lang = dict(
        distinct_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(counts_by_lang)
    if not languages:
        return LanguageIdentifier([], [], [])

    calibration_langs = [
        language
        for language in languages
        if counts_by_lang[language] >= _MIN_CALIBRATION_TEXTS
    ]
    is_holdout = col("lang").isin(calibration_langs) & (
        xxhash64("text") % _HOLDOUT_MODULUS == 0
    )
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    models = fit_models(
        texts.filter(~is_holdout).withColumn("label", label),
        len(counts_by_lang),
        max_ngrams,
    )
    identifier = LanguageIdentifier(languages, models, [math.inf] * len(languages))

    thresholds = _calibrate_thresholds(
        texts.filter(is_holdout), identifier, rejection_rate
    )
    fallback = max(thresholds.values(), default=math.inf)
    return replace(
        identifier,
        limits=[thresholds.get(language, fallback) for language in languages],
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *, text_col: str = "text"
) -> DataFrame:
    """Add the ``language`` with the lowest ``cross_entropy`` on each row's full text.

    Ties go to the first language in sorted order. A text is ``rejected`` if it exceeds that
    language's threshold, in which case ``confidence`` (0 to 1) is below 0.5. Text that is null or
    has no letters is labelled ``und`` and rejected with confidence 0, as is all text if the
    identifier has no languages. Only the text column is read, and rows are scored independently.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)

    def identify(texts: pa.Array) -> pa.Array:
        return broadcast_identifier.value.classify(texts.to_pylist())

    return with_struct_fields(
        docs, sliced_udf(identify, _PREDICTION_TYPE)(sanitize_text(text_col))
    )


def _calibrate_thresholds(
    texts: DataFrame, identifier: LanguageIdentifier, rejection_rate: float
) -> dict[str, float]:
    """Compute each language's rejection threshold from its correctly classified holdout texts."""
    entropy_if_correct = when(col("language") == col("lang"), col("cross_entropy"))
    quantiles = percentile_approx(entropy_if_correct, [0.5, 1 - rejection_rate])
    quantile_rows = (
        identify_languages(texts, identifier).groupBy("lang").agg(quantiles).collect()
    )
    return {
        lang: max(_MIN_REJECTION_LIMIT * entropies[0], entropies[1])
        for lang, entropies in quantile_rows
        if entropies
    }
