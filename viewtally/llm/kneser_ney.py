"""Interpolated Kneser-Ney character language models, with counting and smoothing done in Spark.

Each character is encoded as a nonzero 16-bit symbol. An n-gram packs up to four symbols into a
long, with the predicted symbol in the lowest bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftrightunsigned,
    try_divide,
)

from viewtally.llm.batches import SLICE_ITEMS, lengths_to_offsets, slice_by_size
from viewtally.workspace import materialize

ORDER = 4

_SYMBOL_BITS = 16
_PADDING = " " * (ORDER - 1)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Costs are summed in fixed point at this resolution, so a text's total is independent of batching.
_BIT_FRACTION = 2.0**-24

# N-grams are pruned by whole rarity bins. There are at most 64 * _BINS_PER_BIT bins.
_BINS_PER_BIT = 8


class HashArray:
    """A lookup table sorted by key hash. The hash is bijective, so there are no collisions."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = keys * _HASH_FACTOR
        sort_order = np.argsort(hashes)
        self._hashes = hashes[sort_order]
        self._values = values[sort_order]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model of discounted probabilities (``shares``) and backoff weights.

    P(c | context) = share(context c) + backoff(context) * P(c | shorter context).
    """

    shares: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, discounted_probs: np.ndarray) -> CharacterModel:
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs), sys.float_info.epsilon
        )
        return cls(
            HashArray(ngrams, discounted_probs), HashArray(contexts, backoff_weights)
        )


def fit_models(
    texts: DataFrame, num_classes: int, max_ngrams: int
) -> list[CharacterModel]:
    """Fit one model per ``label`` from 0 to ``num_classes - 1`` on the full ``text`` of its rows.

    Counts and discounts are computed over all texts. To bound the data collected to the driver,
    the models are then pruned to at most ``max_ngrams`` n-grams in total, keeping the most frequent
    within their label and order.
    """
    ngram_counts = materialize(_count_all_orders(texts))
    n1 = count_if(col("count") == 1)
    n2 = count_if(col("count") == 2)
    raw_discount = coalesce(try_divide(n1, n1 + 2 * n2), lit(0.75))
    order_stats = ngram_counts.groupBy("label", "order").agg(
        least(greatest(raw_discount, lit(0.1)), lit(0.9)).alias("discount"),
        F.sum("count").alias("total"),
    )
    # Window partitions and the broadcast stay small: a context has at most one row per symbol,
    # and order_stats has one row per label and order.
    context_window = Window.partitionBy(
        "label", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    discounted_prob = (col("count") - col("discount")) / F.sum("count").over(
        context_window
    )
    rarity = floor(_BINS_PER_BIT * log2(col("total") / col("count")))
    binned_ngrams = ngram_counts.join(
        broadcast(order_stats), ["label", "order"]
    ).withColumn("rarity", rarity)
    is_frequent = col("rarity") <= _find_pruning_cutoff(binned_ngrams, max_ngrams)
    smoothed = binned_ngrams.withColumn("share", discounted_prob)
    retained_ngrams = (
        smoothed.where(is_frequent).select("label", "gram", "share").toArrow()
    )
    labels, keys, probs = (column.to_numpy() for column in retained_ngrams.columns)
    keys = keys.view(np.uint64)
    return [
        CharacterModel.of(keys[labels == n], probs[labels == n])
        for n in range(num_classes)
    ]


def probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    lookups = []
    for order in range(1, ORDER + 1):
        suffixes = ngrams & np.uint64(_mask(order))
        keys = suffixes, suffixes >> np.uint64(_SYMBOL_BITS)
        # Sort and deduplicate the hashes for faster lookups, and reuse them across models.
        lookups.append(
            [np.unique(key * _HASH_FACTOR, return_inverse=True) for key in keys]
        )
    for model in models:
        probs = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for (suffixes, suffix_indices), (contexts, context_indices) in lookups:
            probs *= model.backoffs.get(contexts, 1.0)[context_indices]
            probs += model.shares.get(suffixes, 0.0)[suffix_indices]
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str]
) -> np.ndarray:
    """Return cross-entropy in bits per character, with a row per text and a column per model."""
    totals = np.zeros((len(texts), len(models)), np.int64)
    for ngrams, text_offsets in gram_windows(texts):
        codes, unique_ngrams = pd.factorize(ngrams)
        text_indices = np.flatnonzero(np.diff(text_offsets))
        for model_idx, probs in enumerate(probabilities(models, unique_ngrams)):
            costs = np.rint(-np.log2(probs) / _BIT_FRACTION).astype(np.int64)
            totals[text_indices, model_idx] += np.add.reduceat(
                costs[codes], text_offsets[text_indices]
            )
    return totals * _BIT_FRACTION / _gram_counts(texts)[:, None]


def gram_windows(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of the space-padded texts in bounded windows, with each text's offsets."""
    joined = _PADDING.join(["", *texts, ""])
    text_offsets = lengths_to_offsets(_gram_counts(texts))
    for start in range(0, text_offsets[-1], SLICE_ITEMS):
        window = joined[start : start + SLICE_ITEMS + ORDER - 1]
        symbols = _symbol_table()[np.frombuffer(window.encode("utf-32-le"), "<u4")]
        ngrams = np.zeros(len(symbols) - ORDER + 1, np.uint64)
        for offset in range(ORDER):
            ngrams <<= np.uint64(_SYMBOL_BITS)
            ngrams |= symbols[offset : offset + len(ngrams)]
        yield ngrams, np.clip(text_offsets - start, 0, len(ngrams))


def _find_pruning_cutoff(binned_ngrams: DataFrame, max_ngrams: int) -> int:
    """Find the highest rarity bin to keep, using a histogram to avoid ranking n-grams globally."""
    histogram = dict(sorted(binned_ngrams.groupBy("rarity").count().collect()))
    eligible_bins = [
        rarity
        for rarity, running_total in zip(histogram, accumulate(histogram.values()))
        if running_total <= max_ngrams
    ]
    return max(eligible_bins, default=-1)


def _gram_counts(texts: Sequence[str]) -> np.ndarray:
    return np.array([len(text) + ORDER - 1 for text in texts], np.int64)


def _mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


@cache
def _symbol_table() -> np.ndarray:
    """Map each code point to a symbol, normalizing case, digits and whitespace.

    Code points beyond 16 bits are mapped into the surrogate range, which valid text never uses.
    """

    def normalize_char(character: str) -> str:
        if character <= " " or character.isspace():
            return " "
        return "0" if "0" <= character <= "9" else character.lower()[0]

    table = (0xD800 + np.arange(sys.maxunicode + 1) % 0x800).astype(np.uint16)
    table[:0x10000] = [
        ord(normalize_char(chr(code_point))) for code_point in range(0x10000)
    ]
    return table


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in slice_by_size(texts):
                for ngrams, _ in gram_windows(texts[row_slice].to_pylist()):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    labels = pa.repeat(label, len(counts))
                    yield pa.record_batch(
                        {"label": labels, "gram": unique_ngrams, "count": counts}
                    )


def _count_all_orders(texts: DataFrame) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts for the lower orders."""
    partial_counts = texts.select("label", "text").mapInArrow(
        _count_grams, "label int, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    counts_by_order = [counts.withColumn("order", lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        counts = counts.groupBy(
            "label", col("gram").bitwiseAND(_mask(order)).alias("gram")
        ).count()
        counts_by_order.append(counts.withColumn("order", lit(order)))
    return reduce(DataFrame.unionByName, counts_by_order)
