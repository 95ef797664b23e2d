import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
)
from viewtally.llm import kneser_ney
from viewtally.llm.language import fit_languages, identify_languages
from viewtally.llm.queries import predicted_languages, read_documents


def reference_cross_entropy(train_texts, text):
    def extract_ngrams(line):
        padded = f"   {line}   "
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    counts_by_order = [
        Counter(ngram for line in train_texts for ngram in extract_ngrams(line))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 2**-16
        counts = counts_by_order[len(ngram) - 1]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        count_freqs = Counter(counts.values())
        raw_discount = (
            count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            if count_freqs[1] + count_freqs[2]
            else 0.75
        )
        discount = min(max(raw_discount, 0.1), 0.9)
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_kneser_ney_reference(spark, monkeypatch):
    train_texts = [generate_text(80, 1), generate_text(40, 2), "жук жил"]
    train_df = spark.createDataFrame(
        [(0, text) for text in train_texts], "label int, text string"
    )
    models = kneser_ney.fit_models(train_df, 1, 10_000)
    eval_texts = [generate_text(10, 3), "", "жук qq", train_texts[1]]
    actual = kneser_ney.cross_entropies(models, eval_texts)[:, 0]
    assert actual == pytest.approx(
        [reference_cross_entropy(train_texts, text) for text in eval_texts], rel=1e-6
    )
    monkeypatch.setattr(kneser_ney, "SLICE_ITEMS", 7)
    assert (kneser_ney.cross_entropies(models, eval_texts)[:, 0] == actual).all()


def test_pruned_model_probabilities_sum_to_one(spark):
    train_df = spark.createDataFrame(
        [(0, generate_text(500, 1))], "label int, text string"
    )
    models = kneser_ney.fit_models(train_df, 1, 150)
    context = (
        next(kneser_ney.gram_windows([generate_text(1, 1)]))[0][2]
        >> np.uint64(16)
        << np.uint64(16)
    )
    (probabilities,) = kneser_ney.probabilities(
        models, context + np.arange(2**16, dtype=np.uint64)
    )
    assert probabilities.sum() == pytest.approx(1)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    true_labels = {
        n: lang for n, _, lang in rows if zlib.crc32(str(n).encode()) % 4 == 2
    }
    masked_rows = [
        (n, text, "xx" if n in true_labels else lang) for n, text, lang in rows
    ]
    documents(spark, masked_rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = predicted_languages(spark, str(tmp_path)).collect()
    predicted = {row.doc_id: row.lang_pred for row in actual if row.held_out}
    assert len(actual) == len(rows) and predicted.keys() == true_labels.keys()
    assert sum(predicted[n] == true_labels[n] for n in true_labels) >= 0.97 * len(
        true_labels
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert sum(row.rejected for row in actual) < 0.1 * len(actual)


def test_rejects_unknown_languages_and_handles_edge_cases(spark, sample_dir):
    identifier = fit_languages(read_documents(spark, sample_dir))
    rows = [(1, "это совсем другой язык " * 5), (2, "123 !? 😀"), *edge_case_rows()]
    identified_df = identify_languages(
        documents(spark, rows, clashing=True), identifier
    )
    actual = identified_df.select(
        "doc_id", "language", "confidence", "rejected"
    ).collect()
    assert len(actual) == len(rows)
    by_id = {row.doc_id: row[1:] for row in actual}
    assert by_id[1][0] in identifier.languages and by_id[1][1] < 0.01 and by_id[1][2]
    assert {by_id[n] for n in (2, 9001, 9002, 9003)} == {("und", 0.0, True)}
    assert_other_columns_unchanged(identified_df, "language")


def test_handles_ties_and_small_or_empty_training_sets(spark):
    rows = [(1, "abc", "yy"), (None, "abc", "xx"), (3, "где", "ru")]
    rows += [(4, None, "zz"), (5, "q", None)]
    docs = documents(spark, rows, clashing=True)
    actual = (
        identify_languages(docs, fit_languages(docs))
        .select("doc_id", "language")
        .collect()
    )
    assert {n: dict(actual)[n] for n in (1, 3, 4)} == {1: "xx", 3: "ru", 4: "und"}
    empty_identifier = fit_languages(documents(spark, []))
    assert {
        row.language for row in identify_languages(docs, empty_identifier).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), empty_identifier).collect() == []
