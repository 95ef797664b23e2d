import random
import re
from collections import Counter

from pyspark.sql.functions import col, length, lit, raise_error, when

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    words,
)
from viewtally.llm import quality
from viewtally.llm.quality import Rule, Trial, drop_low_quality, evaluate_quality
from viewtally.llm.queries import quality_verdicts

MEASURES = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)


def measured(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a\n", "\n", " \n", "#|", "😀", "\r", "\xa0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(300)
    ] + edge_case_rows()
    evaluated_df = evaluate_quality(
        documents(spark, rows, clashing=True), report=MEASURES, sample_rows=20
    )
    actual = evaluated_df.select(
        "doc_id", *(measure.__name__ for measure in MEASURES)
    ).collect()
    assert row_multiset(actual) == row_multiset(
        (doc_id, *measured(text or "")) for doc_id, text in rows
    )
    assert_other_columns_unchanged(evaluated_df, "kept", "n_words")


def test_each_rule_rejects_violating_documents(spark):
    # Synthetic documents, each failing only the rule named by its key.
    texts = {
        None: generate_text(50, 1),
        "too_short": generate_text(49, 1),
        "repetitive": f"{generate_text(26, 2)} {generate_text(48, 3)} {generate_text(26, 2)}",
        "symbols": " | ".join(words(60, 4)),
        "repeated_lines": generate_text(80, 5) + "\nmenu" * 4,
        "shouting": generate_text(60, 6).upper(),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "odd_word_length": " ".join(word * 6 for word in words(60, 7)),
    }
    rows = [(n, text, name) for n, (name, text) in enumerate(texts.items())]
    rows += [(20, None, "too_short"), (None, "", "too_short"), rows[0]]
    rows += [
        (
            21,
            f"{generate_text(25, 2)} {generate_text(50, 3)} {generate_text(25, 2)}",
            None,
        )
    ]
    docs = documents(spark, rows, clashing=True)
    actual = evaluate_quality(docs).select("doc_id", "rejected_by", "kept").collect()
    assert row_multiset(actual) == row_multiset(
        (doc_id, name, name is None) for doc_id, _, name in rows
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 0, 21]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    slow, fast, redundant, noop = (Rule(name, (), lit) for name in "abcd")
    profiles = [
        Trial(noop, 0.5, frozenset()),
        Trial(slow, 10, frozenset(range(50))),
        Trial(redundant, 1, frozenset(range(9))),
        Trial(fast, 1, frozenset(range(10))),
    ]
    assert quality.order_rules(profiles) == [fast, slow, noop, redundant]


def test_selective_rule_runs_first_and_short_circuits(spark):
    def raise_on_short_text(text):
        return when(length(text) < 10, raise_error("measured")).otherwise(0)

    docs = documents(spark, [(1, "short"), (2, generate_text(60, 1))])
    noop = Rule("idle", (quality.n_symbols,), lambda symbol_count: symbol_count > 0)
    assert quality.plan_cascade(docs, [noop, quality.TOO_SHORT]) == [
        quality.TOO_SHORT,
        noop,
    ]
    cascade = [
        quality.TOO_SHORT,
        Rule("later", (raise_on_short_text,), lambda value: value > 0),
    ]
    actual = docs.select(quality.first_rejection(cascade, col("text"))).collect()
    assert row_multiset(actual) == row_multiset([("too_short",), (None,)])


def test_sample_verdicts_match_labels(spark, large_dir):
    verdicts_df = quality_verdicts(spark, large_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    by_id = {row.doc_id: row for row in verdicts_df.collect()}
    labels = read_rows(large_dir, "labels", "doc_id", "quality")
    high_quality_kept = [
        by_id[n].kept for n, label in labels if label and not by_id[n].base_failed
    ]
    low_quality_kept = [by_id[n].kept for n, label in labels if not label]
    assert sum(high_quality_kept) > 0.995 * len(high_quality_kept)
    assert sum(low_quality_kept) < 0.05 * len(low_quality_kept)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
