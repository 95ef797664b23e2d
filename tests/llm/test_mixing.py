import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_other_columns_unchanged,
    row_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.mixing import (
    Margin,
    RakingConfig,
    mix_documents,
    sample_balanced,
    text_profile,
)
from viewtally.llm.queries import source_mix


def shares(rows, group_col, weight_col):
    totals = {}
    for row in rows:
        totals[row[group_col]] = (
            totals.get(row[group_col], 0) + (row.length or 0) * row[weight_col]
        )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_sample_matches_targets_for_three_correlated_margins(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 < 7, 'web', IF(id % 10 < 9, 'books', NULL)) AS source",
        "IF(id % 10 < 3 OR id % 7 < 4, 'en', 'de') AS lang",
        "IF(id % 7 = 0, 0, id % 3) AS topic",
        "10 + id % 10 * 5 + id % 11 AS length",
    )
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    margins = [
        Margin("source", {"web": 2, "books": 2, None: 1, "absent": 5}),
        Margin("lang", targets["lang"]),
        Margin("topic", exponent=0),
    ]
    rows = mix_documents(
        docs, margins, "length", RakingConfig(keep_share=0.3)
    ).collect()
    for column, target in targets.items():
        assert shares(rows, column, "probability") == pytest.approx(target, abs=0.001)
        assert shares(rows, column, "sampled") == pytest.approx(target, abs=0.02)
    sampled_length = sum(row.length for row in rows if row.sampled)
    assert sampled_length == pytest.approx(
        0.3 * sum(row.length for row in rows), rel=0.03
    )


def test_rare_sources_unlisted_sources_and_edge_cases(spark):
    rows = [(n, "ab"[n % 2], 10) for n in range(200)]
    rows += [(200, "rare", 10), (201, "unlisted", 10), (202, "a", None), (203, "a", -5)]
    rows += [(None, "b", 10)] * 8
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, length int")
    )
    mixed_df = mix_documents(
        docs, [Margin("source", {"a": 2, "b": 1, "rare": 1})], "length"
    )
    actual = mixed_df.collect()
    by_id = {row.doc_id: (row.probability, row.sampled) for row in actual}
    assert len(actual) == len(rows)
    assert [by_id[n] for n in range(200, 204)] == [
        (1, True),
        (0, False),
        (0, False),
        (0, False),
    ]
    source_shares = shares(actual, "source", "probability")
    assert source_shares["a"] == pytest.approx(2 * source_shares["b"])
    assert len({row.sampled for row in actual if row.doc_id is None}) == 1
    assert_other_columns_unchanged(mixed_df, "probability")


def test_temperature_sampling_meets_targets_and_filter_matches_report(
    spark, sample_dir
):
    report_df = source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
    rows = report_df.withColumns({"length": col("n_tokens"), "one": lit(1)}).collect()
    for column, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.7)):
        weights = {
            value: share**exponent
            for value, share in shares(rows, column, "one").items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert shares(rows, column, "probability") == pytest.approx(target, abs=0.003)
    docs = with_conflicting_columns(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).repartition(5)
    sampled_df = sample_balanced(docs)
    assert sampled_df.columns == docs.columns
    assert row_multiset(sampled_df.select("doc_id").collect()) == row_multiset(
        row[:1] for row in rows if row.sampled
    )


def test_text_profile_edge_cases(spark):
    rows = [
        (1, generate_text(99, 1)),
        (2, f"{generate_text(99, 1)} a b"),
        (3, "no long word"),
        *edge_case_rows(),
    ]
    profiles = dict(documents(spark, rows).select("doc_id", text_profile()).collect())
    assert (
        profiles[2] == (101, profiles[1].topic) and profiles[9005].n_tokens == 120_000
    )
    assert [profiles[n] for n in (3, 9001, 9003)] == [(3, None), (0, None), (0, None)]


def test_empty_table_and_invalid_config(spark):
    assert sample_balanced(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RakingConfig(keep_share=1.5)
    with pytest.raises(ValueError):
        Margin("source", {"a": -1})
