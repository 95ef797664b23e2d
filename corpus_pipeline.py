"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Every stage accepts nulls, duplicate rows and extra
columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from viewtally.llm.bpe import Vocabulary, encode_verified
from viewtally.llm.columns import WORD_PATTERN
from viewtally.llm.line_dedup import drop_shared_lines
from viewtally.llm.minhash import drop_near_duplicates
from viewtally.llm.mixing import sample_balanced
from viewtally.llm.quality import drop_low_quality
from viewtally.llm.queries import RANKS_FILE, read_documents
from viewtally.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate common lines, drop documents with no words left and recompute ``n_chars``."""
    deduped_df = drop_shared_lines(docs).filter(col("text").rlike(WORD_PATTERN))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, balanced by source, language and topic.

    Documents with no words are dropped.
    """
    return sample_balanced(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens.

    ``round_trip`` indicates whether the ids decode back to the original text.
    """
    encoded_df = encode_verified(docs, Vocabulary.load(RANKS_FILE))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
