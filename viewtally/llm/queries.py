"""Queries that run the corpus operators on a directory's ``documents`` and ``embeddings`` tables.

Each processes a full table and returns a compact report, with digests in place of texts and token
ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
)

from viewtally.llm import quality
from viewtally.llm.bpe import Vocabulary, encode_verified
from viewtally.llm.columns import split_lines, sanitize_text, with_struct_fields
from viewtally.llm.credentials import BASE_DETECTORS, scan_credentials
from viewtally.llm.embedding_dedup import near_duplicate_vectors
from viewtally.llm.language import fit_languages, identify_languages
from viewtally.llm.license_templates import BASE_TEMPLATES
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.line_dedup import apply_bitmap, with_bitmaps
from viewtally.llm.minhash import MinHash, near_duplicates
from viewtally.llm.mixing import balanced_margins, mix_documents, text_profile
from viewtally.llm.token_counts import count_tokens, line_sections
from viewtally.workspace import materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine >= 0.93)."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_duplicate_vectors(vectors, label_col="label")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome.

    The sample targets half of the corpus's words, with balanced marginal distributions.
    """
    profiled = with_struct_fields(read_documents(spark, data_dir), text_profile())
    profiles = materialize(
        profiled.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mix_documents(profiles, balanced_margins(), "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures and whether it passes all rules.

    ``base_failed`` flags documents that are too short or repetitive.
    """
    measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir), report=measures
    )
    precomputed = {measure: col(measure.__name__) for measure in measures}
    base_rejection = quality.first_rejection(
        [quality.TOO_SHORT, quality.REPETITIVE], sanitize_text("text"), precomputed
    )
    return evaluated.select(
        "doc_id",
        *precomputed.values(),
        base_rejection.isNotNull().alias("base_failed"),
        "kept",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best score and base template match positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans.

    Findings from the base detectors are also summarized as per-kind counts and a digest.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    return identify_languages(
        docs, fit_languages(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "confidence AS score", "rejected"
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document line, with the number of document tokens attributed to it."""
    vocabulary = Vocabulary.load(RANKS_FILE, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), vocabulary, line_sections())
    lines = counts.select(
        "doc_id", "n_tokens", posexplode_outer("sections").alias("line", "of")
    )
    return lines.select("doc_id", "line", "of.*", col("n_tokens").alias("doc_tokens"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(RANKS_FILE, tokenizer_dir)
    encoded = encode_verified(
        read_documents(spark, data_dir), vocabulary, with_decoded=True
    )
    token_ids = col("token_ids")
    return encoded.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingle similarity >= 80%)."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(shingle_words=4))


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    marked = with_bitmaps(read_documents(spark, data_dir)).withColumn(
        "text", sanitize_text("text")
    )
    deduplicated = marked.select(
        "doc_id",
        size(split_lines(col("text"))).cast("long").alias("n_lines"),
        apply_bitmap(col("text"), col("keep")).alias("kept"),
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        (col("n_lines") - size("kept")).alias("n_dropped"),
        sha2(array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
