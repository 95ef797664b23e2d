"""Token counts for each section or field of a document.

Encoding sections separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each document is encoded once and tokens are attributed by offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, transform

from viewtally.llm.batches import lengths_to_offsets, sliced_udf
from viewtally.llm.bpe import Vocabulary
from viewtally.llm.columns import split_lines, sanitize_text, with_struct_fields

# A token that crosses a boundary is attributed to the section containing its first character, its
# last character, or most of its characters (ties go to the earlier section).
ATTRIBUTION_RULES = ("first", "last", "most")

_SECTION_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "n_tokens", "n_crossing")]
)
_COUNTS_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("sections", pa.list_(_SECTION_TYPE))]
)


def line_sections(text_col: str = "text") -> Column:
    """Return section lengths for one section per line, including its line feed."""
    return transform(
        split_lines(sanitize_text(text_col)), lambda line: F.length(line) + 1
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lengths: Column,
    *,
    rule: str = "most",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and a ``sections`` array whose token counts sum to ``n_tokens``.

    ``lengths`` is an array of consecutive section lengths in code points. Null and negative lengths
    are treated as 0, sections are truncated at the end of the text, and any trailing text forms an
    extra section. Without lengths the text is a single section, even if it is null or empty.

    Each section has ``start``, an exclusive ``end``, ``n_tokens`` and ``n_crossing``, the number of
    tokens that ``rule`` attributed to it but that also overlap another section. A token containing
    only some bytes of a character covers that character. Rows are processed independently, without
    a shuffle.
    """
    return with_struct_fields(
        docs,
        _token_counts_column(docs, vocabulary, sanitize_text(text_col), lengths, rule),
    )


def count_field_tokens(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    *,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Count tokens like ``count_tokens`` over the concatenated ``fields``, one section per field.

    Sections follow the order of ``fields``. Each separator belongs to the preceding field, and null
    fields are treated as empty.
    """
    field_texts = [sanitize_text(field) for field in fields]
    lengths = array(
        *(F.length(field_text) + len(separator) for field_text in field_texts)
    )
    text = concat_ws(separator, *field_texts)
    return with_struct_fields(
        records, _token_counts_column(records, vocabulary, text, lengths, rule)
    )


def _token_counts_column(
    df: DataFrame, vocabulary: Vocabulary, text: Column, lengths: Column, rule: str
) -> Column:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def attribute_tokens(texts: pa.Array, section_lengths: pa.Array) -> pa.Array:
        return _attribute_batch(
            broadcast_vocab.value, texts.to_pylist(), section_lengths.to_pylist(), rule
        )

    return sliced_udf(attribute_tokens, _COUNTS_TYPE)(text, lengths)


def _attribute_batch(
    vocabulary: Vocabulary, texts: list[str], lengths: list, rule: str
) -> pa.Array:
    """Attribute tokens to sections with one sorted interval join over the concatenated texts."""
    token_ids = vocabulary.encode(texts)
    first_char, last_char = _token_spans(
        "".join(texts), vocabulary.byte_lengths()[token_ids.values.to_numpy()]
    )
    fitted_lengths = [
        _fit_section_lengths(requested or [], len(text))
        for text, requested in zip(texts, lengths)
    ]
    boundaries = lengths_to_offsets(
        [length for sections in fitted_lengths for length in sections]
    )
    section_ids, crossing_tokens = _assign_sections(
        first_char, last_char, boundaries, rule
    )

    list_offsets = lengths_to_offsets([len(sections) for sections in fitted_lengths])
    text_starts = np.repeat(boundaries[list_offsets[:-1]], np.diff(list_offsets))
    columns = [
        boundaries[:-1] - text_starts,
        boundaries[1:] - text_starts,
        np.bincount(section_ids, minlength=len(text_starts)),
        np.bincount(section_ids[crossing_tokens], minlength=len(text_starts)),
    ]
    sections = pa.StructArray.from_arrays(columns, fields=list(_SECTION_TYPE))
    return pa.StructArray.from_arrays(
        [
            token_ids.value_lengths().cast(pa.int64()),
            pa.ListArray.from_arrays(list_offsets, sections),
        ],
        fields=list(_COUNTS_TYPE),
    )


def _token_spans(text: str, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last character covered by each token."""
    is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
    byte_offsets = lengths_to_offsets(byte_lengths)
    return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]


def _fit_section_lengths(lengths: list[int | None], size: int) -> list[int]:
    """Clamp and pad section lengths so that they sum to ``size``, returning at least one."""
    fitted = []
    for length in lengths:
        fitted.append(min(max(length or 0, 0), size))
        size -= fitted[-1]
    return [*fitted, size] if size or not fitted else fitted


def _assign_sections(
    first_char: np.ndarray, last_char: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that span multiple sections."""
    start_section = np.searchsorted(boundaries, first_char, "right") - 1
    end_section = np.searchsorted(boundaries, last_char, "right") - 1
    crossing_tokens = np.flatnonzero(start_section != end_section)
    if rule != "most":
        return start_section if rule == "first" else end_section, crossing_tokens
    # Expand to one row per (crossing token, overlapped section) pair.
    n_sections = end_section[crossing_tokens] - start_section[crossing_tokens] + 1
    offsets = lengths_to_offsets(n_sections)[:-1]
    token = np.repeat(crossing_tokens, n_sections)
    section = (
        start_section[token] + np.arange(len(token)) - np.repeat(offsets, n_sections)
    )
    overlap_start = np.maximum(boundaries[section], first_char[token])
    overlap = np.minimum(boundaries[section + 1], last_char[token] + 1) - overlap_start
    start_section[crossing_tokens] = section[np.lexsort((-overlap, token))[offsets]]
    return start_section, crossing_tokens
