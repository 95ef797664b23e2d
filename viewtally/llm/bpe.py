"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from viewtally.llm.batches import sliced_udf
from viewtally.llm.columns import sanitize_text, with_struct_fields
from viewtally.llm.perfect_hash import PerfectHash

# GPT-2 style pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the size of the vocabulary broadcast to the executors.
MAX_TOKENS = 2_000_000

# Limits for the per-worker cache of pre-token merge results.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_BYTES = 48

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_VERIFIED_FIELDS = [
    pa.field("token_ids", _TOKEN_IDS_TYPE),
    pa.field("round_trip", pa.bool_()),
]
_DECODED_FIELD = pa.field("decoded", pa.binary())


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= MAX_TOKENS
        ):
            raise ValueError(f"ranks must be distinct, from 0 and below {MAX_TOKENS}")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._hash = PerfectHash(list(ranks))
        self._slot_ids = np.empty(len(ranks), np.int32)
        self._slot_ids[self._hash.slots(list(ranks))] = list(ranks.values())
        self._merged: dict[bytes, tuple[int, ...]] = {}

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file of ``<base64 token> <rank>`` lines from ``directory`` or TOKENIZER_DIR."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids, resolving each distinct pre-token only once."""
        pretokens, text_offsets = [], [0]
        for text in texts:
            pretokens += self._pattern.findall(text, concurrent=False)
            text_offsets.append(len(pretokens))
        dict_encoded = (
            pa.array(pretokens, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.values[ids.offsets[0].as_py() : ids.offsets[-1].as_py()]
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def byte_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id."""
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()

    def _resolve(self, pretokens: pa.Array) -> pa.ListArray:
        """Map pre-tokens to ids by perfect hash lookup, running BPE merges only on misses."""
        keys = pretokens.to_numpy(zero_copy_only=False)
        candidate_ids = self._slot_ids[self._hash.slots(keys)]
        in_vocab = pc.equal(self._tokens.take(candidate_ids), pretokens).to_numpy(
            zero_copy_only=False
        )
        hits = pa.ListArray.from_arrays(
            np.arange(in_vocab.sum() + 1, dtype=np.int32), candidate_ids[in_vocab]
        )
        get_cached = self._merged.get
        misses = pa.array(
            [get_cached(key) or self._remember(key) for key in keys[~in_vocab]],
            _TOKEN_IDS_TYPE,
        )
        indices = (
            np.where(in_vocab, np.cumsum(in_vocab), len(hits) + np.cumsum(~in_vocab))
            - 1
        )
        return pa.concat_arrays([hits, misses]).take(indices)

    def _remember(self, pretoken: bytes) -> tuple[int, ...]:
        ids = self._merge(pretoken)
        if len(pretoken) <= _MAX_CACHE_KEY_BYTES:
            if len(self._merged) >= _MAX_CACHE_ENTRIES:
                self._merged.clear()
            self._merged[pretoken] = ids
        return ids

    def _merge(self, pretoken: bytes) -> tuple[int, ...]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Segments form a doubly linked list indexed by start offset, and a heap holds the candidate
        merges, so a pre-token of n bytes takes O(n log n) time. Stale heap entries are skipped.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size - 1))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not start < middle < end or next_start[middle] != end:
                continue
            next_start[start], next_start[middle] = end, 0
            if end < size:
                prev_start[end] = start
                if (rank := get_rank(pretoken[start : next_start[end]])) is not None:
                    heappush(heap, (rank, start, next_start[end]))
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
        return tuple(
            [
                get_rank(pretoken[start:end])
                for start, end in enumerate(next_start)
                if end
            ]
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each row's full text. Null or empty text yields an empty list.

    No special tokens are added. Rows are encoded independently, without a shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts.to_pylist())

    # Mark as nondeterministic so Spark does not re-evaluate it in every Python UDF using the ids.
    encode_udf = sliced_udf(encode, _TOKEN_IDS_TYPE).asNondeterministic()
    return docs.withColumn(ids_col, encode_udf(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add each row's decoded bytes, or null if its id list is null or has a null or unknown id.

    The result is binary because a slice of a text's token ids may end mid-character.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return df.withColumn(bytes_col, sliced_udf(decode, pa.binary())(ids_col))


def encode_verified(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode like ``encode_texts``, adding ``round_trip``: whether the ids decode back to the text.

    Encoding and decoding share one Python worker per task. The worker returns the ``decoded``
    bytes only if ``with_decoded`` is set.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [*_VERIFIED_FIELDS, _DECODED_FIELD] if with_decoded else _VERIFIED_FIELDS

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts.to_pylist())
        decoded = broadcast_vocab.value.decode(ids)
        round_trip_ok = pc.equal(decoded, texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip_ok, decoded][: len(fields)], fields=fields
        )

    round_trip_udf = sliced_udf(
        encode_and_decode, pa.struct(fields)
    ).asNondeterministic()
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_col)))
