"""Byte-level BPE encoding and decoding with a given vocabulary.

Text is split into pre-tokens by a regex. Most pre-tokens are vocabulary entries and are resolved
with a single minimal perfect hash lookup. The rest go through heap-based BPE merging, which runs
in O(n log n) and so handles even multi-megabyte pre-tokens. Each batch is dictionary-encoded by
word, so every distinct word is tokenized once and Arrow copies its ids to all occurrences.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, sha2

from tallyloom.llm.batches import prepare_for_python_udf
from tallyloom.llm.documents import text_bytes
from tallyloom.llm.perfect_hash import build_seeds, find_slots

# Standard pre-tokenizer: English contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_MAX_CACHE_BYTES = 10 * 2**20
_NONCHARACTER = "\uffff"
# Flags the bytes that can end a UTF-8 whitespace character. The highest such character is U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    range(256),
    [char.encode()[-1] for char in filter(str.isspace, map(chr, range(0x3001)))],
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank (the token id) per line."""
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    output_col: str = "token_ids",
) -> DataFrame:
    """Add or replace a column with the token ids of each row's full ``text``.

    Rows are encoded independently, with no special tokens. Null or empty text yields no tokens.
    Invalid UTF-8 bytes are treated as symbols and round-trip unchanged. So are characters newer
    than the installed tiktoken's Unicode version, which keeps the ids identical to tiktoken's.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (ranks, build_seeds(list(ranks)))
    )
    unknown_chars = _find_chars_unknown_to_tiktoken()

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _CachingEncoder(*broadcast_vocab.value, pattern, unknown_chars)
        return (encoder.encode(texts.to_pylist()) for texts in batches)

    return prepare_for_python_udf(documents).withColumn(
        output_col, encode_udf(text_bytes())
    )


def decode(
    encoded_df: DataFrame,
    ranks: Ranks,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace a binary column with each row's decoded ids. Cast it to string for the text.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    return encoded_df.withColumn(
        output_col, _decode_ids(encoded_df.sparkSession, ranks, ids_col)
    )


def _decode_ids(spark: SparkSession, ranks: Ranks, ids_col: str) -> Column:
    token_by_id = {rank: token for token, rank in ranks.items()}
    tokens = [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)]
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array([*tokens, None], pa.binary())
    )
    unknown_id = len(tokens)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = broadcast_tokens.value.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = _lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_udf(ids_col)


def encode_with_digests(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Run ``encode``, then add ``n_tokens`` and SHA-256 digests of the packed and decoded ids."""
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": sha2(pack_token_ids("token_ids"), 256),
        "decoded_sha256": sha2(
            _decode_ids(documents.sparkSession, ranks, "token_ids"), 256
        ),
    }
    return encode(documents, ranks).withColumns(digests)


def pack_token_ids(ids_col: Column | str) -> Column:
    """Serialize token ids as little-endian uint32, the format that trainers read."""

    @arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        rows = (
            np.asarray(row.values, "<u4").tobytes() if row.is_valid else None
            for row in id_lists
        )
        return pa.array(rows, pa.binary())

    return pack_udf(ids_col)


def merge_bytes(pretoken: bytes, ranks: Ranks) -> list[int]:
    """Return a pre-token's ids by merging adjacent segments, lowest rank first, leftmost on ties.

    Segments form a linked list indexed by start offset. A heap entry is stale, and is skipped, if
    the two segments at its start offset no longer end at its end offset.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = [*range(1, size + 1), -1]
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(pretoken[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


@cache
def _find_chars_unknown_to_tiktoken() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken.

    A tiktoken encoding drops whatever its pattern does not match, so a round trip isolates them.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return probe.decode(probe.encode_ordinary(assigned_chars))


class _CachingEncoder:
    """Per-task encoder that tries a perfect hash lookup, then falls back to BPE merging.

    Words and pre-tokens share one bounded cache. This is safe because a ``SPLIT_PATTERN``
    pre-token is not split any further when it occurs as a word.
    """

    def __init__(
        self, ranks: Ranks, seeds: np.ndarray, pattern: str, unknown_chars: str
    ) -> None:
        self._ranks, self._seeds = ranks, seeds
        self._pattern = regex.compile(pattern)
        self._too_new = frozenset(unknown_chars)
        self._splits_word_by_word = pattern == SPLIT_PATTERN
        tokens = list(ranks)
        self._token_at = [
            tokens[index] for index in np.argsort(find_slots(tokens, seeds))
        ]
        self._id_at = [array("i", [ranks[token]]).tobytes() for token in self._token_at]
        self._memory: dict[bytes, bytes] = {}
        self._memory_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        if self._memory_bytes > _MAX_CACHE_BYTES:
            self._memory, self._memory_bytes = {}, 0
        if not self._splits_word_by_word:
            return _unpack_token_ids(self._encode_each(texts))
        words, text_offsets = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        ids = _unpack_token_ids(self._encode_words(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_words(self, distinct: pa.Array) -> list[bytes]:
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._memory.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = map(self._remember, cache_misses, self._encode_each(cache_misses))
        return [next(new_ids) if ids is None else ids for ids in cached_ids]

    def _encode_each(self, texts: Sequence[bytes]) -> list[bytes]:
        pretokens, offsets = [], [0]
        for text in texts:
            pretokens += self._split(text.decode("utf-8", "surrogateescape"))
            offsets.append(len(pretokens))
        ids = self._resolve(
            [pretoken.encode("utf-8", "surrogateescape") for pretoken in pretokens]
        )
        return [b"".join(ids[start:end]) for start, end in pairwise(offsets)]

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            _NONCHARACTER if char in self._too_new else char for char in text
        )
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _resolve(self, pretokens: Sequence[bytes]) -> list[bytes]:
        token_at = self._token_at
        id_at = self._id_at
        get_cached = self._memory.get
        return [
            (
                id_at[slot]
                if token_at[slot] == pretoken
                else get_cached(pretoken) or self._merge(pretoken)
            )
            for pretoken, slot in zip(
                pretokens, find_slots(pretokens, self._seeds).tolist()
            )
        ]

    def _merge(self, pretoken: bytes) -> bytes:
        return self._remember(
            pretoken, array("i", merge_bytes(pretoken, self._ranks)).tobytes()
        )

    def _remember(self, text: bytes, ids: bytes) -> bytes:
        if text not in self._memory:
            self._memory[text] = ids
            self._memory_bytes += len(text)
        return ids


def _unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), np.int32)
    )


def _split_before_spaces(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with their leading spaces, and each text's offset into it.

    Texts are split before any space that follows non-whitespace. No ``SPLIT_PATTERN`` match spans
    or looks across such a boundary, so the words yield the same pre-tokens as the full text.
    """
    joined = b"".join(texts)
    byte_offsets = _lengths_to_offsets(list(map(len, texts))).to_numpy()
    content = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[
        content[:-1]
    ]
    is_boundary[byte_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, buffers
    ), word_offsets.searchsorted(byte_offsets)


def _lengths_to_offsets(lengths: Sequence[int]) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
