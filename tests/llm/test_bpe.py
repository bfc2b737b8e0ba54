import hashlib
import random
import struct
import sys

import numpy as np
import pytest
import regex
import tiktoken

from tallyloom.llm import bpe
from tallyloom.llm.perfect_hash import build_seeds, find_slots
from tallyloom.llm.queries import vocabulary
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, table


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    # Build synthetic texts from fragments that the split pattern treats specially.
    fragments = [*"aZ9 \n\t'!é中😀\x1c\x85  ́٣²", "'ll", "'S", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "".join(map(chr, range(0x800))),
        "a" * 20_000,
        " " * 5_000 + "x",
        "ab" * 7_001,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text, *_):
        token_ids = reference_encoder.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return (
            doc_id,
            token_ids,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    encoded_df = bpe.encode_with_digests(table(spark, rows), ranks)
    columns = "doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    assert_same_rows(
        encoded_df.select(*columns), [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+ ?|\s"])
def test_whitespace_splitting_matches_tiktoken(spark, ranks, pattern):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    templates = [
        "a{0} b",
        "a {0} b",
        "{0}  ",
        "",
        " {0}",
        "à {0}{0}  é ",
        "a{0}{0} {0}b 's",
    ]
    texts = [template.format(space) for space in spaces for template in templates]
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(table(spark, list(enumerate(texts))), ranks, pattern)
    expected = list(enumerate(map(reference_encoder.encode_ordinary, texts)))
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected)


def test_splitting_matches_tiktoken_for_all_assigned_characters(spark, ranks):
    # A contraction stays intact after a letter or digit, but a symbol is grouped with its apostrophe.
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    texts = [
        " ".join(f"{char}'re" for char in assigned_chars[n::64]) for n in range(64)
    ]
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(table(spark, list(enumerate(texts))), ranks).orderBy(
        "doc_id"
    )
    token_ids = [row.token_ids for row in encoded_df.select("token_ids").collect()]
    assert [
        n
        for n, text in enumerate(texts)
        if token_ids[n] != reference_encoder.encode_ordinary(text)
    ] == []


def test_invalid_utf8_round_trips(spark, ranks):
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("CAST(X'61FF20C328' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded
        == b"a\xff \xc3("
    )


def test_unknown_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b" the"]],
        [],
        None,
        [None],
        [-1],
        [len(ranks)],
        [10**9],
    ]
    encoded_df = create_df_from_rows(
        spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    decoded_rows = bpe.decode(encoded_df, ranks).orderBy("n").collect()
    assert [row.decoded for row in decoded_rows] == [b"a the", b"", *[None] * 5]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(table(spark, []), {b"a": 0})


def test_equal_ranks_merge_leftmost_first():
    assert bpe.merge_bytes(b"aaa", {b"a": 0, b"aa": 1}) == [1, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 2500])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [word.encode() for word in sorted(set(WORDS))[:size]]
    assert np.array_equal(np.sort(find_slots(keys, build_seeds(keys))), np.arange(size))
