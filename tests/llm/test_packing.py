"""Test sequence packing against a brute-force search and verify that it preserves token IDs."""

import json
import os
import random
import re
import string
import struct
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path
from zlib import crc32

from tokenizers import Tokenizer

from tallyloom.llm import packing, queries, word_memory
from tallyloom.llm.bin_slack import DocumentChunk, find_best_fill, pack_windows
from tallyloom.llm.packing import Encoder, pack_documents, pad_sequences, explode_chunks
from tallyloom.sources.literals import create_df_from_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table


def tokenizer(filename=queries.PACKING_TOKENIZER_FILE):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def make_unsplit_pieces(lengths):
    return [
        DocumentChunk(doc_id, size, 0, pack_token_ids(range(size)))
        for doc_id, size in enumerate(lengths)
    ]


def test_best_fill_matches_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        lengths = rng.sample(range(1, 60), rng.randint(0, 4))
        length_counts = {length: rng.randint(1, 6) for length in lengths}
        capacity = rng.randint(0, 150)
        candidates = product(*(range(count + 1) for count in length_counts.values()))
        totals = (
            sum(length * n for length, n in zip(length_counts, candidate))
            for candidate in candidates
        )
        best_fill = find_best_fill(length_counts.items(), capacity)
        assert sum(best_fill.elements()) == max(
            total for total in totals if total <= capacity
        )
        assert best_fill <= Counter(length_counts)


def test_finds_perfect_packing_where_greedy_longest_first_fails():
    windows = list(
        pack_windows(make_unsplit_pieces([5, 4, 4, 3, 2, 2]), capacity=10, max_slack=0)
    )
    lengths = [sorted(chunk.length for chunk in window) for window in windows]
    assert lengths == [[2, 3, 5], [2, 4, 4]]


def test_mixed_length_documents_are_rarely_split():
    rng = random.Random(2)
    lengths = [1 + min(int(rng.lognormvariate(5, 1)), 1023) for _ in range(5000)]
    windows = list(
        pack_windows(make_unsplit_pieces(lengths), capacity=1024, max_slack=2)
    )
    assert sum(map(len, windows)) <= 1.002 * len(lengths)
    assert len(windows) <= 1.001 * sum(lengths) / 1024 + 1


def test_splits_documents_when_padding_would_exceed_max_slack():
    windows = list(
        pack_windows(make_unsplit_pieces([51] * 100), capacity=100, max_slack=0)
    )
    assert [sum(chunk.length for chunk in window) for window in windows] == [100] * 51
    assert (
        len(
            list(
                pack_windows(
                    make_unsplit_pieces([51] * 100), capacity=100, max_slack=100
                )
            )
        )
        == 100
    )


def test_word_cache_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", 50)
    rng, model = random.Random(3), tokenizer()
    cache = word_memory.WordTokenCache(model, word_memory.build_byte_ranks(model))
    # Synthetic fragments that exercise edge cases in normalisation and word splitting.
    fragments = [*" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003aAsΣİ\u0301\u030c'.,7😀\x00"]
    fragments += ["'re", "<|endoftext|>", "x" * 70]
    latin1_chars = [
        *map(chr, range(0xA0, 0x100)),
        *string.ascii_letters * 3,
        *".,;:!?" + " " * 30,
    ]
    for pool in [fragments, latin1_chars] * 3000:
        text = "".join(rng.choices(pool, k=rng.randint(0, 30)))
        expected = pack_token_ids(model.encode(text, add_special_tokens=False).ids)
        assert cache.text_ids(text.encode()) == expected
    assert len(cache) == 50 and all(len(word) < 70 for word in cache)


def test_token_ids_follow_merge_ranks_and_bpe_reconstructs_every_token():
    model = json.loads(tokenizer().to_str())["model"]
    merge_ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    for pair, rank in merge_ranks.items():
        assert model["vocab"]["".join(pair)] == 512 + rank
        symbols = re.findall(".(?:</w>$)?", "".join(pair))
        while len(symbols) > 1:
            _, i = min(
                (merge_ranks[bigram], i)
                for i, bigram in enumerate(pairwise(symbols))
                if bigram in merge_ranks
            )
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path):
    rng, model = random.Random(4), tokenizer()
    rows = [(n, generate_text(rng, rng.randint(0, 600))) for n in range(150)]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 9005]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = queries.packed_pieces(spark, str(tmp_path)).collect()

    for doc_id, text, *_ in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        doc_offset = 0
        for chunk in sorted(
            (c for c in chunks if c.doc_id == doc_id), key=lambda c: c.start
        ):
            assert (chunk.start, chunk.doc_tokens) == (doc_offset, len(ids))
            doc_offset += chunk.length
            assert chunk.ids_crc32 == crc32(
                pack_token_ids(ids[chunk.start : doc_offset])
            )
        assert doc_offset == len(ids)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(
        4088 <= length <= 4096 for length in sorted(sequence_lengths.values())[1:]
    )


def test_multi_pass_packing_preserves_duplicate_rows_with_custom_tokenizer(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LEFTOVERS_PER_TASK", 3)
    model = tokenizer("byte_bpe_50k.json")
    rows = [(7, "the  same\n text")] * 40 + [(7, None)]
    sequences_df = pack_documents(
        table(spark, rows), Encoder(model, 50256), capacity=1000
    )
    ids = pack_token_ids([*model.encode(rows[0][1]).ids, 50256])
    assert Counter(row.ids for row in explode_chunks(sequences_df).collect()) == {
        ids: 40,
        ids[-4:]: 1,
    }
    assert sequences_df.count() == 1


def test_pads_only_non_power_of_two_lengths(spark):
    rows = [(len(ids), pack_token_ids(ids)) for ids in ([5, 6, 7], [5, 6, 7, 8])]
    padded_df = pad_sequences(
        create_df_from_rows(spark, rows, "n_tokens bigint, ids binary"),
        capacity=8,
        pad_id=300,
    )
    assert [row.ids for row in padded_df.collect()] == [
        pack_token_ids([5, 6, 7] + [300] * 5),
        rows[1][1],
    ]
