"""Word-by-word tokenisation with a cache, to avoid re-tokenising repeated words.

Requires a word-level BPE tokenizer that lower-cases, drops whitespace, splits letters from
punctuation, marks the last token of each word with a suffix, and assigns token ids in merge order.
Words made of Latin letters skip its normalisation and pre-tokenisation and are encoded with the
same vocabulary by tiktoken, which is several times faster.
"""

from __future__ import annotations

import re
from array import array

import tiktoken
from tokenizers import Tokenizer

REMEMBERED_WORDS = 2**20

_MAX_CACHED_WORD_LENGTH = 64
_LATIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Byte-level vocabularies represent non-printable bytes as code points starting at U+0100.
_CODE_POINT_TO_BYTE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))


def text_ids(tokenizer: Tokenizer, text: bytes) -> bytes:
    """Tokenise ``text`` into packed token ids, decoding invalid UTF-8 as replacement characters."""
    decoded = text.decode(errors="replace")
    (encoding,) = tokenizer.encode_batch_fast([decoded], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


def build_byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each token's bytes to its id, replacing the end-of-word suffix with a space."""
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        raise ValueError("the tokenizer does not mark the ends of words")
    return {
        token.replace(suffix, " ")
        .translate(_CODE_POINT_TO_BYTE)
        .encode("latin-1"): rank
        for token, rank in tokenizer.get_vocab(with_added_tokens=False).items()
    }


class WordTokenCache(dict[bytes, bytes]):
    """A bounded cache of packed token ids by word, computed on a cache miss.

    Entries are never evicted, since the first words seen include all the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]) -> None:
        self._tokenizer = tokenizer
        self._merge = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        latin_match = _LATIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not latin_match or len(word) > _MAX_CACHED_WORD_LENGTH:
            ids = text_ids(self._tokenizer, word)
        elif punctuation_len := len(latin_match[2]):
            ids = self[word[:-punctuation_len]] + self[word[-punctuation_len:]]
        else:
            ids = array("I", self._merge(latin_match[1].lower() + " ")).tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def text_ids(self, text: bytes) -> bytes:
        """Tokenise ``text`` word by word into packed token ids."""
        return b"".join(map(self.__getitem__, text.split()))
