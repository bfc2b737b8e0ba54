"""A smoothed unigram language model, used as a baseline for other scores.

A text's tokens are its words followed by an end-of-text marker, represented by the empty word.
Tokens are identified by hash, and are counted and looked up in the same table and the same passes
as the contexts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyloom.llm.context_counts import WORD_BIT, approx_argsort

SMOOTHING = 0.5

_BYTE_PREFIX_MASKS = np.uint64([256**size - 1 for size in range(9)])


class WordSpans:
    """The byte spans of a text's words. Each ASCII whitespace byte ends one possibly empty word.

    ``lengths`` excludes the delimiter. No per-word Python objects are created.
    """

    def __init__(self, text: bytes) -> None:
        self.bytes = np.frombuffer(text + bytes(8), np.uint8)
        self.ends = np.flatnonzero(
            (self.bytes == ord(" ")) | (self.bytes - ord("\t") < 5)
        )
        self.bounds = np.append(0, self.ends + 1)
        self.lengths = self.ends - self.bounds[:-1]
        self.cells = _hash_words(self.bytes, self.bounds[:-1], self.lengths) | WORD_BIT

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Group words by hash and delimiter, and return a representative index and count per group.

        Each word is counted once, but in rare cases equal words are split across several groups.
        """
        keys = self.cells ^ self.bytes.take(self.ends)
        order = approx_argsort(keys)
        keys = keys.take(order)
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return order[group_starts], np.diff(group_starts, append=len(keys))

    def spelled(self, indices: np.ndarray) -> bytes:
        """Concatenate the words at ``indices``, each with its trailing delimiter."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.ends), buffers).take(
            indices
        )
        return words.buffers()[2][: words.total_values_length].to_pybytes()


@dataclass(frozen=True)
class UnigramStats:
    """The total (``tokens``) and ``distinct`` token counts of the training texts."""

    tokens: int
    distinct: int

    def measure(
        self, texts: Sequence[bytes], lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` per text.

        Additive smoothing adds ``SMOOTHING`` to the count of every known token and of a single
        out-of-vocabulary token.
        """
        # Two spaces end a text's last word and add its end marker, the only empty word counted.
        words = WordSpans(b"  ".join([*texts, b""]))
        end_markers = (
            words.bounds.searchsorted(np.cumsum([len(text) + 2 for text in texts])) - 1
        )
        is_token = words.lengths > 0
        is_token[end_markers] = True
        n_tokens = np.diff(is_token.cumsum()[end_markers], prepend=0)
        counts = lookup_counts(words.cells[is_token])
        starts = n_tokens.cumsum() - n_tokens
        smoothed_total = self.tokens + SMOOTHING * (self.distinct + 1)
        return {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts + SMOOTHING) / smoothed_total), starts
            ),
        }


def _hash_words(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each word's length and all its bytes, read in 8-byte chunks."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = _splitmix64_finalize(
        chunks[starts] & _BYTE_PREFIX_MASKS.take(np.minimum(lengths, 8))
    )
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = lengths[long_words] - 1 >> 3
    word_indices = long_words.repeat(tail_counts)
    tail_starts = tail_counts.cumsum() - tail_counts
    offsets = 8 * (
        np.arange(1, len(word_indices) + 1) - tail_starts.repeat(tail_counts)
    )
    tails = chunks[starts[word_indices] + offsets]
    tails &= _BYTE_PREFIX_MASKS.take(np.minimum(lengths[word_indices] - offsets, 8))
    hashes[long_words] += np.add.reduceat(
        _splitmix64_finalize(_splitmix64_finalize(tails) + offsets.view(np.uint64)),
        tail_starts,
    )
    return _splitmix64_finalize(hashes + lengths.view(np.uint64))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is a bijection with full avalanche."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
