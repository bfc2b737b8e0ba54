"""Sequence packing that fills one window at a time with the chunks that minimise unused space.

This is the minimum bin slack heuristic of Gupta and Ho (1999), with the longest chunk placed first
as in Fleszar and Hindi (2002). Filling the rest of a window is a subset-sum problem over the
remaining chunk lengths, solved exactly with a bitset.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

ID_BYTES = 4
POOL_WINDOWS = 256

# Memory overhead of buffering a chunk, excluding its token ids, measured in tokens.
_PIECE_OVERHEAD = 64


class DocumentChunk(NamedTuple):
    """Packed token ``ids`` starting at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> DocumentChunk:
        """Return a slice of up to ``length`` tokens, starting at ``offset``."""
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return self._replace(start=self.start + offset, ids=ids)


def find_best_fill(
    length_counts: Iterable[tuple[int, int]], free_space: int
) -> Counter[int]:
    """Return how many chunks of each length fill ``free_space`` with the least slack.

    ``length_counts`` holds the available (length, count) pairs. Ties favour earlier lengths.
    """
    # Bit s is set if some subset of the groups seen so far leaves a slack of s.
    slack_bits, groups = 1 << free_space, []
    for length, count in length_counts:
        # Binary splitting: groups of 1, 2, 4, ... copies can sum to any count.
        remaining = min(count, free_space // length)
        copies = 1
        while remaining:
            groups.append((slack_bits, length, copies))
            slack_bits |= slack_bits >> length * copies
            remaining -= copies
            copies = min(2 * copies, remaining)
        if slack_bits & 1:
            break
    slack = (slack_bits & -slack_bits).bit_length() - 1
    selected = Counter()
    for prev_slack_bits, length, copies in reversed(groups):
        if not prev_slack_bits >> slack & 1:
            selected[length] += copies
            slack += length * copies
    return selected


def pack_windows(
    chunks: Iterable[DocumentChunk], capacity: int, max_slack: int
) -> Iterator[list[DocumentChunk]]:
    """Pack a stream of chunks into windows, buffering about ``POOL_WINDOWS`` windows at a time.

    A chunk is split only if it is longer than a window, or if no combination of whole chunks comes
    within ``max_slack`` of filling one. Only the last window can exceed ``max_slack``.
    """
    pool = _ChunkPool()
    for chunk in chunks:
        for offset in range(0, chunk.length, capacity):
            pool.add(chunk.part(offset, capacity))
            while pool.load > POOL_WINDOWS * capacity:
                yield pool.next_window(capacity, max_slack)
    while pool.load:
        yield pool.next_window(capacity, max_slack)


class _ChunkPool:
    """Buffer of pending chunks, indexed by length."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[DocumentChunk]] = {}
        self.lengths: list[int] = []
        self.load = 0

    def add(self, chunk: DocumentChunk) -> None:
        if chunk.length not in self.waiting:
            insort(self.lengths, chunk.length)
        self.waiting.setdefault(chunk.length, []).append(chunk)
        self.load += chunk.length + _PIECE_OVERHEAD

    def take(self, length: int) -> DocumentChunk:
        chunk = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length], self.lengths[bisect_left(self.lengths, length)]
        self.load -= length + _PIECE_OVERHEAD
        return chunk

    def next_window(self, capacity: int, max_slack: int) -> list[DocumentChunk]:
        window = [self.take(self.lengths[-1])]
        free_space = capacity - window[0].length
        candidate_lengths = reversed(
            self.lengths[: bisect_right(self.lengths, free_space)]
        )
        length_counts = (
            (length, len(self.waiting[length])) for length in candidate_lengths
        )
        for length in find_best_fill(length_counts, free_space).elements():
            window.append(self.take(length))
            free_space -= length
        if free_space > max_slack and self.lengths:
            # Every pending chunk is longer than the free space, or it would have been selected.
            chunk_to_split = self.take(self.lengths[-1])
            window.append(chunk_to_split.part(0, free_space))
            self.add(chunk_to_split.part(free_space, chunk_to_split.length))
        return window
