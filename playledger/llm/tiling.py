"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from playledger.llm.texts import alphanumeric_words

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


class Tile(NamedTuple):
    """A contiguous span of words that occurs in both an item and a text."""

    item_start: int
    text_start: int
    length: int


def hash_words(text: str) -> np.ndarray:
    """Return a case-insensitive 64-bit hash of each alphanumeric token."""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
    words = alphanumeric_words(text.encode())
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


class RollingHashes:
    """Karp-Rabin hashes modulo 2 ** 64 over a sequence's sliding windows, for any window length."""

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(words), _INVERSE_HASH_BASE, np.uint64)
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.view(np.uint64) * powers, out=self._sums[1:])

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every window of `length` words, indexed by start offset."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return (window_sums * self._inverse_powers[: len(window_sums)]).view(np.int64)


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked words and return the resulting tiles.

    Ties are broken by earliest position in the item, then in the text. Each match length is found
    by binary search, so repetitive sequences cost no more than others.
    """
    item_seq = _TilingSequence(item)
    text_seq = _TilingSequence(text)
    tiles: list[Tile] = []
    max_length = min(len(item), len(text))
    while (
        max_length := _longest_match_length(item_seq, text_seq, min_length, max_length)
    ) >= min_length:
        tiles += _mark_matches(item_seq, text_seq, max_length)
        max_length -= 1
    return tiles


class _TilingSequence(RollingHashes):
    """A hashed sequence that tracks which words are already covered by a tile."""

    def __init__(self, words: np.ndarray):
        super().__init__(words)
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked words."""
        cumulative_marked = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts, self.of_length(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        # Tiles are at least as long as the window, so any overlap must cover one of its endpoints.
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    item: _TilingSequence, text: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Find the largest length up to `max_length` at which unmarked windows share a hash.

    Returns a value below `min_length` if there is no match.
    """
    best_length = min_length - 1
    while best_length < max_length:
        length = (best_length + max_length + 1) // 2
        item_hashes = set(item.free_windows(length)[1].tolist())
        if item_hashes.isdisjoint(text.free_windows(length)[1].tolist()):
            max_length = length - 1
        else:
            best_length = length
    return best_length


def _mark_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    """Pair and mark unmarked windows of `length`, comparing words to rule out hash collisions."""
    text_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(*map(np.ndarray.tolist, text.free_windows(length))):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(*map(np.ndarray.tolist, item.free_windows(length))):
        candidates = text_starts_by_hash.get(window_hash)
        if not candidates or not item.is_free(start, length):
            continue
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        words = item.words[start : start + length]
        for text_start in candidates:
            if (
                text.is_free(text_start, length)
                and (words == text.words[text_start : text_start + length]).all()
            ):
                item.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
