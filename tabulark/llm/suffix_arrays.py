"""Word-level suffix array for one document shard, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tabulark.llm.words import Words

_UNKNOWN = -1


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words occur in the shard, with their rank ranges."""

    length: int
    suffixes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """Sorted suffixes of a shard's texts. Matches never cross a text boundary.

    Attributes:
        first_words: Index of the first word of the suffix at each rank.
    """

    def __init__(self, words: Words) -> None:
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        text_indices = np.arange(len(words.counts))
        # Terminate each text with a unique sentinel symbol.
        self._symbols = np.insert(
            encoded.indices.to_numpy().astype(np.int64),
            words.bounds[1:],
            len(self._vocabulary) + text_indices,
        )
        self._order = sort_suffixes(self._symbols)
        self.first_words = (
            self._order - np.repeat(text_indices, words.counts + 1)[self._order]
        )

    def search(self, queries: Words) -> Iterator[SuffixMatches]:
        """Binary-search all query suffixes, extending the matched prefix by one word per step.

        The last result that contains a suffix gives its longest exact match.
        """
        word_ids = (
            pc.index_in(queries.to_arrow(), self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        text_ends = np.repeat(queries.bounds[1:], queries.counts)
        suffixes = np.flatnonzero(word_ids != _UNKNOWN)
        lows = np.zeros_like(suffixes)
        highs = np.full_like(suffixes, len(self._order))
        for depth in count():
            targets = word_ids[suffixes + depth]
            lows = self._first_at_least(targets, depth, lows, highs)
            highs = self._first_at_least(targets + 1, depth, lows, highs)
            matched = lows < highs
            if not matched.any():
                return
            yield SuffixMatches(
                depth + 1, suffixes[matched], lows[matched], highs[matched]
            )
            can_extend = matched & (suffixes + depth + 1 < text_ends[suffixes])
            suffixes = suffixes[can_extend]
            lows = lows[can_extend]
            highs = highs[can_extend]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return each target's lower bound in its rank range, comparing symbols at ``depth``."""
        lows, highs = lows.copy(), highs.copy()
        active_ranges = np.flatnonzero(lows < highs)
        while len(active_ranges):
            midpoints = (lows[active_ranges] + highs[active_ranges]) >> 1
            below_target = (
                self._symbols[self._order[midpoints] + depth] < targets[active_ranges]
            )
            lows[active_ranges[below_target]] = midpoints[below_target] + 1
            highs[active_ranges[~below_target]] = midpoints[~below_target]
            active_ranges = active_ranges[lows[active_ranges] < highs[active_ranges]]
        return lows


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Tied suffixes use the position of the first suffix in their group as their rank. Each
    iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied_positions = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = symbols * (symbols.max(initial=0) + 1) + np.roll(symbols, -1)
    depth = 2
    while len(tied_positions):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied_positions][key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied_positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_positions * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_positions = tied_positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return order
