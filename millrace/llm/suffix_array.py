"""A word-level suffix array over one shard of texts, with vectorised search for many query suffixes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow.compute as pc

from millrace.llm.words import TokenizedTexts

# Query sentinel for out-of-vocabulary words and the end of a text. It never matches.
NO_WORD = -1


class MatchRanges(NamedTuple):
    """The query suffixes whose first `length` words occur in the shard, and their ranges in the suffix array."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """A generalised suffix array. Each text ends with a unique terminator, so matches never cross text boundaries."""

    words: TokenizedTexts
    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: TokenizedTexts) -> Self:
        """Build a suffix array from tokenized texts."""
        terminators = len(words.vocabulary) + np.arange(len(words.counts))
        symbols = np.insert(words.ids, words.offsets[1:], terminators)
        return cls(words, symbols, sort_suffixes(symbols))

    def translate(self, query: TokenizedTexts) -> np.ndarray:
        """Encode query texts with this shard's vocabulary, appending `NO_WORD` to each text."""
        vocab_mapping = (
            pc.index_in(query.vocabulary, self.words.vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        return np.insert(vocab_mapping[query.ids], query.offsets[1:], NO_WORD)

    def search(self, query: np.ndarray) -> Iterator[MatchRanges]:
        """Binary-search every suffix of a translated query, narrowing its range word by word until it is empty."""
        suffixes, length = np.flatnonzero(query != NO_WORD), 1
        first_symbols = self.symbols[self.order]
        low, high = (
            np.searchsorted(first_symbols, query[suffixes], side)
            for side in ("left", "right")
        )
        while len(suffixes):
            yield MatchRanges(length, suffixes, low, high)
            targets = query[suffixes + length]
            low = self._first_not_below(targets, length, low, high)
            high = self._first_not_below(targets + 1, length, low, high)
            has_match = low < high
            suffixes, low, high, length = (
                suffixes[has_match],
                low[has_match],
                high[has_match],
                length + 1,
            )

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def locate_positions(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert positions in the concatenated texts (including terminators) to text indices and word offsets."""
    starts = words.offsets + np.arange(len(words.offsets))
    text_idx = np.searchsorted(starts, positions, "right") - 1
    return text_idx, positions - starts[text_idx]


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied suffixes in each pass. The last symbol must be unique."""
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    depth = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_idx]
        is_group_start = np.diff(keys[sort_idx], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2
    return order
