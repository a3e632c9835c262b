"""Edited copies of passages and a brute-force reference for fuzzy matching."""

from collections.abc import Sequence
from random import Random

import numpy as np

from tests.llm.corpus import random_words


def make_edited_pairs(
    count: int, min_words: int = 50, max_words: int = 100
) -> list[tuple[list[str], list[str]]]:
    """Generate passages of `min_words` to `max_words` words, each with a copy that has 5%, 10%, 15% or 20% edited."""
    # The passages and their corrupted copies are synthetic test data.
    rng, pairs = Random(7), []
    for i in range(count):
        source = random_words(rng.randint(min_words, max_words), 50_000 + i)
        edited = list(source)
        for position in sorted(
            rng.sample(range(len(source)), len(source) * (1 + i % 4) // 20),
            reverse=True,
        ):
            new_word = f"other{i}x{position}"
            edited[position : position + 1] = rng.choice(
                [[new_word], [new_word], [], [new_word, source[position]]]
            )
        pairs.append((source, edited))
    return pairs


def edit_distance_matrix(words: Sequence, source: Sequence) -> list[np.ndarray]:
    """Return the edit distance between every prefix of `words` and every prefix of `source`."""
    offsets = np.arange(len(source) + 1)
    source_words = np.array(source)
    rows = [offsets]
    for word in words:
        row = np.append(
            len(rows),
            np.minimum(rows[-1][1:] + 1, rows[-1][:-1] + (source_words != word)),
        )
        rows.append(np.minimum.accumulate(row - offsets) + offsets)
    return rows


def fuzzy_match_positions(words: list[str], source: list[str]) -> set[int]:
    """Return the positions in spans of 50+ words with at most 20% edits and four exactly matching words at each end."""
    anchors = [
        (start, source_start)
        for start in range(len(words) - 3)
        for source_start in range(len(source) - 3)
        if words[start : start + 4] == source[source_start : source_start + 4]
    ]
    positions = set()
    for start, source_start in (
        anchor for anchor in anchors if anchor[0] + 50 <= len(words)
    ):
        distances = edit_distance_matrix(words[start:], source[source_start:])
        for length, source_length in (
            (last + 4 - start, source_last + 4 - source_start)
            for last, source_last in anchors
        ):
            if (
                length >= 50
                and source_length > 0
                and 5 * distances[length][source_length] <= length
            ):
                positions.update(range(start, start + length))
    return positions
