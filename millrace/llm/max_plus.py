"""Viterbi decoding over a chain of transfer matrices, using a scan in the max-plus semiring."""

from collections.abc import Sequence

import numpy as np


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the best score from each entry state of `left` to each exit state of `right`, an associative product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the exit state of each matrix on the highest-scoring path that starts and ends in state 0.

    The up-sweep multiplies adjacent matrices pairwise, level by level. The down-sweep uses each product's known entry
    and exit states to recover the state between its two factors. Operations within a level are independent, and
    there are log2(n) levels.
    """
    if len(matrices) == 1:
        return [0]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    parent_exits = best_exit_states(
        [
            *(max_plus_product(left, right) for left, right in pairs),
            *matrices[2 * len(pairs) :],
        ]
    )
    exit_states, entry_state = [], 0
    for (left, right), exit_state in zip(pairs, parent_exits, strict=False):
        exit_states += [
            int(np.argmax(left[entry_state] + right[:, exit_state])),
            exit_state,
        ]
        entry_state = exit_state
    return exit_states + parent_exits[len(pairs) :]
