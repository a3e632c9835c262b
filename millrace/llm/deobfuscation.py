"""Text deobfuscation with a noisy-channel model.

Each observed character has several candidate decodings: itself, a letter it substitutes for, or a deletion if it is
padding or a repeat. The candidates form a lattice, and Viterbi decoding finds the path that maximizes the product of
the character model and channel probabilities. Spaces can be deleted too, since they may have been inserted into a word.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from millrace.llm.batches import (
    slice_by_size,
    to_list_array,
    counts_to_offsets,
    batched_text_udf,
)
from millrace.llm.char_model import (
    BOUNDARY,
    NUM_CONTEXTS,
    NGRAM_ORDER,
    NUM_SYMBOLS,
    CharModel,
    symbol_of,
    encode_symbols,
)
from millrace.llm.words import TokenizedTexts, to_code_points

# Maps each leetspeak character to the letters it can replace. An asterisk masks a vowel.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Characters inserted between the letters of a word to obfuscate it.
PADDING_CHARS = " *,-./_|~·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs, as negative log probabilities. A digit or symbol inside a word is rarely literal, and a doubled
# letter is far more likely to be correct spelling than a tripled one.
SUBSTITUTION_COST = 2.0
LITERAL_COST = 6.0
PADDING_COST = 0.5
DOUBLED_CHAR_COST = 10.0
ELONGATION_COST = 0.2

# Spaces between single characters are usually padding, so a word boundary is penalized. Other word splits are rare.
WORD_END_COST = 1.2
SPLIT_COST = 6.0

# Characters per Viterbi batch. Most have two or three states, but one in a run of symbols can have hundreds.
_SEARCH_BATCH_CHARS = 20_000

# Sentinel for a space that may have been inserted into a word. Tokens contain no whitespace, so it cannot collide.
_SPLIT_MARKER = "\t"

_MIN_SPACED_LETTERS = 3
_CHAR_FEATURE_DIMS = (0x110000, 4, 2, 2, 2)
_SINGLE_CHAR_PATTERN = r"^[\"'(]?[\pL\pN!$+@|][\"').,;:!?]*$"


def deobfuscate(text: Column | str, model: CharModel) -> Column:
    """Return the most likely original text, lowercased and with whitespace normalized. Null becomes an empty string."""
    return batched_text_udf(partial(restore_texts, model=model), "string")(text)


def restore_texts(texts: pa.Array, model: CharModel) -> pa.Array:
    """Deobfuscate a batch of texts, decoding each distinct word once."""
    words = TokenizedTexts.split(pc.utf8_lower(texts))
    spans, ids, counts = _merge_split_words(words, model)
    decoded_spans = pa.array(decode_spans(spans, model), pa.string())
    return pc.binary_join(to_list_array(counts, decoded_spans.take(ids)), " ")


def _merge_split_words(
    words: TokenizedTexts, model: CharModel
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Merge each run of single characters, or of words that score higher when joined, into one span.

    Returns the span vocabulary, the sequence of span IDs, and the number of spans per text.
    """
    spans = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    ids = words.ids.copy()
    is_single_char = pc.match_substring_regex(
        words.vocabulary, _SINGLE_CHAR_PATTERN
    ).to_numpy(zero_copy_only=False)[ids]
    has_next = words.left_in_text()[:-1] > 1
    keep_mask = np.ones(len(ids), bool)

    def merge_runs(joins_next: np.ndarray, min_words: int, separator: str) -> None:
        runs = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
            -1, 2
        )
        for first, last in runs[runs[:, 1] - runs[:, 0] + 1 >= min_words].tolist():
            spans.append(
                separator.join(spans[word_id] for word_id in ids[first : last + 1])
            )
            ids[first] = len(spans) - 1
            keep_mask[first + 1 : last + 1] = has_next[max(first - 1, 0) : last + 1] = (
                False
            )

    is_likely_split = _space_removal_gains(spans, ids, model) > SPLIT_COST
    merge_runs(
        is_single_char[:-1] & is_single_char[1:] & has_next, _MIN_SPACED_LETTERS, " "
    )
    merge_runs(is_likely_split & has_next, 2, _SPLIT_MARKER)
    return spans, ids[keep_mask], np.diff(counts_to_offsets(keep_mask)[words.offsets])


def _space_removal_gains(
    vocabulary: list[str], ids: np.ndarray, model: CharModel
) -> np.ndarray:
    """Return the log-probability gain from removing each space. Only letters within the n-gram context are affected."""
    symbols = np.append(encode_symbols(to_code_points("".join(vocabulary))), BOUNDARY)
    offsets = counts_to_offsets(np.fromiter(map(len, vocabulary), np.int64))
    prefixes = [
        symbols[np.where(offsets[:-1] + step < offsets[1:], offsets[:-1] + step, -1)]
        for step in range(NGRAM_ORDER - 1)
    ]
    suffix_positions = (offsets[1:] - step for step in range(NGRAM_ORDER - 1, 0, -1))
    suffixes = [
        symbols[np.where(position >= offsets[:-1], position, -1)]
        for position in suffix_positions
    ]

    def score_symbols(
        context: np.ndarray, columns: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(len(context), np.float32)
        for column in columns:
            context, log_prob = _advance_context(context, column, model)
            total += log_prob
        return context, total

    initial_context = np.zeros(len(vocabulary), np.int64)
    (last_context, _), (_, prefix_log_prob) = score_symbols(
        initial_context, suffixes
    ), score_symbols(initial_context, prefixes)
    boundary_log_prob = np.where(
        last_context > 0, model.log_probability[last_context, BOUNDARY], np.inf
    )
    gains = (
        -boundary_log_prob[ids[:-1]]
        - np.where(prefixes[0] != BOUNDARY, prefix_log_prob, np.inf)[ids[1:]]
    )
    # The joined letters have a negative log probability, so these gains are upper bounds and can be pruned early.
    candidates = np.flatnonzero(gains > SPLIT_COST)
    gains[candidates] += score_symbols(
        last_context[ids[candidates]],
        (column[ids[candidates + 1]] for column in prefixes),
    )[1]
    return gains


def decode_spans(spans: list[str], model: CharModel) -> list[str]:
    """Return the most likely decoding of each span, regardless of its length.

    After a full n-gram context of unambiguous characters, all paths converge to the same state. Spans are split only
    at those points, so the segments can be decoded in parallel without losing context.
    """
    code_points = to_code_points("".join(spans))
    offsets = counts_to_offsets(np.fromiter(map(len, spans), np.int64))
    char_classes, candidates = _build_lattice(code_points, offsets)
    ambiguous_positions = np.flatnonzero(
        np.isfinite(candidates["cost"]).sum(axis=1)[char_classes] > 1
    )
    span_ids = np.searchsorted(offsets, ambiguous_positions, "right") - 1
    is_segment_start = (np.diff(ambiguous_positions, prepend=0) >= NGRAM_ORDER) | (
        np.diff(span_ids, prepend=-1) != 0
    )
    is_segment_end = np.roll(is_segment_start, -1)
    ambiguous_spans = np.unique(span_ids)
    starts = np.maximum(
        ambiguous_positions[is_segment_start] - (NGRAM_ORDER - 1),
        offsets[span_ids[is_segment_start]],
    )
    lengths = (
        np.minimum(
            ambiguous_positions[is_segment_end] + NGRAM_ORDER,
            offsets[span_ids[is_segment_end] + 1],
        )
        - starts
    )
    decoded = code_points.astype(np.int32)
    for chunk in slice_by_size(lengths, _SEARCH_BATCH_CHARS):
        positions, best_candidates = _viterbi(
            char_classes, candidates, starts[chunk], lengths[chunk], model
        )
        decoded[positions] = candidates["point"][
            char_classes[positions], best_candidates
        ]

    text = decoded[decoded >= 0].tobytes().decode("utf-32-le")
    text_offsets = counts_to_offsets(decoded >= 0)[offsets]
    decoded_spans = list(spans)
    for span_id, start, end in np.stack(
        [
            ambiguous_spans,
            text_offsets[ambiguous_spans],
            text_offsets[ambiguous_spans + 1],
        ],
        axis=1,
    ).tolist():
        decoded_spans[span_id] = text[start:end]
    return decoded_spans


def _build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Classify characters by code point and context; return each character's class and each class's candidates."""
    span_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_letter = encode_symbols(code_points) != BOUNDARY
    cum_letters = counts_to_offsets(is_letter)
    is_repeat = (np.diff(code_points, prepend=0) == 0) & (
        np.diff(span_ids, prepend=-1) == 0
    )
    run_ids = np.cumsum(~is_repeat)
    features = (
        code_points,
        np.where(is_repeat, np.minimum(3, np.bincount(run_ids)[run_ids]), 1),
        is_letter | (cum_letters[:-1] > cum_letters[offsets[span_ids]]),
        is_letter | (cum_letters[1:] < cum_letters[offsets[span_ids + 1]]),
        ~is_letter & (np.diff(span_ids, append=-1) != 0),
    )
    encoded = pa.array(
        np.ravel_multi_index(features, _CHAR_FEATURE_DIMS)
    ).dictionary_encode()
    candidates = np.zeros(
        (len(encoded.dictionary), 8),
        [("point", np.int32), ("symbol", np.int32), ("cost", np.float32)],
    )
    candidates["cost"] = np.inf
    for char_class, flat_index in enumerate(encoded.dictionary.to_pylist()):
        class_candidates = _char_candidates(
            *np.unravel_index(flat_index, _CHAR_FEATURE_DIMS)
        )
        candidates[char_class, : len(class_candidates)] = class_candidates
    return encoded.indices.to_numpy(), candidates


def _char_candidates(
    code_point: int,
    run_length: int,
    after_letter: bool,
    before_letter: bool,
    is_last: bool,
) -> list[tuple[int, int, float]]:
    """Return a character's candidate decodings as `(code point, symbol, cost)` tuples, where -1 marks a deletion.

    `run_length` is 1 unless the character repeats the previous one. Spans without letters, such as numbers, and
    punctuation in its usual position are only decoded literally.
    """
    character = chr(code_point)
    near_letters = after_letter or before_letter
    if character == _SPLIT_MARKER:
        return [(ord(" "), BOUNDARY, 0.0), (-1, -1, SPLIT_COST)]
    is_out_of_place = {
        "!": before_letter,
        "(": after_letter,
        "*": after_letter and before_letter,
    }
    is_leet_candidate = character in LEET_SUBSTITUTIONS and is_out_of_place.get(
        character, near_letters
    )
    costs = {character: LITERAL_COST if is_leet_candidate and run_length == 1 else 0.0}
    if is_leet_candidate:
        costs |= dict.fromkeys(LEET_SUBSTITUTIONS[character], SUBSTITUTION_COST)
    if run_length > 1 and (character.isalpha() or is_leet_candidate):
        costs[""] = DOUBLED_CHAR_COST if run_length == 2 else ELONGATION_COST
    if character in PADDING_CHARS and near_letters and not is_last:
        costs |= {"": PADDING_COST} | ({" ": WORD_END_COST} if character == " " else {})
    return [
        (ord(text), symbol_of(text), cost) if text else (-1, -1, cost)
        for text, cost in costs.items()
    ]


def _viterbi(
    char_classes: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: CharModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode all segments in lockstep; return their character positions and the best candidate index for each.

    A state is a (segment, model context) pair. Only the highest-scoring path into each state is kept.
    """
    segment = np.arange(len(lengths))
    context = np.zeros(len(lengths), np.int64)
    score = np.zeros(len(lengths))
    backpointers, final_states = [], []
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[segment] > step)
        char_class = char_classes[starts[segment[active]] + step]
        parent, candidate_idx = np.nonzero(np.isfinite(candidates["cost"])[char_class])
        transitions = candidates[char_class[parent], candidate_idx]
        parent = active[parent]
        segment = segment[parent]
        context, log_prob = _advance_context(
            context[parent], transitions["symbol"], model
        )
        context, boundary_log_prob = _advance_context(
            context, np.where(lengths[segment] == step + 1, BOUNDARY, -1), model
        )
        score = score[parent] + log_prob + boundary_log_prob - transitions["cost"]

        state = segment * NUM_CONTEXTS + context
        order = np.lexsort((-score, state))
        best_idx = order[np.diff(state[order], prepend=-1) != 0]
        segment = segment[best_idx]
        context = context[best_idx]
        score = score[best_idx]
        backpointers.append(
            (starts[segment] + step, candidate_idx[best_idx], parent[best_idx])
        )
        final_states.append(np.flatnonzero(lengths[segment] == step + 1))

    states, best_paths = np.empty(0, np.int64), []
    for (position, candidate_idx, parent), end_states in zip(
        reversed(backpointers), reversed(final_states), strict=True
    ):
        states = np.concatenate([states, end_states])
        best_paths.append((position[states], candidate_idx[states]))
        states = parent[states]
    return tuple(np.hstack(best_paths))


def _advance_context(
    context: np.ndarray, symbol: np.ndarray, model: CharModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next context and the symbol's log probability. Deletions and repeated boundaries are no-ops."""
    is_noop = (symbol < 0) | ((symbol == BOUNDARY) & (context == 0))
    next_context = np.where(
        symbol == BOUNDARY, 0, (context * NUM_SYMBOLS + symbol) % NUM_CONTEXTS
    )
    return np.where(is_noop, context, next_context), np.where(
        is_noop, 0, model.log_probability[context, symbol]
    )
