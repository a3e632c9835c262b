"""A character 4-gram language model of word spelling, trained on a whole corpus.

The alphabet consists of a to z with accents stripped, one symbol for all other letters, and a word boundary symbol.
This limits the model to 28^4 counts regardless of corpus size.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import slice_texts
from millrace.llm.words import TokenizedTexts, to_code_points

NGRAM_ORDER = 4
BOUNDARY, OTHER_LETTER = 0, 27
NUM_SYMBOLS = 28
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Train only on alphabetic words, optionally surrounded by common punctuation.
_PLAIN_WORD_PATTERN = r"^[\"'(¿¡«]*(?P<word>\pL+)[\"').,;:!?»]*$"


def symbol_of(char: str) -> int:
    """Return the symbol id of a character; non-letters map to `BOUNDARY`."""
    if not char.isalpha():
        return BOUNDARY
    base_char = unicodedata.normalize("NFKD", char).lower()[0]
    return ord(base_char) - ord("a") + 1 if "a" <= base_char <= "z" else OTHER_LETTER


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map an array of code points to symbol ids; the vectorised form of `symbol_of`."""
    lookup = np.bincount(code_points)
    lookup[lookup > 0] = [
        symbol_of(chr(code_point)) for code_point in np.flatnonzero(lookup)
    ]
    return lookup[code_points]


@dataclass(frozen=True)
class CharModel:
    """Character model stored as `log_probability[context, symbol]`.

    A context is the three preceding symbols encoded as a base-`NUM_SYMBOLS` integer. Each word starts in context 0.
    """

    log_probability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the model on 4-gram counts, pre-aggregated per partition. Empty input gives a uniform distribution."""
        partial_counts = docs.select("text").mapInArrow(
            _count_ngrams, "gram bigint, count double"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("count")).toArrow()
        counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(
            np.log(_witten_bell_smooth(counts.reshape((NUM_SYMBOLS,) * NGRAM_ORDER)))
            .reshape(NUM_CONTEXTS, NUM_SYMBOLS)
            .astype(np.float32)
        )


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: weight the lower-order model by each context's number of distinct continuations."""
    lower_order_probs = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / NUM_SYMBOLS
    )
    num_distinct = np.maximum(1, np.count_nonzero(counts, axis=-1, keepdims=True))
    return (counts + num_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER)
    padding = " " * (NGRAM_ORDER - 1)
    for texts in (
        batch[0][chunk] for batch in batches for chunk in slice_texts(batch[0])
    ):
        tokenized = TokenizedTexts.split(texts)
        matches = pc.extract_regex(tokenized.vocabulary, _PLAIN_WORD_PATTERN)
        word_counts = np.bincount(tokenized.ids)[
            matches.is_valid().to_numpy(zero_copy_only=False)
        ]
        words = matches.drop_null().field("word")
        code_points = to_code_points(
            padding + "".join(words.to_numpy(zero_copy_only=False) + padding)
        )
        ngrams = np.convolve(
            encode_symbols(code_points), NUM_SYMBOLS ** np.arange(NGRAM_ORDER)
        )[len(padding) : len(code_points)]
        weights = np.repeat(
            word_counts, pc.utf8_length(words).to_numpy() + len(padding)
        )
        counts += np.bincount(ngrams, weights, len(counts))
    # Discard n-grams that end in two consecutive boundaries, as they come from padding.
    counts[:: NUM_SYMBOLS**2] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})
