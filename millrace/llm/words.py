"""Vectorized word tokenization with ASCII lowercasing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import counts_to_offsets, expand_ranges

# Word separator sets: whitespace, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays.

    Attributes:
        vocabulary: the distinct words.
        ids: each word's index in `vocabulary`.
        offsets: each text's start index in `ids`, followed by the total word count.
        starts, ends: each word's byte offsets in the concatenated texts, with one space appended to every text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Tokenize texts on the given ASCII separator bytes. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = counts_to_offsets(pc.binary_length(padded).to_numpy())
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = (
            padded.buffers()[2][: text_starts[-1]]
            .to_pybytes()
            .translate(translation_table)
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(
            data.translate(None, b" ")
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_starts),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        return expand_ranges(np.zeros_like(self.counts), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def left_in_text(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))


def ngram_hashes(
    word_hashes: np.ndarray, remaining_words: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, truncated at the end of its text.

    Uses a polynomial rolling hash modulo 2^64, so each hash is a difference of prefix sums, regardless of width.
    """
    num_words = len(word_hashes)
    inverse = pow(int(HASH_MULTIPLIER), -1, 2**64)
    powers, inverse_powers = (
        np.full(num_words, base, np.uint64).cumprod()
        for base in (HASH_MULTIPLIER, inverse)
    )
    prefix_sums = np.insert((word_hashes * powers).cumsum(), 0, 0)
    ends = np.arange(num_words) + np.minimum(remaining_words, width)
    return ((prefix_sums[ends] - prefix_sums[:-1]) * inverse_powers).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
