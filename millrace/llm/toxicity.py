"""Toxicity scoring for deobfuscated text.

A few words can make a text toxic regardless of its length, so the score is based on its top-scoring words. A cue is
a word or word stem, scored by a lower confidence bound on the toxic rate among labelled texts that contain it.
Logistic regression maps a text's top word scores to a probability. It is trained on leave-one-out scores, which
exclude each text's own label, so it is calibrated for unseen texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from millrace.execution import settle, ensure_min_partitions
from millrace.llm.batches import (
    to_list_array,
    expand_ranges,
    batched_text_udf,
    slice_texts,
)
from millrace.llm.char_model import CharModel
from millrace.llm.deobfuscation import deobfuscate, restore_texts
from millrace.llm.tables import bounded_sample, with_struct_fields
from millrace.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from millrace.operators.joins import broadcast_if_small

MAX_TRAINING_DOCS = 20_000
THRESHOLD = 0.7

# Prefix lengths used as stems. Each word gets a trailing space, so a stem longer than the word matches it exactly.
STEM_LENGTHS = (4, 5, 6, 7, 8, 10, 64)
TOP_K_WORDS = 3

# The effective text length saturates at this many words, so that padding cannot mask toxic content.
LENGTH_SCALE = 1000

_NUM_FEATURES = TOP_K_WORDS + 1
_CONFIDENCE_Z_SCORE = 2.0
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class Lexicon:
    """Cues with their document frequencies among all labelled texts and among toxic texts."""

    cues: pa.Array
    texts: np.ndarray
    toxic: np.ndarray

    def evidence(
        self, restored_texts: pa.Array, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the feature matrix: each text's top word scores and its negative log effective length.

        Pass `labels` for training texts to get leave-one-out scores. Length is a feature because a weak cue is more
        informative in a short text, where it is less likely to occur by chance.
        """
        words = TokenizedTexts.split(restored_texts, NON_ALPHANUMERIC)
        cue_ids = (
            pc.index_in(_extract_stems(words), self.cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS), -1)
        )
        has_cue = (cue_ids >= 0).any(axis=0)[words.ids]
        text_idx = words.places()[0][has_cue]
        word_ids = words.ids[has_cue]
        # Score each word three ways: leaving out one non-toxic text, one toxic text, or nothing.
        holdout_counts = (1, 0), (1, 1), (0, 0)
        cue_scores = np.array(
            [
                np.append(
                    _wilson_lower_bound(self.toxic - n_toxic, self.texts - n_texts), 0
                )
                for n_texts, n_toxic in holdout_counts
            ]
        )
        word_scores = cue_scores[:, cue_ids].max(axis=1)[
            2 if labels is None else labels[text_idx], word_ids
        ]

        sort_idx = np.lexsort((-word_scores, text_idx))
        _, rank = expand_ranges(
            np.zeros(len(restored_texts), np.int64),
            np.bincount(text_idx, minlength=len(restored_texts)),
        )
        is_top_k = rank < TOP_K_WORDS
        top_scores = np.zeros((len(restored_texts), TOP_K_WORDS))
        top_scores[text_idx[is_top_k], rank[is_top_k]] = word_scores[sort_idx][is_top_k]
        return np.column_stack(
            [top_scores, -np.log1p(words.counts / (1 + words.counts / LENGTH_SCALE))]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: the character model, the lexicon and the logistic regression parameters."""

    spelling: CharModel
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit the character model on all of `docs_df` and the classifier on at most `max_training_docs` labelled documents.

    `labels_df` has `doc_id` and `toxic` (0 or 1). Other label values and null ids are ignored, and a document with
    conflicting labels is treated as toxic. Duplicate rows count once. If either class has no examples, every text is
    scored with the smoothed toxic rate.
    """
    char_model = CharModel.fit(docs_df)
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels_df = broadcast_if_small(
        bounded_sample(doc_labels_df, ["doc_id"], max_training_docs), max_training_docs
    )
    labelled_df = ensure_min_partitions(
        settle(
            docs_df.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .select("text", "toxic")
            .distinct()
        )
    )
    examples_df = settle(
        labelled_df.select(deobfuscate("text", char_model).alias("restored"), "toxic")
    )

    n_total, n_toxic = examples_df.agg(count("*"), count_if(col("toxic") == 1)).first()
    lexicon = _fit_lexicon(examples_df, n_toxic / max(n_total, 1))
    if n_toxic in (0, n_total) or not len(lexicon.cues):
        return ToxicityModel(
            char_model,
            lexicon,
            np.zeros(_NUM_FEATURES),
            np.log((n_toxic + 1) / (n_total - n_toxic + 1)),
        )
    features_df = examples_df.mapInArrow(
        partial(_extract_training_features, lexicon=lexicon),
        "evidence array<double>, label int",
    )
    lower_bounds = Matrices.dense(1, _NUM_FEATURES, [0.0] * _NUM_FEATURES)
    regression = LogisticRegression(
        regParam=_L2_PENALTY, maxIter=50, lowerBoundsOnCoefficients=lower_bounds
    )
    train_df = settle(
        features_df.select(
            array_to_vector("evidence").alias("features"), "label"
        ).repartition(2)
    )
    lr_model = regression.fit(train_df)
    return ToxicityModel(
        char_model, lexicon, lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    The score depends only on the row's full `text`. Null and empty texts are scored as texts without cues.
    Each text is decoded in one piece, which requires a few dozen times its size in worker memory.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        logits = (
            model.lexicon.evidence(restore_texts(texts, model.spelling)) @ model.weights
            + model.intercept
        )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    scored_df = with_struct_fields(
        docs_df, struct(batched_text_udf(score_batch, "double")("text").alias("score"))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_lexicon(examples_df: DataFrame, toxic_rate: float) -> Lexicon:
    """Collect the cues that occur in at least two toxic texts of the bounded sample and more than double the odds."""
    partial_counts_df = examples_df.mapInArrow(
        _count_cues, "cue string, texts bigint, toxic bigint"
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_toxic = col("toxic")
    n_non_toxic = col("texts") - col("toxic")
    predictive_cues_df = counts_df.filter(
        (n_toxic >= 2) & (n_toxic * (1 - toxic_rate) > 2 * toxic_rate * n_non_toxic)
    )
    cue_table = predictive_cues_df.toArrow().sort_by("cue")
    cues = cue_table["cue"].cast(pa.large_string()).combine_chunks()
    return Lexicon(cues, cue_table["texts"].to_numpy(), cue_table["toxic"].to_numpy())


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["restored"])
    ):
        words = TokenizedTexts.split(examples["restored"], NON_ALPHANUMERIC)
        stems = _extract_stems(words).dictionary_encode()
        text_idx, word_ids = _distinct_pairs(words.places()[0], words.ids)
        text_idx, cue_ids = _distinct_pairs(
            text_idx,
            stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)[:, word_ids],
        )
        is_toxic = examples["toxic"].to_numpy()[text_idx] == 1
        text_counts, toxic_counts = (
            np.bincount(ids, minlength=len(stems.dictionary))
            for ids in (cue_ids, cue_ids[is_toxic])
        )
        yield pa.record_batch(
            {
                "cue": stems.dictionary.cast(pa.string()),
                "texts": text_counts,
                "toxic": toxic_counts,
            }
        )


def _extract_training_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["restored"])
    ):
        features = lexicon.evidence(examples["restored"], examples["toxic"].to_numpy())
        feature_lists = to_list_array(
            np.full(len(features), _NUM_FEATURES), features.ravel()
        )
        yield pa.record_batch({"evidence": feature_lists, "label": examples["toxic"]})


def _extract_stems(words: TokenizedTexts) -> pa.Array:
    """Return the stems of every vocabulary word, concatenated in `STEM_LENGTHS` order."""
    padded_words = pc.binary_join_element_wise(
        words.vocabulary, *pa.array(["", " "], pa.large_string())
    )
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in STEM_LENGTHS]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second, axis=None)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval, which is 0 when there are no successes."""
    z = _CONFIDENCE_Z_SCORE
    adjusted_std = np.sqrt(
        np.maximum(0, successes * (trials - successes)) / np.maximum(trials, 1)
        + z * z / 4
    )
    return (successes + z * z / 2 - z * adjusted_std) / (trials + z * z)
