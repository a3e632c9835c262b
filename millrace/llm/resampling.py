"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

1. Separators are collapsed to single spaces. An overlapping regex scan extracts the n-grams starting at each word, and
   each n-gram is hashed to a bucket with CRC-32. Texts are scanned once and never shuffled.
2. Bucket counts are aggregated over the corpus and the target, giving a target-to-corpus log-ratio for each bucket.
3. A document's weight is the mean log-ratio of its features. Adding Gumbel noise and taking the top-k scores samples
   without replacement.

Log-ratios, weights and scores are fixed-point integers (thousandths), so results do not depend on summation order.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from millrace.execution import settle
from millrace.llm.batches import (
    counts_to_offsets,
    to_struct_array,
    batched_text_udf,
    slice_texts,
)
from millrace.llm.tables import temp_column_name, with_struct_fields
from millrace.llm.words import NON_ALPHANUMERIC
from millrace.operators.ordering import with_row_numbers

FIXED_POINT_SCALE = 1000

# Capped because the log-ratio array has one entry per bucket and is shipped to every task.
MAX_BUCKETS = 1 << 24

_NORMALISATION_TABLE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
).lower()
_MULTI_SPACE_PATTERN = re.compile(b"  +")


@dataclass(frozen=True)
class FeatureSpace:
    """Word n-grams of length 1 to `max_words`, hashed into `buckets` buckets.

    Words are split on non-alphanumeric ASCII characters, and ASCII letters are lower-cased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets."
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The dtype used to pack bucket ids."""
        return np.min_scalar_type(self.buckets - 1)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_words` and `features`, the bucket ids of its n-grams packed as bytes."""
        pattern = regex.compile(self._pattern())
        word_counts = []
        packed_features = []
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            normalised = _MULTI_SPACE_PATTERN.sub(
                b" ", b" %b " % text.translate(_NORMALISATION_TABLE)
            )
            matches = pattern.finditer(normalised, overlapped=True, concurrent=False)
            ngrams = chain.from_iterable(map(regex.Match.groups, matches))
            hashes = np.fromiter(map(zlib.crc32, ngrams), np.uint32).reshape(
                -1, self.max_words
            )
            # Drop incomplete n-grams: near the end of a text, the longer groups match fewer than n words.
            valid_hashes = [
                hashes[: max(0, len(hashes) - n + 1), -n]
                for n in range(1, self.max_words + 1)
            ]
            word_counts.append(len(hashes))
            packed_features.append(
                (np.concatenate(valid_hashes) % self.buckets)
                .astype(self.bucket_type)
                .tobytes()
            )
        return to_struct_array(
            n_words=pa.array(word_counts, pa.int64()),
            features=pa.array(packed_features, pa.binary()),
        )

    def unpack(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack `features` into a flat array of bucket ids and the offset of each text within it."""
        packed_features = features.to_pylist()
        offsets = counts_to_offsets(
            [len(packed) // self.bucket_type.itemsize for packed in packed_features]
        )
        return np.frombuffer(b"".join(packed_features), self.bucket_type), offsets

    def _pattern(self) -> bytes:
        """Build a space-delimited regex of nested groups: the innermost matches one word, each outer group one more."""
        groups = b"([^ ]++)"
        for _ in range(1, self.max_words):
            groups = b"(%b(?: [^ ]++)?+)" % groups
        return b"(?<= )%b(?= )" % groups


@dataclass(frozen=True)
class SamplingConfig:
    """The percentage to sample from documents with at least `min_words` words, and the seed for the Gumbel noise."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7


DEFAULT_FEATURE_SPACE = FeatureSpace()
DEFAULT_SAMPLING_CONFIG = SamplingConfig()


def resample(
    docs: DataFrame,
    target: DataFrame,
    feature_space: FeatureSpace = DEFAULT_FEATURE_SPACE,
    draw: SamplingConfig = DEFAULT_SAMPLING_CONFIG,
) -> DataFrame:
    """Return the sampled documents, columns unchanged. Rows with the same `doc_id` are kept or dropped together."""
    ranked = sample_documents(importance_weights(docs, target, feature_space), draw)
    join_key = temp_column_name(docs, "drawn")
    sampled_ids = ranked.filter(col("rank").isNotNull()).select(
        col("doc_id").alias(join_key)
    )
    return docs.join(sampled_ids, col("doc_id") == col(join_key), "left_semi")


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    feature_space: FeatureSpace = DEFAULT_FEATURE_SPACE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features` and `weight`, the floored mean log-ratio of its features.

    Reads only `doc_id` and `text` from `docs`, and only `text` from `target`. Null and empty texts have no features and
    a weight of 0. Neither input is deduplicated. An empty target is treated as uniform over the buckets. Each text is
    scanned in one piece, which takes about five times its size in memory.
    """
    doc_features = settle(
        _extract_features(docs.select("doc_id", "text"), feature_space)
    )
    log_ratios = bucket_log_ratios(
        _bucket_counts(doc_features, feature_space),
        _bucket_counts(
            _extract_features(target.select("text"), feature_space), feature_space
        ),
    )

    def compute_weights(features: pa.Array) -> pa.Array:
        buckets, offsets = feature_space.unpack(features)
        counts = np.diff(offsets)
        totals = np.diff(counts_to_offsets(log_ratios[buckets])[offsets])
        return to_struct_array(
            n_features=counts, weight=totals // np.maximum(counts, 1)
        )

    return with_struct_fields(
        doc_features,
        batched_text_udf(compute_weights, "n_features bigint, weight bigint")(
            "features"
        ),
    ).drop("features")


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return the fixed-point log-ratio of target to corpus frequency for each bucket, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def sample_documents(
    weights: DataFrame, draw: SamplingConfig = DEFAULT_SAMPLING_CONFIG
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and a 1-based `rank` (null if not sampled) to the output of `importance_weights`.

    The noise is derived from a hash of `doc_id`, so it is deterministic across retries. Ties go to the smaller id, and
    duplicate rows get consecutive ranks. Rows with a null id have a null score and are excluded from sampling.
    """
    digest = sha2(concat(lit(f"{draw.seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = settle(
        weights.withColumn(
            "score", col("weight") + floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))
        )
    )
    is_eligible = col("score").isNotNull() & (col("n_words") >= draw.min_words)
    sample_size = scored.filter(is_eligible).count() * draw.percent // 100
    ranked = with_row_numbers(
        scored.filter(is_eligible), [desc("score"), "doc_id", "n_features"], "rank"
    )
    eligible_docs = ranked.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return eligible_docs.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )


def _extract_features(texts: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    return with_struct_fields(
        texts,
        batched_text_udf(feature_space.scan, "n_words bigint, features binary")("text"),
    ).drop("text")


def _bucket_counts(doc_features: DataFrame, feature_space: FeatureSpace) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates, so only one row per task and bucket is shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(feature_space.buckets, np.int64)
        for features in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in slice_texts(batch[0])
        ):
            local_counts += np.bincount(
                feature_space.unpack(features)[0], minlength=feature_space.buckets
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = doc_features.select("features").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(feature_space.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
