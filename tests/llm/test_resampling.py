import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.queries import resampled_documents
from millrace.llm.resampling import (
    SamplingConfig,
    FeatureSpace,
    sample_documents,
    importance_weights,
    resample,
)
from tests.llm.corpus import documents, random_words, random_text, with_clashing_columns
from tests.support import as_tuples, assert_same_rows, run_sql


def tokenise(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text, max_words=2, buckets=10_000):
    words = tokenise(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [crc32(b" ".join(ngram)) % buckets for ngram in ngrams]


def reference_resample(docs, targets):
    """Return the expected ID, feature count, weight, score and rank of each document."""
    corpus_counts = Counter(
        bucket for _, text in docs for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket]))
            for bucket in reference_buckets(text)
        ]
        rows.append(
            [
                doc_id,
                len(log_ratios),
                sum(log_ratios) // max(len(log_ratios), 1),
                None,
                None,
            ]
        )
        if doc_id is not None:
            uniform = (
                int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
            ) / 2**32
            rows[-1][3] = rows[-1][2] + math.floor(-1000 * math.log(-math.log(uniform)))
            candidates += [rows[-1]] * (len(tokenise(text)) >= 20)
    for rank, row in enumerate(
        sorted(candidates, key=lambda row: (-row[3], row[0]))[: len(candidates) // 4], 1
    ):
        row[4] = rank
    return rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB1 \n\0,-_Éé😀", max_size=30), min_size=1),
    st.integers(1, 4),
)
def test_scan_extracts_all_word_ngrams(texts, max_words):
    space = FeatureSpace(max_words, buckets=70_000)
    scanned = space.scan(pa.array(texts, pa.string()))
    buckets, offsets = space.unpack(scanned.field("features"))
    assert scanned.field("n_words").to_pylist() == [
        len(tokenise(text)) for text in texts
    ]
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        assert buckets[start:end].tolist() == reference_buckets(text, max_words, 70_000)


def test_job_matches_reference(spark, medium_dir):
    docs = as_tuples(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    targets = run_sql(medium_dir, "SELECT text FROM benchmark")[0].to_pylist()
    assert_same_rows(
        resampled_documents(spark, medium_dir), reference_resample(docs, targets)
    )


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    topics = [random_words(30, seed) for seed in (1, 2)]
    rows = [(doc_id, " ".join(topics[doc_id % 4 == 0])) for doc_id in range(200)]
    docs_df = with_clashing_columns(documents(spark, rows), "rank", "score", "features")
    sampled_df = resample(
        docs_df,
        documents(spark, [(0, " ".join(topics[1] * 300))]),
        draw=SamplingConfig(percent=10),
    )
    assert sampled_df.columns == docs_df.columns and set(sampled_df.collect()) < set(
        docs_df.collect()
    )
    assert [row.doc_id % 4 for row in sampled_df.collect()] == [0] * 20


@pytest.mark.parametrize(
    "targets", [[], [None, "", random_text(40, 1), random_text(40, 1)]]
)
def test_handles_edge_case_rows(spark, targets):
    rows = [
        (1, None),
        (2, ""),
        (3, " ,.\n"),
        (4, "One"),
        (None, random_text(40, 1)),
        (-5, random_text(200_000, 2)),
    ]
    rows += [(6, random_text(40, 1))] * 7 + [
        (7, random_text(19, 1)),
        (8, random_text(20, 1)),
    ]
    docs_df = documents(spark, rows)
    target_df = documents(spark, [(0, text) for text in targets])
    sampled_df = sample_documents(
        importance_weights(
            with_clashing_columns(docs_df, "weight", "n_words"), target_df
        )
    )
    assert_same_rows(sampled_df.drop("n_words"), reference_resample(rows, targets))
    assert resample(docs_df.limit(0), target_df).count() == 0


def test_score_ties_are_broken_by_smallest_id(spark):
    weights_df = spark.range(8).selectExpr(
        "id AS doc_id", "20 AS n_words", "39 AS n_features", "0 AS weight"
    )
    tied_df = sample_documents(weights_df).selectExpr(
        "doc_id", "n_words", "n_features", "-score AS weight"
    )
    assert_same_rows(
        sample_documents(tied_df).dropna().select("doc_id", "score", "rank"),
        [(0, 0, 1), (1, 0, 2)],
    )
