from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.execution import create_local_dataframe
from millrace.llm import decontamination, sql
from millrace.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from millrace.llm.queries import benchmark_contamination
from millrace.llm.suffix_array import sort_suffixes
from tests.llm.corpus import documents, random_words, random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

BENCHMARK_ITEM = random_words(20, 1)


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def find_maximal_matches(doc_words, item_words):
    """Yield (start, length, item_start) for every match that cannot be extended in either direction."""
    for start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            pairs = zip(
                [*doc_words[start:], 0], [*item_words[item_start:], 1], strict=False
            )
            length = next(
                i
                for i, (doc_word, item_word) in enumerate(pairs)
                if doc_word != item_word
            )
            if length and not (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            ):
                yield start, length, item_start


@pytest.fixture(scope="module")
def random_texts():
    rng = Random(4)
    return [
        [rng.choices("abc", k=rng.randrange(2 * count)) for _ in range(count)]
        for count in (30, 9)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=8), st.integers(1, 30))
def test_suffixes_are_sorted(period, repeats):
    symbols = [*period * repeats, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_matches_equal_brute_force_across_shards_and_blocks(spark, random_texts):
    doc_texts, item_texts = random_texts
    docs_df = documents(spark, enumerate(map(" ".join, doc_texts)))
    benchmark_df = items(spark, enumerate(map(" ".join, item_texts)))
    for row in find_contamination(
        docs_df, benchmark_df, window=5, shard_bytes=300, block_bytes=70
    ).collect():
        expected = sorted(
            (start, length, item_id, item_start)
            for item_id, item in enumerate(item_texts)
            for start, length, item_start in find_maximal_matches(
                doc_texts[row.doc_id], item
            )
            if length >= min(5, len(item))
        )
        assert list(map(tuple, row.matches)) == expected
        assert row.n_hit == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )

    longest_matches = find_longest_matches(
        docs_df, benchmark_df, shard_bytes=300, block_bytes=70
    ).collect()
    assert len(longest_matches) == sum(map(bool, item_texts))
    for item_id, length, item_start, doc_id, start in longest_matches:
        assert length == max(
            match[1]
            for text in doc_texts
            for match in find_maximal_matches(text, item_texts[item_id])
        )
        assert (
            doc_texts[doc_id][start : start + length]
            == item_texts[item_id][item_start : item_start + length]
        )


def test_additional_blocks_materialise_only_their_matches(spark, monkeypatch):
    materialised_dfs = []
    original_settle = decontamination.settle

    def spy_settle(df):
        materialised_dfs.append(original_settle(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(decontamination, "settle", spy_settle)
    item_texts = [random_text(15, seed) for seed in range(8)]
    rows = [
        *[(1, " ".join(item_texts))] * 50,
        *((n, random_text(40, n)) for n in range(10, 60)),
        (2, None),
        (None, item_texts[3]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "digest", "match")
    benchmark_df = items(spark, enumerate(item_texts))
    single_block_df, multi_block_df = (
        find_contamination(docs_df, benchmark_df, block_bytes=size)
        for size in (10_000, 400)
    )
    assert multi_block_df.columns == single_block_df.columns
    assert sorted(map(str, multi_block_df.collect())) == sorted(
        map(str, single_block_df.collect())
    )
    assert 0 < sum(df.count() for df in materialised_dfs) <= len(item_texts) + 1


def test_contamination_threshold_and_edge_case_rows(spark):
    window = ", ".join(BENCHMARK_ITEM[2:15]).upper()
    rows = [
        (1, f"{window} {random_text(247, 2)}"),
        (2, f"{window} {random_text(248, 2)}"),
        (3, " ".join(BENCHMARK_ITEM[:12])),
        (4, " ".join(BENCHMARK_ITEM[12:])),
        (5, None),
        (6, ""),
        (7, f"{random_text(400_000, 3)} two words"),
        *[(None, "nameless")] * 2,
    ]
    benchmark_df = items(
        spark,
        [
            *[(10, " ".join(BENCHMARK_ITEM))] * 2,
            (9, "Two words"),
            (8, None),
            (7, "..."),
            (None, "nameless"),
        ],
    )
    docs_df = with_clashing_columns(
        documents(spark, rows), "n_hit", "matches", "row", "item_id"
    )
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    unmatched_rows = [
        (doc_id, n_words, 0, [], False)
        for doc_id, n_words in ((3, 12), (4, 8), (5, 0), (6, 0))
    ]
    matched_rows = [
        (1, 260, 13, [10], True),
        (2, 261, 13, [10], False),
        (7, 400_002, 2, [9], False),
    ]
    assert_same_rows(
        result_df, [*unmatched_rows, *matched_rows, *[(None, 1, 1, [], True)] * 2]
    )
    assert_same_rows(
        decontaminate(docs_df, benchmark_df), docs_df.filter("doc_id > 1").collect()
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "word")])).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, [(1, "word"), (2, None)]), items(spark, [])
        ).count()
        == 2
    )
    assert (
        find_longest_matches(
            documents(spark, [(1, None)]), items(spark, [(1, "word")])
        ).count()
        == 0
    )


def test_job_matches_sql(spark, medium_dir):
    result_df = benchmark_contamination(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, sql.BENCHMARK_CONTAMINATION)
    assert not result_df.filter("contaminated").isEmpty()
