from itertools import combinations
from random import Random

import pytest

from millrace.llm import jaccard, sql
from millrace.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    find_jaccard_links,
)
from millrace.llm.queries import near_duplicate_groups
from tests.conftest import get_test_data_dir
from tests.llm.corpus import documents, random_words, random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_jaccard(texts, width, threshold_pct):
    """Return the shingle set sizes, the overlap of each linked pair, and each text's connected component."""
    tokenised = [text.split() for text in texts]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenised
    ]
    links = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    }
    labels = list(range(len(shingle_sets)))
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return list(map(len, shingle_sets)), links, labels


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate texts by repeatedly copying with small edits, so many pairs are close to the similarity threshold."""
    rng = Random(2)
    texts = [random_words(size, size) for size in (3, 9, 40, 60, 90)]
    for _ in range(250):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = rng.choices(
            ["x", "y"], k=rng.randrange(3)
        )
        texts.append(words)
    return list(map(" ".join, texts))


def test_components_equal_brute_force(spark, drifting_texts):
    sizes, _, labels = brute_force_jaccard(drifting_texts, 5, 80)
    components_df = jaccard_components(documents(spark, enumerate(drifting_texts)))
    assert_same_rows(components_df, zip(range(len(sizes)), sizes, labels, strict=True))


def test_links_between_classes_equal_brute_force(spark, drifting_texts):
    _, links, _ = brute_force_jaccard(drifting_texts, 3, 65)
    result = find_jaccard_links(
        documents(spark, enumerate(drifting_texts)), width=3, threshold=0.65
    )
    class_by_doc = {row.doc_id: row.class_id for row in result.members.collect()}
    class_links = {
        (*sorted((class_by_doc[a], class_by_doc[b])), overlap)
        for (a, b), overlap in links.items()
    }
    assert_same_rows(
        result.links.drop("jaccard"),
        [link for link in class_links if link[0] != link[1]],
    )


def test_threshold_boundary_and_edge_case_texts_match_sql(spark, table_dir):
    words = random_words(104, 1)
    texts = [
        " ".join(words),
        "\t".join(words[:84]).upper(),
        " ".join(words[21:]),
        None,
        None,
        "",
        " \n",
        "É",
        "é",
    ]
    texts += ["a b", "A  b", "b a", "a b c", "la " * 5, "la " * 2000]
    data_dir = table_dir(
        "documents", [{"doc_id": 5 - i, "text": text} for i, text in enumerate(texts)]
    )
    result_df = near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        result_df.filter("doc_id > 2"), [(5, 100, 4), (4, 80, 4), (3, 79, 3)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Return a list that records the number of candidate pairs verified in each round."""
    pair_counts = []
    original_verify = jaccard._CandidateIndex.verify

    def spy_verify(index, candidates_df):
        pair_counts.append(
            candidates_df.select("doc_id", "other_id").distinct().count()
        )
        return original_verify(index, candidates_df)

    monkeypatch.setattr(jaccard._CandidateIndex, "verify", spy_verify)
    return pair_counts


@pytest.mark.parametrize("count", [500, 1000])
def test_boilerplate_texts_need_few_comparisons(
    spark, compared, record_property, count
):
    rng = Random(3)
    boilerplate_lines = [random_text(30, seed) for seed in range(24)]
    texts = [" ".join(rng.sample(boilerplate_lines, 8)) for _ in range(count)]
    texts += [f"{text} and more" for text in texts[:20]]
    sizes, _, labels = brute_force_jaccard(texts, 5, 80)
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert_same_rows(components_df, zip(range(len(sizes)), sizes, labels, strict=True))
    record_property("compared", compared)
    assert compared[-1] < count


def test_large_near_duplicate_group_needs_few_comparisons(spark, compared):
    base_words = random_words(150, 1)
    long_text = random_text(200_000, 2)
    near_duplicate_rows = [
        (n, " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]]))
        for n in range(10, 1510)
    ]
    edge_case_rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "same"),
        (3, "same"),
        (3, "other"),
        (None, "same"),
        (4, None),
        (5, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, near_duplicate_rows + edge_case_rows),
        "size",
        "component_id",
        "shingles",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sum(compared) < 10 * len(
        near_duplicate_rows
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [
            near_duplicate_rows[0],
            edge_case_rows[0],
            edge_case_rows[2],
            *edge_case_rows[5:],
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_job_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.001")
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), data_dir, sql.NEAR_DUPLICATE_GROUPS
    )
