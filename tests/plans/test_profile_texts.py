import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from millrace.plans.profiles import age_model, age_scoring, assembly, lemmas, posts, sql
from tests import crawler_dumps
from tests.support import assert_matches_sql, assert_same_rows


def reference_tfidf(texts, is_training, lemma_by_form):
    """Return TF-IDF weights for the 1,000 most frequent lemmas in the training texts, one column per lemma."""
    stop_words = set(lemmas.default_stop_words())
    bags_of_words = []
    for text in texts:
        words = re.findall(
            r"[^\W\d_]+", re.sub("[0-9_]", "", re.sub("<[^>]*>", " ", text.lower()))
        )
        lemmatised = (
            lemma_by_form.get(word, word) for word in words if word not in stop_words
        )
        bags_of_words.append(Counter(lemma for lemma in lemmatised if len(lemma) >= 3))
    counts = pd.DataFrame(bags_of_words).fillna(0).sort_index(axis=1)
    totals = counts[is_training].sum().sort_values(ascending=False, kind="stable")
    counts = counts[totals[totals > 0].index[:1000]]
    weights = counts * (
        np.log((1 + is_training.sum()) / (1 + (counts[is_training] > 0).sum())) + 1
    )
    return weights.div(np.maximum(np.linalg.norm(weights, axis=1), 1e-300), axis=0)


def test_posts_per_day_match_sql(spark, data_dir):
    assert_matches_sql(
        posts.profile_posts_per_day(spark, data_dir),
        data_dir,
        sql.PROFILE_POSTS_PER_DAY,
    )


def test_lemma_weights_match_reference_tfidf(spark, medium_dir, tmp_path):
    profiles = assembly.profile_assembly(spark, medium_dir).toPandas()
    lemma_by_form = {
        word: word[:-2]
        for word in re.findall(r"[^\W\d_]+", " ".join(profiles.posts[:20]).lower())
    }
    pd.DataFrame(lemma_by_form.items(), columns=["form", "lemma"]).to_parquet(
        tmp_path / "forms"
    )
    expected = [
        (profiles.user_id[row], column, lemma, weight)
        for column in lemmas.TEXT_COLUMNS
        for (row, lemma), weight in reference_tfidf(
            profiles[column], profiles.index >= 0, lemma_by_form
        )
        .stack()
        .items()
        if weight
    ]
    assert_same_rows(
        lemmas.weigh_profile_lemmas(spark, medium_dir, str(tmp_path / "forms")),
        expected,
    )


def test_every_feature_set_beats_majority_baseline_on_same_split(spark, large_dir):
    scored = age_scoring.compare_profile_features(spark, large_dir).toPandas()
    assert scored.groupby("user_id").held_out.agg(
        ["size", "nunique"]
    ).drop_duplicates().values.tolist() == [[3, 1]]
    for feature_set, group in scored[scored.held_out].groupby("feature_set"):
        assert group.accuracy.unique() == pytest.approx(
            [(group.age_band == group.predicted).mean()]
        )
        margin = 0.1 if feature_set == "bigrams" else 0.2
        assert (
            group.accuracy.min()
            > scored.age_band.value_counts(normalize=True).max() + margin
        )


def test_unknown_age_probabilities_match_reference_naive_bayes(
    spark, medium_dir, tmp_path
):
    scored_df = age_scoring.profile_unknown_age_scoring(
        spark, medium_dir, str(tmp_path)
    )
    all_profiles_df = assembly.assemble_profiles(
        assembly.read_profile_files(spark, medium_dir), str(tmp_path), needs_age=False
    )
    profiles = all_profiles_df.toPandas()
    smoothing = scored_df.first().smoothing
    has_age = profiles.age.between(0, 110).to_numpy()
    assert set(profiles.user_id[~has_age]) - set(
        crawler_dumps.get_latest_records(medium_dir, "age")
    )

    codes = (
        profiles[list(age_model.CATEGORICAL_COLUMNS)]
        .fillna(-1)
        .assign(university=profiles.university.notna() * 1)
    )
    scaled = (
        (codes - codes[has_age].min()) / (codes[has_age].max() - codes[has_age].min())
    ).clip(0, 1)
    text_features = (
        reference_tfidf(profiles[column], has_age, {}) for column in lemmas.TEXT_COLUMNS
    )
    features = np.column_stack([*text_features, profiles.sex.fillna(0), scaled])
    one_hot_bands = np.eye(5)[np.searchsorted([18, 30, 50, 70], profiles.age[has_age])]
    smoothed_counts = one_hot_bands.T @ features[has_age] + smoothing
    class_scores = np.exp(
        features[~has_age] @ np.log(smoothed_counts.T / smoothed_counts.sum(axis=1))
    ) * one_hot_bands.sum(axis=0)
    expected = [
        (
            user_id,
            user_scores.argmax(),
            (user_scores / user_scores.sum()).tolist(),
            smoothing,
            has_age.sum(),
        )
        for user_id, user_scores in zip(
            profiles.user_id[~has_age], class_scores, strict=True
        )
    ]
    assert_same_rows(scored_df, expected)

    all_profiles_df.where(all_profiles_df.user_id == expected[0][0]).write.parquet(
        f"{tmp_path}/new"
    )
    assert_same_rows(
        age_scoring.score_profile_ages(spark, f"{tmp_path}/new", f"{tmp_path}/model"),
        expected[:1],
    )
