import pandas as pd
import pytest

from millrace.plans.ratings import files, recommendations, reports, sql
from tests.support import assert_matches_sql, assert_same_rows, sql_to_pandas


@pytest.mark.parametrize(
    "job",
    [
        files.ratings_join_load,
        reports.rater_bias,
        reports.movie_consensus,
        reports.cold_start_picks,
        reports.rating_activity_summary,
        reports.rating_count_histograms,
        reports.rating_leaderboards,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), data_dir, getattr(sql, job.__name__.upper())
    )


def test_malformed_lines_are_skipped_and_counted(spark, tmp_path):
    file_contents = {
        "ratings.dat": "1::2::5::9\n1::2::4.5::9\n\n3::2::5::9\n",
        "users.dat": "1::F::x::4::007\n",
        "movies.dat": "2::A: B::C\n2\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    joined_df = files.load_rating_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(joined_df, [(1, 2, 5, 9, "F", None, 4, "007", "A: B", "C")])
    malformed_counts = (
        pd.read_parquet(tmp_path / "out/line_counts").set_index("file_name").malformed
    )
    assert malformed_counts.to_dict() == {
        "ratings.dat": 2,
        "users.dat": 0,
        "movies.dat": 1,
    }


def test_model_search_beats_global_mean_baseline(spark, medium_dir):
    stars = sql_to_pandas(medium_dir, sql.RATINGS_JOIN_LOAD).stars
    scores = recommendations.rating_model_search(spark, medium_dir).toPandas()
    assert len(scores) == 4 and scores.rmse[scores.is_best].tolist() == [
        scores.rmse.min()
    ]
    assert [scores.rating_count[0], scores.stars_std[0]] == pytest.approx(
        [len(stars), stars.std(ddof=0)]
    )
    assert (scores.mae <= scores.rmse).all() and scores.rmse.min() < 0.9 * stars.std(
        ddof=0
    )
    assert (
        scores.groupby("passes").rmse.std().min() > 1e-3 and scores.rmse.nunique() == 4
    )


def test_recommends_highly_rated_unseen_movies_to_every_user(spark, data_dir):
    ratings = sql_to_pandas(data_dir, sql.RATINGS_JOIN_LOAD)
    recs = (
        recommendations.movie_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("place")
    )
    unrated_counts = (
        files.RatingFiles.of(spark, data_dir).titles().count()
        - ratings.groupby("user_id").movie_id.nunique()
    )
    assert (
        recs.groupby("user_id").movie_id.nunique().to_dict()
        == unrated_counts[unrated_counts > 0].clip(upper=15).to_dict()
    )
    assert (
        recs.merge(ratings, on=["user_id", "movie_id"]).empty
        and recs.predicted_stars.between(1, 5).all()
    )
    assert recs.groupby("user_id").predicted_stars.is_monotonic_decreasing.all()
    assert (
        recs.movie_id.map(ratings.groupby("movie_id").stars.mean()).mean()
        > ratings.stars.mean() + 0.3
    )


def test_new_user_gets_unused_id_and_only_unrated_movies(spark, medium_dir, tmp_path):
    ratings = sql_to_pandas(medium_dir, sql.RATINGS_JOIN_LOAD)
    top_movie_ids = ratings.groupby("movie_id").stars.mean().nlargest(5).index
    pd.DataFrame({"movie_id": top_movie_ids, "stars": 5}).to_csv(
        tmp_path / "own.csv", index=False
    )
    recs = recommendations.newcomer_recommendations(
        spark, medium_dir, str(tmp_path / "own.csv")
    ).toPandas()
    assert sorted(recs.place) == list(range(1, 16)) and set(recs.user_id) == {
        ratings.user_id.max() + 1
    }
    assert not recs.movie_id.isin(top_movie_ids).any()
