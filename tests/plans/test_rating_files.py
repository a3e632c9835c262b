from millrace.operators import joins
from millrace.plans.ratings.files import RatingFiles
from millrace.session import session_setting
from tests.support import work_done


def test_hot_movie_detection_does_not_shuffle_ratings(spark, monkeypatch):
    def make_lines(file_name, count, fields):
        return spark.range(count).selectExpr(
            f"'{file_name}' AS file_name", f"concat_ws('::', {fields}) AS line_text"
        )

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    dimension_lines_df = make_lines("users.dat", 9, "id, 'F', 25, 1, 12345").union(
        make_lines("movies.dat", 50, "id, 'Title', 'Genre'")
    )
    files = RatingFiles(
        dimension_lines_df.union(
            make_lines("ratings.dat", 200_000, "id % 10, pmod(hash(id), 50), 3, id")
        )
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with work_done(spark) as metrics:
            ratings_df = files.ratings()
        assert ratings_df.count() == 180_000
    assert 0 < metrics["shuffled"] < 200_000
