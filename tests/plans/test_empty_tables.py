"""A day without data must not stop a schedule of jobs."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq

from millrace.cli import JOBS
from millrace.execution import run_concurrently

# These jobs report on a fixed list of columns, features or settings, so they have rows without any input.
FIXED_ROW_COUNTS = {
    "book_order_correlations": 36,
    "book_order_pca": 49,
    "fleet_acceleration_stats": 2,
    "listing_price_boosting_search": 10,
    "passenger_column_profile": 12,
    "passenger_feature_importance": 10,
    "passenger_linear_svm": 3,
    "passenger_model_comparison": 30,
    "passenger_tree_validation": 5,
    "question_language_logistic_search": 18,
    "rating_model_search": 4,
}


def test_jobs_finish_on_empty_tables(spark, awkward_dir, tmp_path):
    def needs_only_data(job):
        parameters = inspect.signature(job).parameters.values()
        return [own.name for own in parameters if own.default is own.empty] == [
            "spark",
            "data_dir",
        ]

    def outcome(job):
        try:
            return job.__name__, len(job(spark, str(tmp_path)).collect())
        except Exception as error:
            return job.__name__, f"{error!r}: {error}"[:300]

    for table in Path(awkward_dir).iterdir():
        pq.write_table(pq.read_schema(table).empty_table(), tmp_path / table.name)
    outcomes = run_concurrently(spark, outcome, filter(needs_only_data, JOBS))
    surprises = [
        (name, rows) for name, rows in outcomes if rows != FIXED_ROW_COUNTS.get(name, 0)
    ]
    assert not surprises, "\n".join(map(str, surprises))
