import pandas as pd
import pytest

from millrace.plans.texts import pages, sql, term_weights
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        term_weights.document_top_terms,
        term_weights.class_top_terms,
        term_weights.bigram_weights,
        pages.profile_link_handles,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), data_dir, getattr(sql, job.__name__.upper())
    )


def test_lemmatisation_uses_provided_dictionary(spark, table_dir, tmp_path):
    input_dir = table_dir(
        "pages",
        [{"page_id": 1, "html": "<b>The</b> MICE<br>of mo1use went"}, {"page_id": 2}],
    )
    pd.DataFrame(
        {"form": ["mice", "went", "went"], "lemma": ["mouse", "wend", "go"]}
    ).to_parquet(tmp_path / "dictionary")
    assert_same_rows(
        pages.count_page_lemmas(spark, input_dir, str(tmp_path / "dictionary")),
        [(1, "mouse", 2, 1), (1, "go", 1, 3)],
    )
