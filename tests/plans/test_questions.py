import json

import pytest

from millrace.plans.questions import classifiers, dataset
from millrace.sources.tables import read_table
from tests.support import assert_same_rows, read_output_lines


def test_builds_dataset_from_multiline_csv(spark, tmp_path):
    records = [
        f'{question_id},The Loop,"loop\n""list"", rare{question_id}",python x python'
        for question_id in range(10)
    ]
    records += ["10,,,go", "11,loop,loop,java go", "12,loop,loop,Java"]
    (tmp_path / "questions.csv").write_text(
        "\n".join(["question_id,title,body,tag_list", *records])
    )
    dataset_df = dataset.build_question_dataset(
        spark, str(tmp_path / "questions.csv"), str(tmp_path / "out")
    )
    term_counts = [
        (question_id, 2, *term)
        for question_id in range(10)
        for term in ((0, "loop", 2), (1, "list", 1))
    ]
    assert_same_rows(dataset_df, [*term_counts, (10, 7, -1, None, 0)])
    assert sorted(
        json.loads(line)["question_id"]
        for line in read_output_lines(tmp_path / "out/dataset")
    ) == list(range(11))


def test_random_forest_beats_majority_baseline(spark, large_dir):
    scored = classifiers.classify_questions(spark, large_dir).toPandas()
    assert 0.27 < scored.held_out.mean() < 0.33
    assert scored.accuracy.unique() == pytest.approx(
        [(scored.label == scored.predicted)[scored.held_out].mean()]
    )
    assert scored.accuracy[0] > scored.label.value_counts(normalize=True).max() + 0.2


def test_logistic_search_evaluates_only_best_params_on_test_set(spark, medium_dir):
    scores = classifiers.question_language_logistic_search(spark, medium_dir).toPandas()
    labels = (
        dataset.label_and_tokenise(read_table(spark, medium_dir, "questions"))
        .select("label")
        .toPandas()
    )
    (best,) = scores.dropna().itertuples()
    assert len(scores) == 18 and scores.is_best.sum() == 1
    assert best.is_best and best.cv_accuracy == scores.cv_accuracy.max()
    assert best.test_accuracy > labels.value_counts(normalize=True).max() + 0.2


def test_unknown_model_type_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="Unknown model type"):
        classifiers.classify_questions(spark, awkward_dir, model_type="guesswork")


def test_tuned_logistic_model_beats_majority_baseline_by_wide_margin(spark, large_dir):
    scored = classifiers.classify_questions(
        spark, large_dir, model_type="logistic"
    ).toPandas()
    assert scored.accuracy[0] > scored.label.value_counts(normalize=True).max() + 0.35
