import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.regression import LinearRegression

from millrace.execution import create_local_dataframe
from millrace.ml.recipes import FeatureBranch, FeatureRecipe
from millrace.ml.stages import (
    ConstantImputer,
    ModeImputer,
    MeanImputer,
    LabelEncoder,
    MinMaxScaleEstimator,
    OneHotEstimator,
    RatioTransformer,
    StandardScaleEstimator,
)
from millrace.plans.recipes import jobs, sql
from tests.support import assert_matches_sql

SCHEMA = "id int, width double, height int, colour string, note string"
TRAINING_ROWS = [
    (1, 2.0, 1, "Red", None),
    (2, math.nan, 0, "blue", None),
    (3, 6.0, 2, "red", None),
    (4, None, 1, None, None),
]
UNSEEN_ROWS = [(5, 10.0, 10, "GREEN", "a b"), (6, math.inf, None, None, "a")]


def collect_feature_vectors(df):
    return np.array([row.features.toArray() for row in sorted(df.collect())])


def test_custom_recipe_round_trips_as_pipeline_model_and_encodes_unseen_rows(
    spark, tmp_path
):
    recipe = FeatureRecipe(
        [
            FeatureBranch(
                ["width", "height"],
                [
                    MeanImputer(),
                    RatioTransformer("width", "height", outputCol="aspect"),
                    MinMaxScaleEstimator("aspect"),
                ],
            ),
            FeatureBranch(["width"], [MeanImputer(), StandardScaleEstimator()]),
            FeatureBranch(
                {"shade": "lower(colour)", "note": "note"},
                [ModeImputer(), OneHotEstimator()],
            ),
            FeatureBranch(["colour", "height"], [LabelEncoder()]),
        ]
    )
    model = recipe.fit(create_local_dataframe(spark, TRAINING_ROWS, SCHEMA))
    unseen_df = create_local_dataframe(spark, UNSEEN_ROWS, SCHEMA)
    model.save(f"{tmp_path}/recipe")
    unseen_df.write.parquet(f"{tmp_path}/new")
    encoded_df = jobs.encode_with_recipe(spark, f"{tmp_path}/recipe", f"{tmp_path}/new")
    expected = [[10, 10, 0.25, 6 / math.sqrt(2), 0, 0, 3, 3], [4, 1, 1, 0, 0, 1, 3, 3]]
    assert isinstance(model, PipelineModel) and encoded_df.columns == [
        *unseen_df.columns,
        "features",
    ]
    assert collect_feature_vectors(encoded_df) == pytest.approx(np.array(expected))
    assert np.array_equal(
        collect_feature_vectors(encoded_df),
        collect_feature_vectors(model.transform(unseen_df)),
    )


def test_recipes_compose_with_mllib_stages_and_keep_wide_vectors_sparse(spark):
    tokenizer = Tokenizer(inputCol="note", outputCol="words")
    hashing_tf = HashingTF(inputCol="words", outputCol="bag")
    text_stages = [ConstantImputer(value=""), tokenizer, hashing_tf]
    branches = [
        FeatureBranch(["id"]),
        FeatureBranch(["note"], text_stages, keep=["bag"]),
        FeatureBranch(["height"], [ConstantImputer(value=-1)]),
    ]
    df = create_local_dataframe(spark, TRAINING_ROWS + UNSEEN_ROWS, SCHEMA).selectExpr(
        "*", "2 * id + 3 * nvl(height, -1) AS label"
    )
    vector = (
        FeatureRecipe(branches).fit(df).transform(df).filter("id = 5").first().features
    )
    assert vector.size == 2 + 2**18 and vector.values.tolist() == [5, 1, 1, 10]
    model = Pipeline(
        stages=[FeatureRecipe(branches, positions=[2**18 + 1, 0]), LinearRegression()]
    ).fit(df)
    assert model.stages[-1].coefficients.toArray() == pytest.approx([3, 2])


def test_saved_recipes_match_sql(spark, data_dir, tmp_path):
    encoded_df = jobs.saved_feature_recipes(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(encoded_df, data_dir, sql.SAVED_FEATURE_RECIPES)
    with pytest.raises(FileExistsError):
        jobs.saved_feature_recipes(spark, data_dir, f"{tmp_path}/out")
