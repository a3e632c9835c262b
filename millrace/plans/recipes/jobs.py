"""Fit and save a feature pipeline (recipe) per table, and encode rows with the saved models."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from millrace.execution import run_concurrently, create_local_dataframe, materialize
from millrace.ml.recipes import FeatureBranch, FeatureRecipe
from millrace.ml.stages import (
    ConstantImputer,
    ModeImputer,
    MeanImputer,
    LabelEncoder,
    MinMaxScaleEstimator,
    OneHotEstimator,
    RankTierEncoder,
    RatioTransformer,
    StandardScaleEstimator,
    SumTransformer,
)
from millrace.operators.joins import union_all
from millrace.plans.listings.prices import TIERS, is_priced
from millrace.plans.passengers.features import RAW_NUMERIC_COLUMNS, is_labelled
from millrace.plans.stores.history import is_history
from millrace.sources.tables import read_table
from millrace.workspace import allocate_new_folder


def passenger_recipe() -> FeatureRecipe:
    """Build the passenger recipe: class and sex indicators, six standardised numeric features and a one-hot port."""
    indicators = {f"class_{pclass}": f"pclass <=> {pclass}" for pclass in (1, 2, 3)} | {
        "male": "sex <=> 'male'"
    }
    derived_stages = [
        SumTransformer("sibsp", "parch", outputCol="relatives"),
        RatioTransformer("parch", "age", outputCol="parch_per_age"),
    ]
    return FeatureRecipe(
        [
            FeatureBranch(indicators),
            FeatureBranch(
                RAW_NUMERIC_COLUMNS,
                [MeanImputer(), *derived_stages, StandardScaleEstimator()],
            ),
            FeatureBranch(["embarked"], [ModeImputer(), OneHotEstimator()]),
        ]
    )


def listing_recipe() -> FeatureRecipe:
    """Build the listing recipe: a one-hot main category, and scaled condition, shipping, subcategory and brand codes."""
    main_category, second_category, third_category = (
        f"split_part(nvl(category_name, ''), '/', {level})" for level in (1, 2, 3)
    )
    return FeatureRecipe(
        [
            FeatureBranch(
                ["item_condition_id", "shipping"],
                [MeanImputer(), MinMaxScaleEstimator()],
            ),
            FeatureBranch({"main": main_category}, [OneHotEstimator()]),
            FeatureBranch(
                {"second": second_category, "third": third_category},
                [LabelEncoder(), MinMaxScaleEstimator()],
            ),
            FeatureBranch(
                ["brand_name"],
                [RankTierEncoder(by="price", tiers=TIERS), MinMaxScaleEstimator()],
            ),
        ]
    )


def store_day_recipe() -> FeatureRecipe:
    """Build the store-day recipe: daily numeric features, competition (-1 if missing), one-hot type and assortment."""
    competition_columns = [
        "competition_distance",
        "competition_since_year",
        "competition_since_month",
        "promo2",
    ]
    return FeatureRecipe(
        [
            FeatureBranch(
                ["store_id", "day_of_week", "is_open", "promo", "school_holiday"],
                [MeanImputer()],
            ),
            FeatureBranch(competition_columns, [ConstantImputer(value=-1)]),
            FeatureBranch(["store_type", "assortment"], [OneHotEstimator()]),
        ]
    )


class _DatasetSpec(NamedTuple):
    recipe: Callable[[], FeatureRecipe]
    is_training: Callable[[], Column]
    key: tuple[str, ...]
    has_copies: bool = False


_DATASET_SPECS = {
    "passengers": _DatasetSpec(passenger_recipe, is_labelled, ("passenger_id",)),
    "listings": _DatasetSpec(listing_recipe, is_priced, ("listing_id",)),
    "store_days": _DatasetSpec(
        store_day_recipe, is_history, ("store_id", "sales_date"), has_copies=True
    ),
}


def saved_feature_recipes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save feature recipes for passengers, listings and store days, then reload them to encode all rows.

    Each recipe is fitted on its table's labelled rows only and saved to `output/<table>`; `output` must be a new
    folder. Tables without labelled rows are skipped, producing no model or feature vectors.
    """
    output = allocate_new_folder(spark, "saved_feature_recipes", output)

    def fit_and_encode(table: str) -> DataFrame:
        spec = _DATASET_SPECS[table]
        df = read_table(spark, data_dir, table)
        df = materialize(df.distinct()) if spec.has_copies else df
        train_df = df.filter(spec.is_training())
        if train_df.isEmpty():
            return create_local_dataframe(
                spark, [], "recipe string, row_key string, features array<double>"
            )
        spec.recipe().fit(train_df).save(f"{output}/{table}")
        encoded = PipelineModel.load(f"{output}/{table}").transform(df)
        columns = lit(table), concat_ws(":", *spec.key), vector_to_array("features")
        return encoded.select(*columns).toDF("recipe", "row_key", "features")

    return union_all(run_concurrently(spark, fit_and_encode, _DATASET_SPECS))


def encode_with_recipe(
    spark: SparkSession, recipe_folder: str, rows_table: str
) -> DataFrame:
    """Add a feature vector to each row of a Parquet table using a saved recipe, without refitting."""
    return PipelineModel.load(recipe_folder).transform(spark.read.parquet(rows_table))
