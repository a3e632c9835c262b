"""Profiling and feature preprocessing for the passenger table. Preprocessing is fitted on labelled rows only."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from millrace.functions.columns import indicator
from millrace.functions.numbers import is_finite
from millrace.ml.features import (
    CategoryLevels,
    ColumnStats,
    fit_category_levels,
    fit_column_stats,
    scale_columns,
)
from millrace.operators.statistics import profile_columns
from millrace.sources.tables import read_table

SCALERS = ("standard", "minmax")
FLAG_COLUMNS = ("class_1", "class_2", "class_3", "male")
RAW_NUMERIC_COLUMNS = ("age", "sibsp", "parch", "fare")
NUMERIC_COLUMNS = (*RAW_NUMERIC_COLUMNS, "relatives", "parch_per_age")
SELECTED_FEATURES = ("class_3", "male", "age", "fare", "relatives", "parch_per_age")

# Features for the models that drop rows with missing values instead of imputing them.
BASE_FEATURES = ("pclass", "female", *RAW_NUMERIC_COLUMNS)


def is_labelled() -> Column:
    """Return a condition that is true when `survived` is 0 or 1."""
    return col("survived").isNotNull() & col("survived").isin(0, 1)


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Keep the passengers with a valid `survived` label."""
    return passengers.filter(is_labelled())


def read_complete_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passenger ID, label and base features, dropping rows with null or non-finite numeric features."""
    passengers = read_table(spark, data_dir, "passengers").withColumn(
        "female", indicator(col("sex") == "female")
    )
    return passengers.filter(is_finite("pclass", *RAW_NUMERIC_COLUMNS)).select(
        "passenger_id", "survived", *BASE_FEATURES
    )


@dataclass(frozen=True)
class Preparation:
    """Preprocessor holding the imputation means, scaling statistics and port categories fitted on labelled rows."""

    scales: Mapping[str, ColumnStats]
    ports: CategoryLevels

    @classmethod
    def fit(cls, passengers: DataFrame) -> "Preparation":
        """Fit the preprocessor on the labelled rows of `passengers`."""
        train_df = filter_labelled(passengers)
        column_stats = fit_column_stats(
            _derive_features(train_df, fit_column_stats(train_df, RAW_NUMERIC_COLUMNS)),
            NUMERIC_COLUMNS,
        )
        return cls(column_stats, fit_category_levels(train_df, "embarked"))

    def transform(self, passengers: DataFrame) -> DataFrame:
        """Impute and derive unscaled numeric features, and add indicator columns and the one-hot `port_flags` array."""
        port_indicators = self.ports.indicators(
            coalesce("embarked", lit(self.ports.commonest))
        )
        return _derive_features(passengers, self.scales).withColumns(
            {
                **{
                    f"class_{pclass}": indicator(col("pclass") == pclass)
                    for pclass in (1, 2, 3)
                },
                "male": indicator(col("sex") == "male"),
                "port_flags": array(*port_indicators).cast("array<int>"),
            }
        )

    def port_columns(self) -> dict[str, Column]:
        """Return one column per element of `port_flags`, named by index because port names can be arbitrary text."""
        return {
            f"port_{index}": col("port_flags")[index]
            for index in range(len(self.ports.values))
        }


def _derive_features(
    passengers: DataFrame, column_stats: Mapping[str, ColumnStats]
) -> DataFrame:
    return passengers.withColumns(
        {name: column_stats[name].filled() for name in RAW_NUMERIC_COLUMNS}
    ).withColumns(
        {
            "relatives": col("sibsp") + col("parch"),
            "parch_per_age": zeroifnull(try_divide("parch", "age")),
        }
    )


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the passenger table: null count, distinct count, range and mode."""
    return profile_columns(read_table(spark, data_dir, "passengers"))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed features, with one row per passenger and scaler."""
    passengers = read_table(spark, data_dir, "passengers")
    preprocessor = Preparation.fit(passengers)

    def build_feature_struct(scaler: str) -> Column:
        scaled_columns = (
            value.alias(name)
            for name, value in scale_columns(preprocessor.scales, scaler).items()
        )
        return struct(lit(scaler).alias("scaler"), *FLAG_COLUMNS, *scaled_columns)

    feature_structs = array(*map(build_feature_struct, SCALERS))
    return preprocessor.transform(passengers).select(
        "passenger_id", inline(feature_structs), "port_flags"
    )
