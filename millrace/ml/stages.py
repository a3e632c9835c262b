"""Imputation, feature combination, encoding and scaling stages that can be used in and saved with an MLlib `Pipeline`.

Stages take input columns as positional arguments and overwrite them in place, whereas `SumTransformer` and
`RatioTransformer` add a column. Unlike the MLlib equivalents, they treat NaN and infinities as missing, use the
population standard deviation, sort categories by value, and never fail on unseen values or columns with no values.
"""

from collections.abc import Iterator
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, try_divide, zeroifnull
from pyspark.sql.types import NumericType

from millrace.functions.columns import sum_of
from millrace.functions.numbers import equal_size_tier, finite_or_null
from millrace.ml.features import (
    CategoryLevels,
    assemble_features,
    fit_category_levels,
    fit_column_stats,
)
from millrace.operators.joins import join_lookup, union_all
from millrace.operators.ordering import with_row_numbers

_CODES_SCHEMA = "_column_no int, _value string, _code bigint"


def _make_param(name: str, description: str) -> Param:
    return Param(Params._dummy(), name, description)


class BaseStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages with positional input columns, keyword params and JSON persistence."""

    def __init__(self, *columns: str, **params: Any) -> None:
        super().__init__()
        self._set(inputCols=list(columns), **params)

    def _per_column(self, *params: str) -> Iterator[tuple]:
        """Zip the input columns with the values of the given list-valued params."""
        return zip(self.getInputCols(), *map(self.getOrDefault, params), strict=True)


class ExpressionTransformer(BaseStage, Transformer):
    """Add columns from `expressions`, a mapping of column name to SQL expression."""

    expressions = _make_param("expressions", "an SQL expression for each new column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: expr(sql) for name, sql in self.getOrDefault("expressions").items()}
        )


class ConstantImputer(BaseStage, Transformer):
    """Fill missing values with `value`, either a scalar or a per-column list. Numeric columns are cast to double."""

    value = _make_param("value", "what stands in for missing values")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def missing_to_null(name: str) -> Column:
            return (
                finite_or_null(name)
                if isinstance(dataset.schema[name].dataType, NumericType)
                else col(name)
            )

        value = self.getOrDefault("value")
        columns = self.getInputCols()
        fills = zip(
            columns,
            value if isinstance(value, list) else [value] * len(columns),
            strict=True,
        )
        return dataset.withColumns(
            {name: coalesce(missing_to_null(name), lit(fill)) for name, fill in fills}
        )


class MeanImputer(BaseStage, Estimator):
    """Fit an imputer that fills each column with its mean, or 0 if the column has no values."""

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        column_stats = fit_column_stats(dataset, self.getInputCols())
        return ConstantImputer(
            *column_stats, value=[stats.mean for stats in column_stats.values()]
        )


class ModeImputer(BaseStage, Estimator):
    """Fit an imputer that fills each column with its mode, at any cardinality. Ties go to the smallest value."""

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        def compute_mode(name: str) -> Any:
            top_row = (
                dataset.groupBy(name)
                .count()
                .dropna()
                .orderBy(desc("count"), name)
                .first()
            )
            return top_row and top_row[0]

        return ConstantImputer(
            *self.getInputCols(), value=list(map(compute_mode, self.getInputCols()))
        )


class SumTransformer(BaseStage, HasOutputCol, Transformer):
    """Add the sum of the input columns as `outputCol`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), sum_of(map(col, self.getInputCols()))
        )


class RatioTransformer(BaseStage, HasOutputCol, Transformer):
    """Add the first input column divided by the second as `outputCol`. Null inputs and division by zero give 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), zeroifnull(try_divide(*self.getInputCols()))
        )


class Rescaler(BaseStage, Transformer):
    """Scale each column as (value - origin) / unit, without clipping. A unit of 0 gives 0."""

    origins = _make_param("origins", "the value that becomes 0, by column")
    units = _make_param("units", "the distance that becomes 1, by column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = self._per_column("origins", "units")
        return dataset.withColumns(
            {
                name: (col(name) - origin) / unit if unit else lit(0.0)
                for name, origin, unit in scales
            }
        )


class StandardScaleEstimator(BaseStage, Estimator):
    """Fit a scaler that standardizes each column to zero mean and unit population standard deviation."""

    def _fit(self, dataset: DataFrame) -> Rescaler:
        column_stats = fit_column_stats(dataset, self.getInputCols())
        origins, units = zip(
            *((stats.mean, stats.deviation) for stats in column_stats.values()),
            strict=True,
        )
        return Rescaler(*column_stats, origins=origins, units=units)


class MinMaxScaleEstimator(BaseStage, Estimator):
    """Fit a scaler that maps each column's range to [0, 1]."""

    def _fit(self, dataset: DataFrame) -> Rescaler:
        column_stats = fit_column_stats(dataset, self.getInputCols())
        origins, units = zip(
            *((stats.low, stats.high - stats.low) for stats in column_stats.values()),
            strict=True,
        )
        return Rescaler(*column_stats, origins=origins, units=units)


class OneHotTransformer(BaseStage, Transformer):
    """One-hot encode each column as a vector with one entry per level. Null and unseen values give all zeros."""

    levels = _make_param("levels", "the values that get an entry, by column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, levels in self._per_column("levels"):
            vector = assemble_features(
                CategoryLevels(levels, None).indicators(col(name))
            )
            dataset = dataset.withColumn(name, vector).withMetadata(
                name, {"ml_attr": {"num_attrs": len(levels)}}
            )
        return dataset


class OneHotEstimator(BaseStage, Estimator):
    """Fit a one-hot encoder on the non-null values of each low-cardinality column, in ascending order."""

    def _fit(self, dataset: DataFrame) -> OneHotTransformer:
        levels = [
            fit_category_levels(dataset, name).values for name in self.getInputCols()
        ]
        return OneHotTransformer(*self.getInputCols(), levels=levels)


class Lookup(BaseStage, Transformer):
    """Replace values with codes by joining a lookup table, which can be any size and is saved as Parquet."""

    sizes = _make_param("sizes", "the number of known values, by column")
    defaults = _make_param("defaults", "the code of null and unknown values, by column")

    def __init__(
        self, *columns: str, codes: DataFrame | None = None, **params: Any
    ) -> None:
        super().__init__(*columns, **params)
        self.codes = codes

    @classmethod
    def of(cls, tables: dict[str, DataFrame], default: int | None = None) -> "Lookup":
        """Build a lookup from one (value, code) table per column. Without `default`, use each table's row count."""
        sizes = [table.count() for table in tables.values()]
        codes = union_all(
            table.toDF("_value", "_code").selectExpr(
                f"{index} AS _column_no", "string(_value)", "bigint(_code)"
            )
            for index, table in enumerate(tables.values())
        )
        return cls(
            *tables,
            codes=codes,
            sizes=sizes,
            defaults=sizes if default is None else [default] * len(sizes),
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the lookup table alongside the params."""
        return _LookupWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and the lookup table."""
        return _LookupReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for index, (name, size, default) in enumerate(
            self._per_column("sizes", "defaults")
        ):
            codes = self.codes.filter(col("_column_no") == index).drop("_column_no")
            keyed_df = dataset.withColumn("_value", col(name).cast("string"))
            joined_df = join_lookup(keyed_df, codes, ["_value"], size, "left")
            dataset = joined_df.withColumn(name, coalesce("_code", lit(default))).drop(
                "_value", "_code"
            )
        return dataset


class _LookupWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _LookupReader(DefaultParamsReader):
    def load(self, path: str) -> Lookup:
        lookup = super().load(path)
        lookup.codes = self.sparkSession.read.schema(_CODES_SCHEMA).parquet(
            f"{path}/codes"
        )
        return lookup


class LabelEncoder(BaseStage, Estimator):
    """Fit an encoder that maps a column's n sorted distinct values to 0..n-1. Null and unseen values map to n."""

    def _fit(self, dataset: DataFrame) -> Lookup:
        def build_codes(name: str) -> DataFrame:
            distinct_df = dataset.select(name).dropna().distinct()
            return with_row_numbers(distinct_df, [name], "_place").select(
                name, col("_place") - 1
            )

        return Lookup.of({name: build_codes(name) for name in self.getInputCols()})


class RankTierEncoder(BaseStage, Estimator):
    """Rank values by descending max of `by` and bin them into equal-size tiers from 0. Null and unseen values get -1."""

    by = _make_param(
        "by",
        "the SQL expression on the training rows that values are ranked by; ties go to the smaller value",
    )
    tiers = _make_param("tiers", "the number of tiers; the last takes the remainder")

    def _fit(self, dataset: DataFrame) -> Lookup:
        def build_tiers(name: str) -> DataFrame:
            max_score = F.max(expr(self.getOrDefault("by"))).alias("_best")
            scores_df = (
                dataset.filter(col(name).isNotNull()).groupBy(name).agg(max_score)
            )
            ranked_df = with_row_numbers(
                scores_df, [desc("_best"), name], "_place", "_values"
            )
            tier = equal_size_tier(
                col("_place") - 1, col("_values"), self.getOrDefault("tiers")
            )
            return ranked_df.select(name, tier)

        return Lookup.of(
            {name: build_tiers(name) for name in self.getInputCols()}, default=-1
        )


class FeatureAssembler(BaseStage, HasOutputCol, Transformer):
    """Assemble non-null numeric, boolean and dense or sparse vector columns into the vector column `outputCol`."""

    positions = _make_param(
        "positions", "if set, the entries that are kept, in this order"
    )
    dropped = _make_param(
        "dropped", "if set, the working columns that are removed afterwards"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        nonempty_cols = [
            name
            for name in columns
            if dataset.schema[name].metadata.get("ml_attr", {}).get("num_attrs") != 0
        ]
        assembled_df = VectorAssembler(
            inputCols=nonempty_cols, outputCol="_whole"
        ).transform(dataset)
        vector_col = "_whole"
        if self.isSet("positions"):
            slicer = VectorSlicer(
                inputCol=vector_col,
                outputCol="_kept",
                indices=self.getOrDefault("positions"),
            )
            assembled_df = slicer.transform(assembled_df)
            vector_col = "_kept"
        drop_cols = self.getOrDefault("dropped") if self.isSet("dropped") else []
        return (
            assembled_df.drop(*drop_cols)
            .withColumn(self.getOutputCol(), col(vector_col))
            .drop("_whole", "_kept")
        )
