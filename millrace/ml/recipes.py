"""Feature recipes: branches of columns, each with its own pipeline stages, assembled into one feature vector.

recipe = FeatureRecipe([
    FeatureBranch(["width", "height"], [FillMean(), Ratio("width", "height", outputCol="aspect"), Standardise()]),
    FeatureBranch({"shade": "lower(colour)"}, [FillCommonest(), OneHot()]),
])
recipe.fit(train_df).save(path)
PipelineModel.load(path).transform(new_df)
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from millrace.execution import run_concurrently
from millrace.ml.stages import FeatureAssembler, ExpressionTransformer


class FeatureBranch(NamedTuple):
    """Input columns and the stages applied to them. Works on copies, so the input and other branches are unaffected.

    Attributes:
        columns: input column names, or a mapping from alias to SQL expression.
        steps: stages from the `stages` module, or any MLlib stage with input and output columns. They use branch-local
            column names, and a step without input columns receives all of the branch's columns so far.
        keep: the columns to include in the vector; defaults to all, in creation order.
    """

    columns: Sequence[str] | Mapping[str, str]
    steps: Sequence[Estimator | Transformer] = ()
    keep: Sequence[str] | None = None

    def pipeline(self, prefix: str) -> tuple[Pipeline, list[str]]:
        """Return the branch's pipeline and its column names, with `prefix` prepended to every name."""
        exprs = (
            self.columns
            if isinstance(self.columns, Mapping)
            else {name: f"`{name}`" for name in self.columns}
        )
        branch_cols = [prefix + name for name in exprs]
        stages = [
            ExpressionTransformer(
                expressions=dict(zip(branch_cols, exprs.values(), strict=True))
            )
        ]
        for step in self.steps:
            params = _prefix_column_params(step, prefix)
            if params.get("inputCols") == []:
                params["inputCols"] = branch_cols
            stages.append(
                step.copy({step.getParam(key): value for key, value in params.items()})
            )
            output_cols = (
                [params["outputCol"]]
                if "outputCol" in params
                else params.get("outputCols", [])
            )
            branch_cols = list(dict.fromkeys([*branch_cols, *output_cols]))
        return Pipeline(stages=stages), branch_cols


class FeatureRecipe(Estimator):
    """Fits branches concurrently and combines them into one `PipelineModel` that adds the vector column `output`.

    The vector concatenates the branches in order, optionally keeping only the indices in `positions`. The model leaves
    input columns unchanged and requires only those that the branches read.
    """

    def __init__(
        self,
        branches: Sequence[FeatureBranch],
        positions: Sequence[int] | None = None,
        output: str = "features",
    ) -> None:
        super().__init__()
        self.branches = branches
        self.positions = positions
        self.output = output

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        pipelines, feature_cols, temp_cols = [], [], []
        for index, branch in enumerate(self.branches):
            prefix = f"_branch_{index}_"
            pipeline, branch_cols = branch.pipeline(prefix)
            pipelines.append(pipeline)
            feature_cols += (
                branch_cols
                if branch.keep is None
                else [prefix + name for name in branch.keep]
            )
            temp_cols += branch_cols
        models = run_concurrently(
            dataset.sparkSession, lambda pipeline: pipeline.fit(dataset), pipelines
        )
        assembler_kwargs = (
            {} if self.positions is None else {"positions": list(self.positions)}
        )
        assembler = FeatureAssembler(
            *feature_cols, outputCol=self.output, dropped=temp_cols, **assembler_kwargs
        )
        return PipelineModel(
            [*(stage for model in models for stage in model.stages), assembler]
        )


def _prefix_column_params(
    step: Estimator | Transformer, prefix: str
) -> dict[str, str | list[str]]:
    """Return a step's explicitly set input and output column params, with `prefix` prepended to each column name."""
    keys = ("inputCol", "inputCols", "outputCol", "outputCols")
    params = {
        key: step.getOrDefault(key)
        for key in keys
        if step.hasParam(key) and step.isSet(key)
    }
    return {
        key: (
            prefix + value
            if isinstance(value, str)
            else [prefix + name for name in value]
        )
        for key, value in params.items()
    }
