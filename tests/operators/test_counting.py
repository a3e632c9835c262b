import random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit
from millrace.operators import passes
from millrace.operators.images import convolve


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(0, 7, 1, 10).select(array("id", lit(1)).alias("values"))
    assert passes.TrainingRows(df, 7, 10).total(
        lambda matrix: matrix.sum(axis=0)
    ).tolist() == [21, 7]


@pytest.mark.parametrize(
    ("stride", "same", "expected"),
    [
        (1, False, [[1, 2, 3], [6, 7, 8], [11, 12, 13]]),
        (2, True, [[0, 0, 0], [5, 7, 9], [15, 17, 19]]),
    ],
)
def test_convolve_does_not_flip_kernel(stride, same, expected):
    kernel = np.array([[0, 1, 0], [0, 0, 0], [0, 0, 0]])[:, :, None, None]
    assert (
        convolve(np.arange(25).reshape(1, 5, 5, 1), kernel, stride, same)
        .squeeze()
        .tolist()
        == expected
    )
