"""Read image files as rows of `height`, `width` and greyscale `pixels` (0 to 255, in row-major order)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, substring_index

# ITU-R BT.601 luma coefficients, in BGR order.
LUMA_WEIGHTS = (0.114, 0.587, 0.299)


def _to_greyscale(data: bytes, channels: int) -> np.ndarray:
    pixels = np.frombuffer(data, np.uint8).reshape(-1, max(channels, 1))
    return (
        pixels[:, 0] if channels <= 1 else np.rint(pixels[:, :3] @ LUMA_WEIGHTS)
    ).astype(np.int32)


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read PNG, JPEG, BMP or GIF files as greyscale images with their `file_name`. Corrupt files have no pixels."""

    @pandas_udf("array<int>")
    def to_greyscale_udf(data: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series(map(_to_greyscale, data, channels))

    images_df = spark.read.format("image").load(folder)
    return images_df.select(
        substring_index("image.origin", "/", -1).alias("file_name"),
        "image.height",
        "image.width",
        to_greyscale_udf("image.data", "image.nChannels").alias("pixels"),
    )
