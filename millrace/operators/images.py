"""Normalisation and filtering of greyscale images stored as `height`, `width` and row-major `pixels`."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    pandas_udf,
)

from millrace.functions.columns import ColumnOrName
from millrace.operators.matrices import pieces, to_lists, to_matrix

WHITE = 255


def is_grey_image(pixels: ColumnOrName, size: Column | int) -> Column:
    """Return true for arrays of exactly `size` values from 0 to 255."""
    # `array_contains` returns null, not false, when there is no match and the array contains a null.
    has_no_nulls = ~array_contains(pixels, -1)
    return (
        (F.size(pixels) == size)
        & (array_min(pixels) >= 0)
        & (array_max(pixels) <= WHITE)
        & has_no_nulls
    )


def convolve(
    images: np.ndarray, kernels: np.ndarray, stride: int = 1, same: bool = True
) -> np.ndarray:
    """Cross-correlate images (image, row, column, channel) with kernels (row, column, input, output).

    With `same`, images are zero-padded so that every stride produces an output. If the padding is odd, the extra
    row or column goes at the bottom or right.
    """
    if same:
        axis_sizes = zip(images.shape[1:3], kernels.shape[:2], strict=True)
        padding = [
            max(kernel_size - 1 - (image_size - 1) % stride, 0)
            for image_size, kernel_size in axis_sizes
        ]
        images = np.pad(
            images,
            [(0, 0), *((total // 2, total - total // 2) for total in padding), (0, 0)],
        )
    patches = sliding_window_view(images, kernels.shape[:2], axis=(1, 2))[
        :, ::stride, ::stride
    ]
    return np.tensordot(patches, kernels, axes=([4, 5, 3], [0, 1, 2]))


def max_pool(images: np.ndarray) -> np.ndarray:
    """Apply 2x2 max pooling, dropping incomplete blocks."""
    pooled_rows = np.maximum(images[:, :-1:2], images[:, 1::2])
    return np.maximum(pooled_rows[:, :, :-1:2], pooled_rows[:, :, 1::2])


def feature_map(
    pixels: ColumnOrName,
    image_size: int,
    kernel: Sequence[Sequence[int]],
    stride: int,
    same: bool,
    pooled: bool = False,
) -> Column:
    """Filter a square image with an integer kernel; `pooled` adds a ReLU and 2x2 max pooling."""
    kernels = np.array(kernel, np.float64)[:, :, None, None]

    @arrow_udf("array<int>")
    def filter_images(images: pa.Array) -> pa.Array:
        def filter_chunk(chunk: np.ndarray) -> np.ndarray:
            feature_maps = convolve(chunk.astype(np.float64), kernels, stride, same)
            return (
                np.maximum(max_pool(feature_maps), 0) if pooled else feature_maps
            ).astype(np.int32)

        batch = to_matrix(images).reshape(-1, image_size, image_size, 1)
        return to_lists(
            np.concatenate(
                [
                    filter_chunk(batch[chunk])
                    for chunk in pieces(
                        len(batch), image_size * image_size * kernels.size
                    )
                ]
            )
        )

    return filter_images(pixels)


def normalise_photo(
    height: ColumnOrName,
    width: ColumnOrName,
    pixels: ColumnOrName,
    image_size: int,
    box_size: int,
) -> Column:
    """Convert a photo of dark writing to a light-on-black square image, `image_size` pixels per side.

    The foreground is segmented with Otsu's threshold, scaled to fit a square of `box_size` pixels, and centred on
    its centre of mass. Integer arithmetic keeps the output identical across machines.
    """

    def normalise(num_rows: int, num_cols: int, values: np.ndarray) -> np.ndarray:
        resized = _resize(
            WHITE - values.astype(np.int64).reshape(num_rows, num_cols),
            image_size,
            image_size,
        )
        canvas = np.zeros((image_size, image_size), np.int64)
        if resized.min() < resized.max():
            foreground = _fit(
                np.where(resized > _otsu_threshold(resized), WHITE, 0), box_size
            )
            top, left = ((image_size - length + 1) // 2 for length in foreground.shape)
            canvas[
                top : top + foreground.shape[0], left : left + foreground.shape[1]
            ] = foreground
        return (
            (_centre_image(canvas) if canvas.any() else canvas).astype(np.int32).ravel()
        )

    @pandas_udf("array<int>")
    def normalise_photos(
        heights: pd.Series, widths: pd.Series, pixel_arrays: pd.Series
    ) -> pd.Series:
        return pd.Series(map(normalise, heights, widths, pixel_arrays))

    return normalise_photos(height, width, pixels)


def _round_ratio[Number: (int, np.ndarray)](
    numerator: Number, denominator: int
) -> Number:
    """Divide and round half up."""
    return (2 * numerator + denominator) // (2 * denominator)


def _resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize by bilinear interpolation between pixel centres, clamping at the edges."""

    def compute_weights(old_size: int, new_size: int) -> np.ndarray:
        scale = 2 * new_size
        centres = np.clip(
            (2 * np.arange(new_size) + 1) * old_size - new_size,
            0,
            (old_size - 1) * scale,
        )
        return np.maximum(
            scale - np.abs(centres[:, None] - np.arange(old_size) * scale), 0
        )

    return _round_ratio(
        compute_weights(image.shape[0], height)
        @ image
        @ compute_weights(image.shape[1], width).T,
        4 * height * width,
    )


def _otsu_threshold(image: np.ndarray) -> int:
    """Return the lowest grey level that maximises the between-class variance."""
    levels, counts = np.unique(image, return_counts=True)
    cumulative_count = counts.cumsum()[:-1]
    cumulative_sum = (counts * levels).cumsum()[:-1]
    scaled_mean_diff = (
        image.sum() * cumulative_count - image.size * cumulative_sum
    ).astype(np.float64)
    return levels[
        np.argmax(
            scaled_mean_diff**2 / (cumulative_count * (image.size - cumulative_count))
        )
    ]


def _fit(foreground: np.ndarray, box_size: int) -> np.ndarray:
    rows, columns = np.nonzero(foreground)
    cropped = foreground[rows.min() : rows.max() + 1, columns.min() : columns.max() + 1]
    return _resize(
        cropped,
        *(
            max(_round_ratio(box_size * length, max(cropped.shape)), 1)
            for length in cropped.shape
        ),
    )


def _centre_image(image: np.ndarray) -> np.ndarray:
    size, mass = len(image), image.sum()
    shift_y, shift_x = (
        _round_ratio(size // 2 * mass - image.sum(axis) @ np.arange(size), mass)
        for axis in (1, 0)
    )
    return np.pad(image, size)[
        size - shift_y : 2 * size - shift_y, size - shift_x : 2 * size - shift_x
    ]
