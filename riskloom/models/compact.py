"""Lossless compression of feature rows for shuffling and sorting.

Most values in a feature matrix are missing, zero or small integers. Each row stores a two-bit type
tag per value, plus only the non-zero, non-missing values, in single precision where that is exact.

UDFs are nested functions so that executors do not need this package installed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_COMPACT_SCHEMA = "kinds binary, singles array<float>, doubles array<double>"


def compress_values(values: Column, width: int, limit: float) -> Column:
    """Compress `width` doubles, clipped to [-limit, limit]. Null and NaN are stored as missing."""

    def to_list_array(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()), matrix[mask]
        )

    def compress_batch(rows: pa.Array) -> pa.Array:
        matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
        doubles = matrix.clip(-limit, limit)
        singles = doubles.astype(np.float32)
        is_stored = ~np.isnan(doubles) & (doubles.view(np.int64) != 0)
        fits_float32 = singles == doubles
        type_tags = np.packbits(np.hstack([is_stored, fits_float32]), axis=1)
        fields = (
            pa.array([row.tobytes() for row in type_tags], pa.binary()),
            to_list_array(singles, is_stored & fits_float32),
            to_list_array(doubles, is_stored & ~fits_float32),
        )
        return pa.StructArray.from_arrays(fields, ["kinds", "singles", "doubles"])

    return arrow_udf(compress_batch, _COMPACT_SCHEMA)(values)


def decompress_values(compressed: Column, width: int, fill_value: float) -> Column:
    """Restore `width` doubles from `compress_values` output, using `fill_value` where missing."""

    def decompress_batch(rows: pa.Array) -> pa.Array:
        type_tags, singles, doubles = rows.flatten()
        packed = np.frombuffer(b"".join(type_tags.to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        bits = np.unpackbits(packed, axis=1, count=2 * width).view(bool)
        is_stored = bits[:, :width]
        fits_float32 = bits[:, width:]
        matrix = np.where(fits_float32, 0.0, fill_value)
        matrix[is_stored & fits_float32] = singles.flatten().to_numpy()
        matrix[is_stored & ~fits_float32] = doubles.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * width, matrix.ravel()
        )

    return arrow_udf(decompress_batch, "array<double>")(compressed)
