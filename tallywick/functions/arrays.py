"""Arrays of doubles: native expressions on them, and their NumPy view inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def array_sum(values: Column | str) -> Column:
    """The sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product of two arrays of the same length."""
    return array_sum(zip_with(left, right, lambda x, y: x * y))


def to_numpy_rows(arrays: pa.ListArray) -> np.ndarray:
    """View an Arrow column of equally long arrays as a two-dimensional NumPy array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def from_numpy_rows(rows: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`to_numpy_rows`."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
