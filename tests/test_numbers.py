"""Test number formatting against Java's formatter."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string

from tallywick.functions.numbers import format_double


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(0)
    samples = rng.standard_normal(20_000) * 10.0 ** rng.integers(-12, 18, 20_000)
    integers = rng.integers(0, 10 ** rng.integers(1, 13, 3_000))
    ties = np.concatenate([(integers + 0.5) / 10**decimals for decimals in (1, 3, 9)])
    edge_cases = [0.0, 5e-324, 0.9996, 102.35, 1e11, 1e19, 1e308, np.inf, np.nan]
    numbers = np.r_[
        samples, ties, np.nextafter(ties, 0), np.nextafter(ties, np.inf), edge_cases
    ]
    return spark.createDataFrame(pa.table({"v": [*numbers, *-numbers, None]}))


@pytest.mark.parametrize("java_format", ["%.1f", "%.3f", "%.9f", "%.0f", "%8.2e"])
def test_format_double_matches_format_string(values, java_format):
    is_equal = format_double("v", java_format).eqNullSafe(
        format_string(java_format, "v")
    )
    assert values.repartition(4).filter(~is_equal).take(3) == []
