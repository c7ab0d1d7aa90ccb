"""Exact medians from bins, and key ranges that hold about the same number of rows."""

import random
import statistics

import duckdb
import pytest

from cardlake.operators.imputation import exact_median


@pytest.mark.parametrize("bins", [2, 7, 1000])
def test_median_agrees_with_a_sort(spark, bins):
    choose = random.Random(bins)
    tables = [
        [choose.gauss(40, 9) for _ in range(301)], [choose.gauss(40, 9) for _ in range(300)], [5.0] * 7 + [6.0] * 7,
        [1e-300, 1.0, 1.0 + 2**-52, 1e300], [-1.7e308, 1.7e308, 0.1], [float("inf")] * 3 + [2.0], [float("-inf"), float("-inf"), 1.0], [3.0],
    ]
    for values in tables:
        df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
        assert exact_median(df, "v", bins) == statistics.median(values)
    assert exact_median(spark.createDataFrame([], "v double"), "v") is None
