"""Approximate profiles stay within their stated error of the exact answers."""

import math

import pytest

from berth.plans import profiling
from compare import duck
from conftest import dataset


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder):
    base = dataset(folder)
    con = duck(base)
    for row in profiling.approx_fare_age_quantiles(spark, base).collect():
        col = row["column"]
        values = sorted(v for (v,) in con.execute(
            f"SELECT {col} FROM passengers WHERE {col} IS NOT NULL AND NOT isnan({col})").fetchall())
        n = len(values)
        assert row["n"] == n
        target = max(1, math.ceil(row["q"] * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert ranks, "value must occur in the column"
        assert min(abs(r - target) for r in ranks) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent(spark, folder):
    base = dataset(folder)
    con = duck(base)
    for row in profiling.approx_distinct_values(spark, base).collect():
        col = row["column"]
        exact, non_null = con.execute(f"SELECT COUNT(DISTINCT {col}), COUNT({col}) FROM passengers").fetchone()
        assert row["n_non_null"] == non_null
        assert abs(row["approx_distinct"] - exact) <= 0.05 * exact
