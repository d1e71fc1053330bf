"""Tests that quantiles computed by bucket refinement match those from a full sort."""

import math
import random

import numpy as np
import pytest

from curbgrid.operators.quantiles import exact_quantiles
from tests.comparing import assert_same_rows
from tests.frames import create_df

QUANTILES = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}


@pytest.mark.parametrize("max_bucket_rows", [3, 100_000])
def test_quantiles_are_exact_across_distributions(spark, max_bucket_rows):
    rng = random.Random(4)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 300) for _ in range(500)],
        "packed": [1000 + rng.random() * 1e-9 for _ in range(500)],
        "mostly one value": [2.5] * 400 + [rng.uniform(2.4, 2.6) for _ in range(101)],
        "pair": [1.0, 2.0],
        "single": [0.0],
        None: [rng.gauss(0, 0.01) for _ in range(200)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [
        (name, invalid_value)
        for name in ("pair", "no values")
        for invalid_value in (None, math.nan, math.inf)
    ]
    result_df = exact_quantiles(
        create_df(spark, rows, "name string, value double"),
        ["name"],
        "value",
        QUANTILES,
        counts={"positive": "value > 0"},
        max_bucket_rows=max_bucket_rows,
    )
    expected = [
        (
            name,
            sum(v > 0 for v in values),
            *np.quantile(values, list(QUANTILES.values())).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df, expected, tolerance=1e-15)
