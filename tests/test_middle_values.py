"""The exact middle of a table found by narrowing, against sorted values. All numbers are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from folhaflow.operators.ranking import MIN_MIDDLE_VALUES, middle_bounds, middle_values


def test_equals_sorted_middle(spark):
    rng = random.Random(12)
    tables = [
        [5],
        [-3, 10],
        [rng.randint(-(10**12), 10**12) for _ in range(9001)],
        [0] * 500 + list(range(1, 501)),
    ]
    for values in tables:
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v long").coalesce(3).cache()
        n, bounds = df.agg(F.count("v"), middle_bounds("v")).first()
        ordered = sorted(values)
        expected = ordered[(n - 1) // 2], ordered[n // 2]
        assert middle_values(df, "v", n, bounds) == expected
        # From bounds that hold everything, it has to narrow them first.
        assert middle_values(df, "v", n, [ordered[0], ordered[-1]], MIN_MIDDLE_VALUES) == expected
