import threading

import pytest
from offerlens.operators.order import split_sizes
from offerlens.plans.features import FEATURES


def test_split_sizes_exact():
    assert split_sizes(11) == (8, 1, 2)
    assert split_sizes(15) == (12, 1, 2)
    assert split_sizes(150) == (120, 15, 15)


def _separable(spark, n=400):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        a, b = rnd.random(), rnd.random()
        rows.append((f"p{i:04d}", i, a, b, 1.0 if a + b > 1 else 0.0))
    return spark.createDataFrame(rows, "person string, profile_row_id long, x1 double, x2 double, completed double")
