"""Exact medians against sorted lists of made-up numbers."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from tarmac.operators import median as module
from tarmac.operators.median import exact_median


def test_medians_equal_those_of_sorted_lists(spark, monkeypatch):
    monkeypatch.setattr(module, "BINS", 16)
    r = random.Random(4)
    rows = [("hot", 1, r.randrange(-(10**9), 10**9)) for _ in range(5000)] + [("hot", 2, r.choice([-7, 0, 3])) for _ in range(1000)]
    rows += [(None, 1, 5), (None, 1, 6), ("one", 1, -(2**40)), ("two", None, 2**40), ("two", None, -(2**40)), ("none", 1, None)]
    groups = defaultdict(list)
    for a, b, value in rows:
        if value is not None:
            groups[a, b].append(value)
    frame = spark.createDataFrame(rows, "a string, b int, value bigint")
    found = {(x.a, x.b): (x.rows, x.median) for x in exact_median(frame, ["a", "b"], "value").collect()}
    assert found == {k: (len(v), median(v)) for k, v in groups.items()}
    assert exact_median(frame.limit(0), ["a"], "value").count() == 0
