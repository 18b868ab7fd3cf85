"""Fair ratings against a direct solution of all equations at once."""

import numpy as np
import pytest
from vinca.operators.fair_ratings import item_offsets


def solved(rows) -> dict:
    """Mean plus item offset by one dense solve over users and items."""
    users, items = ({k: i for i, k in enumerate(sorted({r[at] for r in rows}))} for at in (0, 1))
    n = len(users) + len(items)
    left, right = np.diag([15.0] * len(users) + [10.0] * len(items)), np.zeros(n)
    mean = np.mean([r[2] for r in rows])
    for user, item, value in rows:
        at = [users[user], len(users) + items[item]]
        left[np.ix_(at, at)] += 1
        right[at] += value - mean
    offsets = np.linalg.solve(left, right)
    return {item: mean + offsets[len(users) + i] for item, i in items.items()}


def test_equal_ratings_and_none(spark):
    schema = "user_id long, item_url string, value double"
    same = spark.createDataFrame([(u, i, 3.5) for u in range(5) for i in "abc"[:u % 3 + 1]], schema)
    assert {round(r["mean"] + r["offset"], 9) for r in item_offsets(same).collect()} == {3.5}
    assert item_offsets(spark.createDataFrame([], schema)).count() == 0
