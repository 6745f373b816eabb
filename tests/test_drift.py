"""Drift of session features against their SQL and a brute-force statistic."""

import math
import random

import pytest

from sessionlens.operators.drift import feature_drift
from sessionlens.plans import labelling as lb
from tests.oracle import compare, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert compare(lb.session_feature_drift(spark, tables_dir), duck(tables_dir), lb.SESSION_FEATURE_DRIFT_SQL,
                   ["feature"]) == 6


def brute_force(a, b):
    """Largest difference between the shares at or below any value."""
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_drift_of_ties_missing_values_and_empty_sides(spark):
    draw = random.Random(2)
    usual = [float(draw.randint(0, 20)) for _ in range(400)]
    moved = [float(draw.randint(5, 30)) for _ in range(300)]
    odd = [None, math.nan, None]

    def table(*columns):
        names = ["same", "moved", "apart", "empty"]
        return spark.createDataFrame(list(zip(*columns)), ", ".join(f"{n} double" for n in names))

    nothing = [None] * 303
    a = table(usual[:300] + odd, usual[:300] + odd, [1.0] * 303, nothing)
    b = table(usual[:300] + odd, moved + odd, [2.0] * 303, [3.0] * 303)
    features = ["same", "moved", "apart", "empty"]
    one, other = ({r["feature"]: r for r in feature_drift(x, y, features).collect()} for x, y in ((a, b), (b, a)))
    assert one["same"]["drift"] == 0 and one["apart"]["drift"] == 1
    assert one["moved"]["drift"] == pytest.approx(brute_force(usual[:300], moved))
    assert one["moved"]["n_reference"] == 300 and one["moved"]["mean_new"] == pytest.approx(sum(moved) / 300)
    assert tuple(one["empty"])[1:] == (0, 303, None, 3.0, None)
    assert all(one[f]["drift"] == other[f]["drift"] for f in features)
    none = feature_drift(a.where("false"), b.where("false"), ["same"]).collect()
    assert [tuple(r) for r in none] == [("same", 0, 0, None, None, None)]
