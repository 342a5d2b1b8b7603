"""Graph jobs say so when their rounds run out, and give no unfinished result."""

from __future__ import annotations

import pytest

from dockflow.operators.graph import connected_components, pagerank


def test_rounds_that_run_out_are_an_error(spark):
    chain = spark.createDataFrame([(k, k + 1, 1.0) for k in range(30)] + [(30, 0, 5.0), (3, 0, 2.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(chain, max_rounds=2, rounds_per_check=2)
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
