"""Plan shape: no cartesian products or nested-loop joins, and no
row-at-a-time Python evaluation; Arrow-batched Python only in the jobs that
need a whole small object per group."""

import pytest

from airlens.plans import maps, study

# Jobs whose groups are whole small objects (one image, one surface's
# system) and therefore run pandas code in Arrow batches.
ARROW_JOBS = {"largest_region": maps.largest_region, "map_image_render": maps.map_image_render,
              "kriging_surface": study.kriging_surface, "spline_surface": study.spline_surface}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ARROW_JOBS))
def test_python_only_in_grouped_pandas(spark, small, name):
    plan = _plan(ARROW_JOBS[name](spark, small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, f"{name}: {node}"
    assert "FlatMapGroupsInPandas" in plan
