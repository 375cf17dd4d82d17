"""Physical-plan checks: no Python evaluation, no nested-loop or Cartesian joins, pushdown and pruning."""

import pytest

from toxsurv.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_query_names():
    import inspect
    return sorted(n for n, f in inspect.getmembers(q, inspect.isfunction)
                  if f.__module__ == q.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


@pytest.mark.parametrize("name", _all_query_names())
def test_no_python_or_pairwise_operators(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


@pytest.mark.parametrize("name", ["growth_drivers", "stratified_trends", "facility_trends", "top_volume_series",
                                  "poisoning_trends", "mental_health_trends", "stratum_annual_series"])
def test_visit_trend_queries_read_the_visits_once(spark, sf001, name):
    from toxsurv.plans import studies
    fn = getattr(q, name, None) or getattr(studies, name)
    assert _plan(fn(spark, sf001)).count("ed_visits.parquet") <= 1
