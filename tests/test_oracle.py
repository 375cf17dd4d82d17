"""Each query against its reference SQL, on the 0.01 tables and on the copy with nulls and repeats."""

import os

import pytest

from tests import oracle_check as oc
from toxsurv.plans import queries as q
from toxsurv.plans import studies as st
from toxsurv.plans.oracle import oracle_queries

SQL = oracle_queries()
# The streaming job reads extract files from a landing folder; it is compared with this SQL elsewhere.
BATCH = sorted(n for n in SQL if n != "dispensing_stream_monthly")


def _query(name):
    return getattr(st, name, None) or getattr(q, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.exists(f"{folder}/ed_visits.parquet"):
        pytest.skip(f"no tables in {folder}")
    return folder, oc.duck(folder)


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    problems = oc.compare(_query(name)(spark, folder), con, SQL[name])
    assert not problems, "\n".join(problems)
