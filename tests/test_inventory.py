import pytest

from inventa.plans import inventory as inv
from tests.oracle import assert_same

CASES = [
    (inv.workspace_list_job, inv.WORKSPACE_LIST_SQL),
    (inv.dataset_list_job, inv.DATASET_LIST_SQL),
    (inv.report_list_job, inv.REPORT_LIST_SQL),
    (inv.distinct_workspaces_job, inv.DISTINCT_WORKSPACES_SQL),
    (inv.child_fetch_requests_job, inv.CHILD_FETCH_REQUESTS_SQL),
    (inv.union_records_job, inv.UNION_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, roots, job, sql, which):
    if which not in roots:
        pytest.skip("no such data folder")
    root = roots[which]
    assert_same(job(spark, root), root, sql)
