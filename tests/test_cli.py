"""The command-line runner writes a job's result where it is told."""

import tempfile

from inventa.__main__ import jobs, main
from inventa.plans import inventory
from tests.oracle import rows_of_spark
from tests.recorded_transport import record_answers


def test_every_job_is_listed():
    names = jobs()
    for name in ("dataset_list", "inventory_snapshot", "refresh_completion", "refresh_failure_risk", "linked_workspace_groups"):
        assert name in names


def test_runs_a_job_and_writes_its_result(spark, roots):
    root = roots["sf0.001"]
    out = tempfile.mkdtemp(prefix="run-") + "/dataset_list"
    assert main(["dataset_list", root, out, "--files", "2"]) == 0
    written = spark.read.parquet(out)
    assert rows_of_spark(written) == rows_of_spark(inventory.dataset_list_job(spark, root))
    assert len(written.inputFiles()) <= 2


def test_fetches_an_inventory_from_its_service(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    item = '{"value":[{"id":"%s","name":"n","reportType":"PowerBIReport","webUrl":"https://h/groups/w/x/%s"}]}'  # made-up answers
    answers = [("groups", item % ("w", "w")), ("groups/w/datasets", item % ("d", "d")), ("groups/w/reports", item % ("r", "r"))]
    record_answers(spark.createDataFrame([("GET", u, 200, b) for u, b in answers], "method string, url string, status_code int, body string"), f"{folder}/service")
    arguments = ["--set", "transport=tests.recorded_transport:RecordedTransport", "--set", f"landing={folder}/landing"]
    assert main(["fetch_inventory", f"{folder}/service", f"{folder}/summary", *arguments]) == 0
    assert {(r.table_name, r.row_count, r.written) for r in spark.read.parquet(f"{folder}/summary").collect()} == {
        (n, 1, True) for n in ("workspace_list", "dataset_list", "report_list")
    }
