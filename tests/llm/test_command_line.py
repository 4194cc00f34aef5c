from panelsmith.llm import jobs
from panelsmith.llm.__main__ import main
from tests.support import collect_sorted_rows


def test_runs_job_by_name_and_saves_result(spark, tiny_study, tmp_path):
    main(["secret_findings", tiny_study, "--save-as", f"{tmp_path}/found"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found")
    ) == collect_sorted_rows(jobs.secret_findings(spark, tiny_study))
