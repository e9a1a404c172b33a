import inspect

import pytest

from tallyhouse import cli
from tallyhouse.library.expected_sql import OVERDUE_MEMBERS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_every_job_accepts_spark_and_data_dir_and_appears_in_help(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in cli.JOBS.items():
        bound = inspect.signature(job).bind("session", "folder")
        assert list(bound.arguments) == ["spark", "data_dir"]
        assert name in help_text


def test_options_are_passed_to_job_and_result_is_written(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "library.overdue_members",
            awkward.path,
            "--today",
            "2025-08-01",
            "--output",
            output_path,
        ]
    )
    expected_sql = OVERDUE_MEMBERS.replace("2026-01-01", "2025-08-01")
    awkward.assert_matches(spark.read.parquet(output_path), expected_sql)


def test_sql_command_resolves_unqualified_table_names(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    query = "SELECT genre, count(*) AS titles FROM books GROUP BY genre"
    cli.main(["sql", awkward.path, "library", query, "--output", output_path])
    awkward.assert_matches(spark.read.parquet(output_path), query)


def test_rejected_batch_exits_with_error_message(awkward):
    with pytest.raises(
        SystemExit, match="Nothing was written. Salary decrease not allowed"
    ):
        cli.main(["hr.reject_salary_drop", awkward.path, "--strict"])
