import pytest

from lendlake import cli
from tests.support import rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_passed_to_job(spark, messy_dir, out_dir):
    assert (
        cli.main(
            [
                "user_eligibility",
                messy_dir,
                "--loan-cap",
                "999",
                "--hold-cap",
                "999",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(out_dir).select("can_request").distinct()) == [
        (True,)
    ]


def test_sql_command_can_query_tables(messy_dir, capsys):
    assert cli.main(["sql", messy_dir, "SELECT count(*) AS n FROM loans"]) == 0
    assert "300" in capsys.readouterr().out


def test_exit_codes(messy_dir, capsys):
    assert cli.main(["reconcile", messy_dir, "--must-pass"]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(["build_database", messy_dir, "--kept-ratio", "1.5"])
    assert "kept_ratio must be" in capsys.readouterr().err


def test_help_lists_job_descriptions():
    assert "Name the most borrowed categories." in cli.build_parser().format_help()
