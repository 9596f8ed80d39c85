import pytest

from visitlore import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
    assert "read_entries" not in help_text


def test_job_parameters_map_to_cli_options(spark, tiny_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "training_limit",
            "--data-dir",
            tiny_dir,
            "--rows",
            "3",
            "--result-dir",
            result_dir,
        ]
    )
    assert spark.read.parquet(result_dir).count() == 3
