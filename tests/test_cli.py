"""Tests for the command-line interface, using synthetic customers and requests."""

import pytest

from cohorta.cli import main
from cohorta.schema import KEY
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("cohorta.cli.build_session", lambda master: spark)


def test_lists_and_runs_queries(spark, tmp_path, small_data_dir, capsys):
    main(["list"])
    main(["run", "etl_report", f"--tables={small_data_dir}"])
    stdout = capsys.readouterr().out
    assert "train_segmentation" in stdout and "customer_profiles" in stdout

    main(
        ["run", "etl_report", f"--tables={small_data_dir}", f"--save={tmp_path}/report"]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4
    with pytest.raises(SystemExit, match="no setting strict"):
        main(["run", "etl_report", f"--tables={small_data_dir}", "--strict"])
