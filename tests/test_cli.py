"""The command-line runner lists the jobs and writes a job's result."""

import pyarrow.parquet as pq

from feedrank import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "prepare_splits" in names and "saved_model_evaluate" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "profile")
    assert cli.main(["log_profile", f"{data_root}/sf0.001", out]) == 0
    rows = pq.read_table(out).to_pylist()
    assert len(rows) == 1 and rows[0]["num_interactions"] > 0
