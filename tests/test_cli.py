"""The command line runs a job and writes its result."""

import os

from lexistream.__main__ import main
from lexistream.jobs import JOBS


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["user_top_words", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["user_id", "rank", "lemma", "n_checks"]


def test_cli_rejects_unknown_jobs():
    assert main(["no_such_job", "x", "y"]) == 2
    assert "user_top_words" in JOBS
