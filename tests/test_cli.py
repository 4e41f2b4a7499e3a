"""The command-line runner writes a job's result where asked."""

import os

from datasets import data_dir
from feedlens.__main__ import main


def test_job_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "stopwords")
    main(["job", "load_stopwords", "--tables", data_dir("sf0.001"), "--out", out])
    words = {r["word"] for r in spark.read.parquet(out).collect()}
    assert {"the", "show", "ask"} <= words


def test_lists_jobs(capsys):
    main(["jobs"])
    listed = capsys.readouterr().out
    assert "trending_keywords:" in listed and "run_stream:" in listed
