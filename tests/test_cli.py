"""The command-line entry runs a job from input and output locations."""

from __future__ import annotations

import os

from tumbleweed.__main__ import main
from tumbleweed.plans import reports


def test_cli_runs_a_batch_job_and_resumes_a_stream(spark, sf_small, scratch_dir, capsys):
    assert main(["score-totals", sf_small, os.path.join(scratch_dir, "totals")]) == 0
    written = spark.read.parquet(os.path.join(scratch_dir, "totals", "totals"))
    expected = reports.score_totals(spark, sf_small)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    live = os.path.join(scratch_dir, "live")
    main(["live-score-totals", sf_small, live])
    main(["live-score-totals", sf_small, live])
    changelog = spark.read.parquet(os.path.join(live, "changelog"))
    assert changelog.count() == reports.score_changelog(spark, sf_small).count()
    assert "rows written" in capsys.readouterr().out
