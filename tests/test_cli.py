"""The command line runs one analysis and writes its result."""

import tempfile

from pollpulse.__main__ import analyses, main


def test_lists_and_runs_an_analysis(spark, sf001, capsys):
    assert "approval_by_population" in analyses() and "run_reports" not in analyses()
    main(["--list"])
    assert "posting_gaps" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="pollpulse-cli-") + "/result"
    main(["net_approval_monthly", "--tables", sf001, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/polls.parquet") \
        .selectExpr("subject_id", "date_format(end_date, 'yyyy-MM')").distinct().count()
