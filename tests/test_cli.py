"""The command line runs a named job with parameters and writes its result."""

import os
import subprocess
import sys

from kubecast import cli


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    assert {"container_utilization_report", "arima_backtest", "stream_find_duplicates"} <= set(jobs)


def test_run_job_with_parameters(spark, sf0001, tmp_path):
    out = str(tmp_path / "preview")
    cli.main(["preview", sf0001, "--param", "n=2", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and max(r["pos"] for r in rows) == 2


def test_submitted_settings_survive():
    code = ("from kubecast.session import build_session; s = build_session(); "
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'), s.conf.get('spark.sql.session.timeZone'))")
    submit = "--master local[3] --conf spark.sql.shuffle.partitions=500 --conf spark.ui.enabled=false pyspark-shell"
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit},
                         capture_output=True, text=True, timeout=120)
    assert "GOT local[3] 500 UTC" in out.stdout
