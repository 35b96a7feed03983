import os

from marketlake.cli import JOBS, main
from tests.conftest import tables


def test_cli_saves_a_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "latest")
    assert main(["latest_time", tables("sf0.001"), "--save", out, "--output-dir", os.path.join(scratch_dir, "marts")]) == 0
    row = spark.read.parquet(out).first()
    assert row.latest_time.date() == row.anchor_date


def test_cli_knows_every_batch_job():
    assert "nightly_marts_run" in JOBS and "price_alert_check" in JOBS and len(JOBS) == len(set(JOBS.values()))
