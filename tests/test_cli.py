import os
import subprocess
import sys

import golden


def test_lists_jobs():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "adrank", "jobs"], capture_output=True, text=True,
                         check=True, cwd=repo).stdout.split()
    assert "run_day" in out and "top_ctr" in out and "stream_ctr_counts" in out


def test_run_day_command(spark, scratch):
    from adrank.__main__ import main
    root = golden.write_tables(spark, scratch + "/in")
    assert main(["run-day", "--tables", root, "--top-ctr", scratch + "/ctr", "--top-views",
                 scratch + "/views", "--run-date", "2024-05-03", "--k", "2"]) == 0
    rows = spark.read.parquet(scratch + "/views").collect()
    assert sorted((r.advertiser_id, r.product_id, r.views) for r in rows) == [("A", "p2", 4),
                                                                              ("B", "p1", 3)]
