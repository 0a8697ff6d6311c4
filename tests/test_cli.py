"""The command-line runners expose every job."""

from __future__ import annotations

from shoplytics import __main__ as batch_cli
from shoplytics.streaming import __main__ as stream_cli


def test_batch_runner_lists_the_jobs():
    jobs = batch_cli._jobs()
    for name in ["hot_category_top10", "page_flow_conversion", "ad_clicks_admitted",
                 "ad_click_trend", "action_tables_load", "typed_user_actions"]:
        assert name in jobs
    assert "typed_user_actions_with_rejects" not in jobs


def test_batch_runner_writes_rows(spark, sf0001, tmp_path):
    out = tmp_path / "dwell"
    batch_cli.main(["page_avg_dwell_time", "--data", sf0001, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0


def test_stream_runner_processes_a_landing_folder(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    spark.read.parquet(f"{sf0001}/ads_log.parquet").write.parquet(str(landing / "part-0"))
    work = tmp_path / "work"
    stream_cli.main(["click_counts", "--files", f"{landing}/*", "--work", str(work), "--once"])
    stored = spark.read.parquet(str(work / "store" / "batches")).count()
    assert stored > 0
