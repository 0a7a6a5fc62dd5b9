"""The command line runs the report job into a store."""

from __future__ import annotations

from pagewatch.__main__ import main
from pagewatch.sources import sinks


def test_report_command(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    main(["report", "--data", small_dir, "--as-of", "2026-03-05 14:30:00", "--store", store])
    assert sinks.read_report(spark, f"{store}/bots", "bots").count() == 1
    assert sinks.read_report(spark, f"{store}/top_users", "top_users").count() == 1
