"""The command-line entry runs the ETL and the report job end to end."""

from __future__ import annotations

import os

from revlake import cli


def test_cli_full_run(spark, data_root, scratch_dir):
    assert cli.main(["full-run", "--source", f"{data_root}/odd", "--lake", f"{scratch_dir}/lake",
                     "--out", f"{scratch_dir}/out"]) == 0
    assert os.path.isdir(f"{scratch_dir}/lake/analytics/sales_by_year")
    assert any(f.endswith(".html") for f in os.listdir(f"{scratch_dir}/out"))


def test_cli_incremental(spark, data_root, scratch_dir):
    assert cli.main(["incremental", "--snapshot", f"{data_root}/odd/order_header.parquet",
                     "--changes", f"{data_root}/odd/order_header_changes.parquet",
                     "--into", f"{scratch_dir}/snaps"]) == 0
    assert os.path.exists(f"{scratch_dir}/snaps/v=000001/_SUCCESS")
