"""Exported CSV tables have exactly one header line where one file is asked for, even when empty."""

import glob

import pytest
from pyspark.sql import functions as F

from revlake.sources.sinks import csv_export, write_csv


def lines_of(path):
    return [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8").read().splitlines()]


@pytest.mark.parametrize("single", [True, False])
def test_empty_table_keeps_its_header(spark, scratch_dir, single):
    assert write_csv(spark.range(0), f"{scratch_dir}/out", single_file=single) == 0
    assert lines_of(f"{scratch_dir}/out") == ["id"]


def test_one_sorted_partition_makes_one_sorted_file(spark, scratch_dir):
    df = spark.range(50).repartition(1).sortWithinPartitions(F.desc("id"))
    back = csv_export(df, f"{scratch_dir}/out")
    assert lines_of(f"{scratch_dir}/out") == ["id", *map(str, range(49, -1, -1))]
    assert back.count() == 50
