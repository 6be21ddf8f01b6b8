"""Test CSV import and export against Python's csv module. The edge-case strings are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from kerbstone.jobs.exchange import export_registers
from kerbstone.schemas import ASSETS, LOCATIONS
from kerbstone.sources.data_folder import write_table
from tests.builders import table

EDGE_CASE_STRINGS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    " pad ",
    'q"q',
    '"',
    '""',
    "b\\",
    'b\\"c',
    "a,b\\",
]
EDGE_CASE_STRINGS += ["#x", "\t", "é", "ends\r", "\r"]
HEADER = ",".join(ASSETS.columns)


def read_records_by_file(path):
    records_by_file = []
    for csv_path in sorted(Path(path).glob("*.csv")):
        with csv_path.open(newline="", encoding="utf-8") as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


@pytest.mark.parametrize("write", [write_table])
def test_failed_write_preserves_existing_output(spark, tmp_path, write):
    def snapshot_files():
        return {
            file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
        }

    write(spark.range(5), str(tmp_path), "report")
    before = snapshot_files()
    failing_df = spark.range(1, numPartitions=1).filter(
        F.raise_error("stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        write(failing_df, str(tmp_path), "report")
    assert snapshot_files() == before
