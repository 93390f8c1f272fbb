"""Reading CSV files from disk into the line table, and the missing-input check."""

from __future__ import annotations

import os
import tempfile

import pytest
from skyfare.sources.csv_files import read_csv_lines
from skyfare.sources.tables import InputMissingError, input_presence


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)
    return path


def test_line_numbers_hold_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="skyfare-csv-")
    # Made-up files: one long enough to be cut into several splits, one with CRLF ends.
    long_lines = ["h1,h2"] + [f"row{i},{'x' * 40}" for i in range(5000)]
    a = _write(folder, "a.csv", long_lines)
    b = _write(folder, "b.csv", ["h1,h2", "1,2", "", "3,4"], end="\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_csv_lines(spark, [a, b]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file: dict[str, dict[int, str]] = {}
    for r in got:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_number"]] = r["line"]
    assert by_file["a.csv"] == {i + 1: s for i, s in enumerate(long_lines)}
    assert [by_file["b.csv"][i].rstrip("\r") for i in (1, 2, 3, 4)] == ["h1,h2", "1,2", "", "3,4"]


def test_missing_input_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="skyfare-csv-")
    with pytest.raises(InputMissingError):
        read_csv_lines(spark, [os.path.join(folder, "absent.csv")])
    _write(folder, "here.csv", ["a"])
    rows = input_presence(spark, ["here.csv", "absent/x.csv"], root=folder).collect()
    assert {r["path"]: r["found"] for r in rows} == {"here.csv": True, "absent/x.csv": False}
