"""Records of one CSV file read by many tasks, against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from basketry.sources.csv_records import read_csv_records


def _records(spark, path, split_bytes):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, str(split_bytes))
        df = read_csv_records(spark, str(path))
        return df.select("block").distinct().count(), sorted(tuple(next(csv.reader(io.StringIO(r["record"], newline="")))) for r in df.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 20])
def test_same_records_however_the_file_is_split(spark, scratch_dir, split_bytes):
    draw = random.Random(8)
    # made-up fields for the test: line breaks, doubled quotes, commas, other scripts, and one field longer than several splits
    field = lambda: "".join(draw.choice(['"', "\n", ",", "a", "é", "語", " ", '""', "\n\n"]) for _ in range(draw.choice([0, 3, 12])))
    rows = [[str(i), field(), field()] for i in range(400)] + [["long", "line\n" * 700, '"'], ["last", "", "x"]]
    path = scratch_dir / f"split-{split_bytes}.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    blocks, got = _records(spark, path, split_bytes)
    assert got == sorted(map(tuple, rows)) and (blocks > 5 or split_bytes == 1 << 20)


def test_other_line_ends_blank_lines_and_an_open_quote(spark, scratch_dir):
    path = scratch_dir / "odd.csv"
    path.write_bytes(b'a,b\r\n\r\n\nc,"d\ne"\r\nf,"never closed\nx')
    assert sorted(r["record"] for r in read_csv_records(spark, str(path)).collect()) == ["a,b", 'c,"d\ne"', 'f,"never closed\nx']
    (scratch_dir / "empty.csv").write_text("")
    assert read_csv_records(spark, str(scratch_dir / "empty.csv")).count() == 0
