"""One CSV file read by many tasks. All values are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from silverloom.schema import EXPORT_COLUMNS
from silverloom.sources.bronze import SOURCE_ORDER, read_export_csv
from silverloom.sources.csv_records import split_records


@pytest.fixture()
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that most of them start inside a quoted field."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write_file(path: str, rows: list[list], end: str = "\n") -> None:
    with open(path, "w", newline="") as out:
        out.write("id,title" + end)
        csv.writer(out, lineterminator=end).writerows(rows)


def test_records_with_line_breaks_at_the_cuts(spark, scratch, small_blocks):
    draw = random.Random(1)
    parts = ["\n", '"', ",", "word ", "\n\n", "é漢", "\r", '"\n"']
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    expected = {}
    for file in range(2):
        rows = []
        for k in range(120):
            texts = ["".join(draw.choice(parts) for _ in range(draw.choice([0, 3, 40, 400 * (k % 50 == 7)]))) for _ in range(2)]
            rows.append([1000 * file + k, texts[0], *[""] * 7, texts[1], *[""] * 30])
            expected[1000 * file + k] = tuple(t or None for t in texts)
        write_file(os.path.join(folder, f"{file}.csv"), rows)
    found = read_export_csv(spark, folder, with_source_order=True, work_dir=os.path.join(scratch, "work"))
    assert found.columns == [*EXPORT_COLUMNS, *SOURCE_ORDER]
    rows = found.orderBy(*SOURCE_ORDER).collect()
    assert {r.game_id: (r["name"], r.about_the_game) for r in rows} == expected
    assert [r.game_id for r in rows] == sorted(expected)
    assert found.select("source_file", "source_block").distinct().count() > 50
    plain = read_export_csv(spark, folder)
    assert plain.exceptAll(found.select(*plain.columns)).isEmpty() and plain.count() == len(rows)


@pytest.mark.parametrize("fields", [["7", "short record"], ["not a number", *[""] * 39], ["7", *[""] * 40]])
def test_malformed_records_stop_the_job(spark, scratch, small_blocks, fields):
    write_file(f"{scratch}/in.csv", [["1", "long" * 100, *[""] * 38], fields])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_export_csv(spark, f"{scratch}/in.csv", work_dir=f"{scratch}/work").collect()


def test_windows_line_ends_blank_lines_and_headers_alone(spark, scratch, small_blocks):
    write_file(f"{scratch}/in.csv", [["1", "a\r\nb", *[""] * 38], [], ["2", "c" * 300, *[""] * 38]], "\r\n")
    rows = read_export_csv(spark, f"{scratch}/in.csv", line_separator="\r\n", work_dir=f"{scratch}/work").collect()
    assert [(r.game_id, r["name"]) for r in rows] == [(1, "a\r\nb"), (2, "c" * 300)]
    write_file(f"{scratch}/none.csv", [])
    assert split_records(spark, f"{scratch}/none.csv", f"{scratch}/again").agg(F.count("record")).first()[0] == 0
