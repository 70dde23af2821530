"""The parallel CSV reader against Python's csv module."""

import csv
import random

import pytest

from saleslens.sources import split_csv
from saleslens.sources.split_csv import read_split_csv


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of about 200 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def rows(frame):
    return sorted(tuple(v or "" for v in r) for r in frame.collect())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_over_many_blocks(spark, small_blocks, tmp_path, end):
    rng = random.Random(len(end))
    pieces = ["a", "b c", '"', '""', ",", "\n", "\n\n", "é😀", " ", "x" * 150, '\n"', "line\nbreak, and\nmore\n"]
    written = [["".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(3)] for _ in range(300)]
    written = [row for row in written if any(row)]
    path = tmp_path / "export.csv"
    with open(path, "w", newline="", encoding="utf-8-sig") as f:
        csv.writer(f, lineterminator=end).writerows([["id", "a b", "note"], *written])
    (frame,) = read_split_csv(spark, str(path))
    assert frame.columns == ["id", "a b", "note"]
    assert rows(frame) == sorted(map(tuple, written))
    assert len(spark.read.text(str(path)).inputFiles()) == 1 < spark.read.text(str(path)).rdd.getNumPartitions()


def test_files_with_other_headers_and_missing_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,"b"\n1,2\n"3\n4",5\n')
    (tmp_path / "two.csv").write_text("b,a\r\n6,7\r\n")
    (tmp_path / "three.csv").write_text("a,b\n")
    frames = {tuple(f.columns): rows(f) for f in read_split_csv(spark, str(tmp_path)) if f.count()}
    assert frames == {("a", "b"): [("1", "2"), ("3\n4", "5")], ("b", "a"): [("6", "7")]}
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_split_csv(spark, str(tmp_path / "none.csv"))


def test_records_over_many_pieces_of_one_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(split_csv, "PIECE_LINES", 4)
    written = [[str(i), "line\n" * (i % 7), 'a "b"'] for i in range(200)]
    with open(tmp_path / "export.csv", "w", newline="") as f:
        csv.writer(f).writerows([["id", "lines", "note"], *written])
    (frame,) = read_split_csv(spark, str(tmp_path / "export.csv"))
    assert rows(frame) == sorted(map(tuple, written))
