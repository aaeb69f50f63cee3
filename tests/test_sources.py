"""Readers of raw text files: whole-file books, numbered lines, link lines, title lists."""

from __future__ import annotations

import os

from corpusgraph.sources.books import read_book_files
from corpusgraph.sources.lines import numbered_lines
from corpusgraph.sources.links import load_links, quarantined_links
from corpusgraph.sources.titles import read_title_file


def test_line_numbers_across_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "titles.txt")
    with open(path, "w") as fh:
        for i in range(1, 60001):
            fh.write("" if i % 1000 == 0 else f"title number {i}")
            fh.write("\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        frame = numbered_lines(spark, path)
        assert frame.rdd.getNumPartitions() > 5
        rows = frame.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 60000
    for r in rows:
        expected = "" if r.line_no % 1000 == 0 else f"title number {r.line_no}"
        assert r.value == expected
    titles = read_title_file(spark, path)
    assert titles.where("page_id = 1000").first().title == ""


def test_whole_book_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    texts = {"a.txt": "Author: A B\n*** S ***\nline one\nline two\n", "b.txt": "no marker\r\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    rows = {os.path.basename(r.path): r.raw for r in read_book_files(spark, folder).collect()}
    assert rows == texts


def test_link_lines(spark):
    # Made-up dump lines, including malformed ones and a redelivered copy.
    lines = [
        ("s", 1, "1: 2 3 3  x12 n/a 1"),
        ("s", 2, "2:"),
        ("s", 3, "2: "),
        ("s", 4, "no separator"),
        ("s", 5, "x: 4"),
        ("s", 6, "4: 5 "),
        ("s", 1, "1: 2 3 3  x12 n/a 1"),
        ("s", 7, ""),
    ]
    frame = spark.createDataFrame(lines, "source_file string, line_no long, value string")
    edges = sorted(tuple(r) for r in load_links(frame).collect())
    assert edges == [(1, 1), (1, 2), (1, 3), (1, 3), (4, 5)]
    bad = {r.line_no: r.reason for r in quarantined_links(frame).collect()}
    assert set(bad) == {2, 3, 4, 5, 7}
