"""File readers and typed loads, on files each test writes to its own folder."""

from __future__ import annotations

import os

import pytest

from quarry.sources import files


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_reader_bom_quotes_and_empty_cells(spark, scratch):
    # A made-up standings file for the test.
    _write(f"{scratch}/csv", "s.csv", '﻿Team,Rank,GD\r\n"Stone & Co, ""Ltd""",1,-3\r\n"Two\nLines",,5')
    rows = files.read_csv_files(spark, f"{scratch}/csv").orderBy("GD").collect()
    assert list(rows[0].asDict()) == ["Team", "Rank", "GD"]
    assert (rows[0].Team, rows[0].Rank, rows[0].GD) == ('Stone & Co, "Ltd"', "1", "-3")
    assert (rows[1].Team, rows[1].Rank) == ("Two\nLines", "")


def test_text_files_are_whole_documents(spark, scratch):
    _write(f"{scratch}/html", "a.html", "﻿<p>x</p>\n\n  ")
    rows = files.read_text_files(spark, f"{scratch}/html").collect()
    assert [r.content for r in rows] == ["<p>x</p>"]


def test_typed_load_rejects_bad_values_and_formats(spark, scratch):
    _write(f"{scratch}/s", "shows.csv", "id,year\n1,abc\n")
    bad = [files.Source("shows", f"{scratch}/s", "CSV", {"id": "keyword", "year": "short"})]
    with pytest.raises(Exception, match="not a short"):
        files.load_sources(spark, bad, f"{scratch}/out").collect()
    with pytest.raises(ValueError, match="unsupported"):
        files.load_sources(spark, [files.Source("x", f"{scratch}/s", "XML")], f"{scratch}/out")
