"""Strict text readers on small hand-made lines, including malformed ones.

The lines below are made up for the test: each exercises one rule of the
grammar (signs, spaces, byte-order mark, carriage return, surplus fields,
trailing comma, out-of-range numbers)."""

from __future__ import annotations

import pytest

from graphmat.sources import text

SCHEMA = "file_name string, line_no bigint, kind string, line string"


def lines(spark, kind, *texts):
    return spark.createDataFrame([("f.txt", k + 1, kind, t) for k, t in enumerate(texts)], SCHEMA)


def parsed(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_no").collect()]


def test_edges(spark):
    df = text.read_edges(
        lines(
            spark,
            "edges",
            "5,7",
            "5,7,9",
            "+5,-7",
            "5,7\r",
            "5,7\r\r",
            "",
            "5",
            "5;7",
            " 5,7",
            "5, 7",
            "5,x",
            "12345678901234567890,1",
            "﻿5,7",
            "9223372036854775807,-9223372036854775808",
            "5,7 ",
            "5.0,7",
        )
    )
    assert parsed(df, "ok", "src", "dst") == [
        (True, 5, 7),
        (True, 5, 7),
        (True, 5, -7),
        (True, 5, 7),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, 9223372036854775807, -9223372036854775808),
        (False, None, None),
        (False, None, None),
    ]


def test_adjacency(spark):
    df = text.read_adjacency(lines(spark, "adjacency", "4,", "4,,5", "", "4", "4,5,5,4", "4,5,", "4,5,,", "x,1", "4,5\r"))
    assert parsed(df, "ok", "id", "adjacent") == [
        (True, 4, []),
        (False, None, None),
        (False, None, None),
        (True, 4, []),
        (True, 4, [5, 5, 4]),
        (True, 4, [5]),
        (False, None, None),
        (False, None, None),
        (True, 4, [5]),
    ]


def test_matrix(spark):
    rows = [("m.txt", 1, "matrix_m", "1,2,3"), ("n.txt", 1, "matrix_n", "1,2,-4.5")]
    rows += [("m.txt", k + 2, "matrix_m", t) for k, t in enumerate(
        [".5", "1,2,.5", "1,2,2.", "1,2,1e3", "1,2,-1.5E-2", "1,2,NaN", "1,2,-Infinity", "1,2,+Infinity",
         "1,2", "1,2,3,4", "2147483648,1,1", "1,2,nan", "1,2, 3", "1,2,1e", "1,2,."]
    )]
    df = text.read_matrix(spark.createDataFrame(rows, SCHEMA))
    got = [(r["matrix"], r["ok"], r["i"], r["j"], r["v"]) for r in df.orderBy("file_name", "line_no").collect()]
    inf = float("inf")
    assert got[0] == ("M", True, 1, 2, 3.0)
    assert got[1] == ("M", False, None, None, None)
    assert got[2:5] == [("M", True, 1, 2, 0.5), ("M", True, 1, 2, 2.0), ("M", True, 1, 2, 1000.0)]
    assert got[5] == ("M", True, 1, 2, -0.015)
    assert got[6][1] is True and got[6][4] != got[6][4]  # NaN
    assert got[7] == ("M", True, 1, 2, -inf) and got[8] == ("M", True, 1, 2, inf)
    assert [g[1] for g in got[9:16]] == [False, True, False, False, False, False, False]
    assert got[16] == ("N", True, 1, 2, -4.5)


def test_employees_and_departments(spark):
    emp = text.read_employees(
        lines(spark, "employees", "Ann,3,12 Elm Rd, Apt 4", " Bob  Lee ,+3,", "Ann,3", "Ann, 3,x", ",0,")
    )
    assert parsed(emp, "ok", "name", "dno", "address") == [
        (True, "Ann", 3, "12 Elm Rd"),
        (True, " Bob  Lee ", 3, ""),
        (False, None, None, None),
        (False, None, None, None),
        (True, "", 0, ""),
    ]
    dep = text.read_departments(lines(spark, "departments", "CSE,1", "EE,2,x", "EE", "EE,2147483648", "Säle ,7\r"))
    assert parsed(dep, "ok", "name", "dno") == [
        (True, "CSE", 1),
        (True, "EE", 2),
        (False, None, None),
        (False, None, None),
        (True, "Säle ", 7),
    ]


def test_pairs(spark):
    df = text.read_pairs(lines(spark, "pairs", "1,2.3", "1,2.3,9", "1", "1,a", "-2,-0.5", "1,2.3d"))
    assert parsed(df, "ok", "key", "value") == [
        (True, 1, 2.3),
        (True, 1, 2.3),
        (False, None, None),
        (False, None, None),
        (True, -2, -0.5),
        (False, None, None),
    ]


def test_quarantine_keeps_bad_lines_aside(spark, tmp_out):
    raw = spark.createDataFrame(
        [
            ("e.txt", 1, "edges", "1,2"),
            ("e.txt", 2, "edges", "1;2"),
            ("a.txt", 1, "adjacency", "3,4,"),
            ("a.txt", 2, "adjacency", "3,,4"),
            ("p.txt", 1, "pairs", "1,2"),
            ("x.txt", 1, "unknown", "1,2"),
        ],
        SCHEMA,
    )
    good = text.quarantine(raw, tmp_out)
    bad = spark.read.parquet(tmp_out)
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == [("a.txt", 2), ("e.txt", 2), ("x.txt", 1)]
    assert good.count() == 3
    with pytest.raises(Exception):
        text.quarantine(raw, tmp_out)
