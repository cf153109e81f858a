"""The cleaning of arcs on a small made table with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from graphmat.plans import jobs


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def test_clean_arcs(spark, tmp_path):
    arcs, out, again, aside = (str(tmp_path / name) for name in ("arcs", "out", "again", "aside"))
    rows = [
        (1, 2, at(1), at(3)),
        (1, 2, at(1), at(2)),
        (1, 2, at(1), at(2)),
        (1, 2, at(1, 1), at(2)),  # another creation time: another arc
        (1, 2, None, at(5)),
        (1, 2, None, at(4)),
        (3, 3, at(2), at(2)),
        (4, None, at(2), at(2)),
        (4, None, at(2), at(2)),
    ]
    spark.createDataFrame(rows, "src long, dst long, added_at timestamp, loaded_at timestamp").write.parquet(arcs)
    jobs.clean_arcs_job(spark, arcs, out, aside)

    def stored(path: str) -> list[tuple]:
        return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)

    first, second, third = dt.date(2026, 1, 1), dt.date(2026, 1, 2), None
    expected = [
        (1, 2, at(1), at(2), 3, first),
        (1, 2, at(1, 1), at(2), 1, first),
        (1, 2, None, at(4), 2, third),
        (3, 3, at(2), at(2), 1, second),
    ]
    assert stored(out) == sorted(expected, key=str)
    assert stored(aside) == [(4, None, at(2), at(2))] * 2

    jobs.clean_arcs_job(spark, out, again, str(tmp_path / "nothing-aside"))
    assert [r[:4] for r in stored(again)] == [r[:4] for r in stored(out)]
    with pytest.raises(AnalysisException):
        jobs.clean_arcs_job(spark, arcs, out, str(tmp_path / "not-reached"))
