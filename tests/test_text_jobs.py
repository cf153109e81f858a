"""The five whole jobs from comma-separated text files to tab-separated text.

Inputs are the small classic examples: a graph on vertices 8-15 with
out-degrees 7, 5, 3, 2, 4, 5, 3, 2; a 4 x 3 and a 3 x 3 matrix whose product
has a stored zero; five key/value pairs; three employees and two departments;
and the 64-vertex adjacency graph in tests/data."""

from __future__ import annotations


import pytest

from graphmat.__main__ import main
from graphmat.plans import jobs
from graphmat.sources import files



def write(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("".join(f"{ln}\n" for ln in lines))
    return str(path)


def output(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_degree_distribution_from_text(spark, tmp_path):
    degrees = {8: 7, 9: 5, 10: 3, 11: 2, 12: 4, 13: 5, 14: 3, 15: 2}
    edges = [f"{v},{8 + k}" for v, d in degrees.items() for k in range(d)]
    out = str(tmp_path / "out")
    jobs.degree_distribution_job(spark, write(tmp_path, "edges.txt", edges), out, text=True)
    assert output(spark, out) == ["2\t2", "3\t2", "4\t1", "5\t2", "7\t1"]


M = [[5, -3, -1], [3, -2, 4], [1, None, 6], [-4, 2, 7]]
N = [[5, -3, -1], [3, 8, -2], [9, 4, None]]
PRODUCT = [[7, -43, 1], [45, -9, 1], [59, 21, -1], [49, 56, 0]]


def triples(rows):
    return [f"{i},{j},{v}" for i, row in enumerate(rows) for j, v in enumerate(row) if v is not None]


def test_sparse_product_from_text(spark, tmp_path):
    out = str(tmp_path / "out")
    m = write(tmp_path, "m.txt", list(reversed(triples(M))))
    n = write(tmp_path, "n.txt", triples(N))
    jobs.sparse_matrix_product_job(spark, m, n, out, m_name="M", n_name="N", text=True)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    expected = [f"{i}\t{j}\t{float(v)}" for i, row in enumerate(PRODUCT) for j, v in enumerate(row)]
    assert lines == expected  # ascending by row, then column; the zero cell is kept


def test_mean_per_key_from_text(spark, tmp_path):
    out = str(tmp_path / "out")
    pairs = write(tmp_path, "pairs.txt", ["1,2.3", "2,3.4", "1,4.5", "3,6.6", "2,3.0"])
    jobs.mean_per_key_job(spark, pairs, out, text=True)
    got = {int(k): float(v) for k, v in (ln.split("\t") for ln in output(spark, out))}
    assert got == pytest.approx({1: 3.4, 2: 3.2, 3: 6.6})


def test_join_from_text(spark, tmp_path):
    out = str(tmp_path / "out")
    # Names and addresses are made up for the test.
    emp = write(tmp_path, "e.txt", ["Smith,1,100 Main St", "Jones,2,5 Elm Rd, Apt 3", "Mary,1,7 Oak Ave"])
    dep = write(tmp_path, "d.txt", ["CSE,1", "EE,2"])
    jobs.employee_department_join_job(spark, emp, dep, out, text=True)
    assert output(spark, out) == ["1\tMary CSE", "1\tSmith CSE", "2\tJones EE"]


def test_partition_from_text(spark, tmp_path):
    out, stage = str(tmp_path / "out"), str(tmp_path / "stage")
    # A ring of 50 vertices, each linked to the next; the first ten lines describe the seeds.
    seeds = [0, 1, 3, 6, 10, 15, 21, 28, 36, 45]
    lines = [f"{v},{(v + 1) % 50}" for v in seeds + [v for v in range(50) if v not in seeds]]
    main(["partition", write(tmp_path, "ring.txt", lines), stage, out])
    got = {int(c): int(n) for c, n in (ln.split("\t") for ln in output(spark, out))}
    assert got == {0: 1, 1: 2, 3: 3, 6: 4, 10: 5, 15: 6, 21: 7, 28: 8, 36: 9, 45: 5}


def test_malformed_line_fails_the_job(spark, tmp_path):
    edges = write(tmp_path, "edges.txt", ["1,2", "1,x", "3,4"])
    with pytest.raises(Exception, match="malformed line"):
        jobs.degree_distribution_job(spark, edges, str(tmp_path / "out"), text=True)


def test_malformed_lines_can_be_quarantined(spark, tmp_path):
    path = write(tmp_path, "edges.txt", ["1,2", "1,x", "5", "3,4,9", " 3,4"])
    quarantine = str(tmp_path / "bad")
    good = sorted(tuple(r) for r in files.read_edge_file(spark, path, quarantine).collect())
    assert good == [(1, 2), (3, 4)]
    bad = sorted(r["line"] for r in spark.read.parquet(quarantine).collect())
    assert bad == [" 3,4", "1,x", "5"]


def test_records_keep_text_fields_to_the_first_separator(spark, tmp_path):
    from pyspark.sql import types as T

    path = write(tmp_path, "e.txt", ["Ann,7,1 High St, Flat 2\r", "Bob,8"])
    schema = T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("dno", T.IntegerType()), T.StructField("address", T.StringType())]
    )
    with pytest.raises(Exception, match="malformed line"):
        files.read_records(spark, path, schema).collect()
    quarantine = str(tmp_path / "bad")
    rows = [tuple(r) for r in files.read_records(spark, path, schema, quarantine=quarantine).collect()]
    assert rows == [("Ann", 7, "1 High St")]


def test_file_order_survives_many_splits(spark, tmp_path):
    lines = [f"{1000 - k},{k}" for k in range(3000)]
    path = write(tmp_path, "adj.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        adjacency = files.read_adjacency_file(spark, path)
        assert adjacency.rdd.getNumPartitions() > 1
        first = [r["id"] for r in adjacency.orderBy("position").limit(10).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == [1000 - k for k in range(10)]
