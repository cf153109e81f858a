"""Streaming jobs over inputs split into several micro-batches, with a restart
and a replayed batch, checked against brute-force answers in plain Python.

Each input folder gets one Parquet file per batch; the streams read one file
per trigger.  A replay is forced by removing the last entry of the query's
commit log, which is what Spark sees when it stops after the sink wrote a batch
but before the batch was recorded as done."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphmat.sources.tables import SCHEMAS, read_table
from graphmat.streaming import (
    read_stream_table,
    start_edge_ingest,
    start_employee_join,
    start_hourly_counts,
    start_key_means,
    start_matrix_product,
    start_out_degree_upsert,
    start_out_degrees,
)
from graphmat.streaming import degrees as sdeg
from graphmat.streaming import hourly as shour
from graphmat.streaming import ingest as singest
from graphmat.streaming import joins as sjoins
from graphmat.streaming import means as smeans
from graphmat.streaming.versioned import KeyedTable
from tests.compare import assert_same_rows


def add_files(spark, base, name, chunks):
    """Append each chunk of rows as its own file of table ``name`` under ``base``."""
    for chunk in chunks:
        spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
            f"{base}/{name}.parquet"
        )


def replay_last_batch(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query):
    query.awaitTermination()


T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


ARC_CHUNKS = [
    # src, dst, added_at, loaded_at
    [(1, 2, ts(0), ts(1)), (1, 2, ts(0), ts(1)), (1, 1, ts(5), ts(6)), (2, None, ts(7), ts(8))],
    [(2, 3, ts(70), ts(71)), (1, 3, ts(71), ts(72)), (4, 1, None, ts(73))],
    [(1, 4, ts(130), ts(131)), (3, 1, ts(10), ts(125)), (3, 2, ts(10), ts(121))],
    [(5, 6, ts(400), ts(401)), (1, 2, ts(0), ts(1))],
]


def brute_degrees(rows):
    return Counter(s for s, d, *_ in rows if d is not None)


def test_degrees_and_distribution_across_batches_restart_and_replay(spark, tmp_path):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    add_files(spark, base, "arcs", ARC_CHUNKS[:2])
    run(start_out_degrees(read_stream_table(spark, base, "arcs", 1), root, ck))
    add_files(spark, base, "arcs", ARC_CHUNKS[2:])
    run(start_out_degrees(read_stream_table(spark, base, "arcs", 1), root, ck))
    replay_last_batch(ck)
    run(start_out_degrees(read_stream_table(spark, base, "arcs", 1), root, ck))

    rows = [r for c in ARC_CHUNKS for r in c]
    degrees = brute_degrees(rows)
    got = sdeg.degree_table(spark, root).current().collect()
    assert_same_rows([tuple(r) for r in got], degrees.items())
    dist = Counter(degrees.values())
    got = sdeg.distribution_table(spark, root).current().collect()
    assert_same_rows([tuple(r) for r in got], dist.items())
    assert sum(d * n for d, n in dist.items()) == sum(1 for r in rows if r[1] is not None)


def test_key_means_across_batches(spark, tmp_path):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunks = [
        [(1, 2.5, ts(0)), (2, None, ts(0)), (1, 2.5, ts(0))],
        [(1, -1.0, ts(1)), (3, None, ts(1)), (2, 4.0, ts(1))],
        [(3, None, ts(2)), (4, 1e10, ts(2)), (4, -1e10, ts(2)), (4, 3.0, ts(2))],
    ]
    add_files(spark, base, "measures", chunks)
    run(start_key_means(read_stream_table(spark, base, "measures", 1), root, ck))
    replay_last_batch(ck)
    run(start_key_means(read_stream_table(spark, base, "measures", 1), root, ck))
    values = defaultdict(list)
    for k, v, _ in (r for c in chunks for r in c):
        values[k].extend([] if v is None else [v])
    expected = [(k, sum(v) / len(v) if v else None) for k, v in values.items()]
    got = smeans.means_table(spark, root).current().select("key", "mean").collect()
    assert_same_rows([tuple(r) for r in got], expected)


def brute_hourly(rows):
    counts = Counter()
    for _, _, added, loaded in rows:
        if added is None:
            continue
        start = added.replace(minute=0, second=0, microsecond=0)
        if loaded <= start + dt.timedelta(hours=2):
            counts[start] += 1
    return [(s, s + dt.timedelta(hours=1), n) for s, n in counts.items()]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_hourly_counts_do_not_depend_on_the_order_of_batches(spark, tmp_path, order):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    add_files(spark, base, "arcs", [ARC_CHUNKS[i] for i in order[:2]])
    # A neighbour whose name only begins like the table's is not part of it.
    spark.createDataFrame(ARC_CHUNKS[0], SCHEMAS["arcs"]).write.parquet(f"{base}/arcs.parquet_old")
    run(start_hourly_counts(read_stream_table(spark, base, "arcs", 1), root, ck))
    replay_last_batch(ck)
    add_files(spark, base, "arcs", [ARC_CHUNKS[i] for i in order[2:]])
    run(start_hourly_counts(read_stream_table(spark, base, "arcs", 1), root, ck))
    got = [tuple(r) for r in shour.hourly_counts(spark, root).collect()]
    assert_same_rows(got, brute_hourly([r for c in ARC_CHUNKS for r in c]))


def test_employee_join_appends_each_pair_once(spark, tmp_path):
    base, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    departments = [(1, "CSE"), (2, "EE"), (2, "EE2"), (None, "none")]
    add_files(spark, base, "departments", [departments])
    chunks = [
        [(1, "Smith", 1, "a"), (2, "Jones", 2, "b")],
        [(3, "Mary", 1, "c"), (4, "Nobody", None, "d"), (5, "Far", 9, "e")],
        [(2, "Jones", 2, "b")],
    ]
    add_files(spark, base, "employees", chunks)
    deps = read_table(spark, base, "departments")
    run(start_employee_join(read_stream_table(spark, base, "employees", 1), deps, out, ck))
    replay_last_batch(ck)
    run(start_employee_join(read_stream_table(spark, base, "employees", 1), deps, out, ck))
    expected = [
        (e[2], e[1], d[1]) for c in chunks for e in c for d in departments if e[2] is not None and e[2] == d[0]
    ]
    got = [tuple(r) for r in spark.read.parquet(out).select("dno", "ename", "dname").collect()]
    assert_same_rows(got, expected)


def test_matrix_product_counts_cross_batch_pairs_once(spark, tmp_path):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunks = [
        [("M", 0, 0, 1.0), ("N", 1, 0, 5.0), ("M", 0, 1, 2.0)],
        [("N", 0, 0, 3.0), ("M", 0, 0, 2.0), ("N", 0, 1, None)],
        [("M", 1, 1, 4.0), ("N", 1, 2, -1.0), ("M", 2, 1, 1.0), ("N", 1, 2, 1.0)],
        [("N", 1, 1, 2.0), ("X", 0, 0, 9.0)],
    ]
    add_files(spark, base, "matrix_entries", chunks)
    run(start_matrix_product(read_stream_table(spark, base, "matrix_entries", 1), root, ck))
    replay_last_batch(ck)
    run(start_matrix_product(read_stream_table(spark, base, "matrix_entries", 1), root, ck))
    rows = [r for c in chunks for r in c if r[3] is not None]
    m = [r for r in rows if r[0] == "M"]
    n = [r for r in rows if r[0] == "N"]
    cells = defaultdict(float)
    for _, i, k, a in m:
        for _, k2, j, b in n:
            if k == k2:
                cells[(i, j)] += a * b
    expected = [(i, j, v) for (i, j), v in cells.items()]
    assert (2, 2, 0.0) in expected  # a zero sum is still a cell
    got = [tuple(r) for r in sjoins.product_table(spark, root).current().collect()]
    assert_same_rows(got, expected)


def test_edge_ingest_routes_lines_and_ignores_copies(spark, tmp_path):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunks = [
        [("a", 1, "edges", "1,2"), ("a", 2, "edges", "5,7,9"), ("a", 3, "edges", "5, 7"), ("b", 1, "pairs", "1,x")],
        [("a", 4, "edges", "3,4\r"), ("a", 5, "edges", ""), ("a", 1, "edges", "1,2")],
        [("a", 6, "edges", "99999999999999999999,1"), ("a", 7, "edges", "-3,+4")],
    ]
    add_files(spark, base, "raw_lines", chunks)
    run(start_edge_ingest(read_stream_table(spark, base, "raw_lines", 1), root, ck))
    replay_last_batch(ck)
    run(start_edge_ingest(read_stream_table(spark, base, "raw_lines", 1), root, ck))
    edges, quarantine = singest.ingest_tables(spark, root)
    got = [tuple(r) for r in edges.read().collect()]
    assert_same_rows(got, [("a", 1, 1, 2), ("a", 2, 5, 7), ("a", 4, 3, 4), ("a", 7, -3, 4)])
    bad = sorted((r["file_name"], r["line_no"]) for r in quarantine.read().collect())
    assert bad == [("a", 3), ("a", 5), ("a", 6)]


@pytest.mark.parametrize("files", [1, 3])
def test_distribution_does_not_depend_on_batch_split(spark, tmp_path, files):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [r for c in ARC_CHUNKS for r in c]
    add_files(spark, base, "arcs", [rows[k::files] for k in range(files)])
    run(start_out_degrees(read_stream_table(spark, base, "arcs", 1), root, ck))
    got = sdeg.distribution_table(spark, root).current().collect()
    assert_same_rows([tuple(r) for r in got], Counter(brute_degrees(rows).values()).items())


def test_out_degree_upsert_across_batches_restart_and_replay(spark, tmp_path):
    base, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    add_files(spark, base, "arcs", ARC_CHUNKS[:2])
    run(start_out_degree_upsert(read_stream_table(spark, base, "arcs", 1), root, ck))
    first = {r["id"]: r["degree"] for r in sdeg.degrees_by_id(spark, root).current().collect()}
    assert first == dict(brute_degrees([r for c in ARC_CHUNKS[:2] for r in c]))
    add_files(spark, base, "arcs", ARC_CHUNKS[2:])
    run(start_out_degree_upsert(read_stream_table(spark, base, "arcs", 1), root, ck))
    replay_last_batch(ck)
    run(start_out_degree_upsert(read_stream_table(spark, base, "arcs", 1), root, ck))
    got = [tuple(r) for r in sdeg.degrees_by_id(spark, root).current().collect()]
    assert_same_rows(got, brute_degrees([r for c in ARC_CHUNKS for r in c]).items())


def test_keyed_table_replaces_touched_rows_and_replays(spark, tmp_out):
    table = KeyedTable(spark, tmp_out, sdeg.DEGREES, ["id"], buckets=3)

    def merge(rows, batch_id):
        table.merge(spark.createDataFrame(rows, sdeg.DEGREES), batch_id)
        return sorted(map(tuple, table.current().collect()), key=str)

    assert table.current().collect() == []
    assert merge([(i, 1) for i in range(9)] + [(None, 5)], 0) == sorted([(i, 1) for i in range(9)] + [(None, 5)], key=str)
    for _ in range(2):  # the second time is a replay
        assert merge([(4, 7), (20, 2), (None, 6)], 1) == sorted([(i, 7 if i == 4 else 1) for i in range(9)] + [(20, 2), (None, 6)], key=str)
    assert merge([], 2) == merge([(4, 7)], 3)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    edges=st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=30),
    cuts=st.lists(st.integers(1, 29), max_size=3),
)
def test_random_batch_splits_give_the_batch_answer(spark, edges, cuts):
    root = tempfile.mkdtemp(prefix="split-", dir=os.environ.get("TMPDIR", "/tmp"))
    base, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    bounds = sorted({c for c in cuts if c < len(edges)})
    chunks = [edges[a:b] for a, b in zip([0] + bounds, bounds + [len(edges)])]
    add_files(spark, base, "arcs", [[(s, d, T0, T0) for s, d in c] for c in chunks])
    run(start_out_degrees(read_stream_table(spark, base, "arcs", 1), out, ck))
    got = sdeg.distribution_table(spark, out).current().collect()
    expected = Counter(Counter(s for s, d in edges if d is not None).values())
    assert_same_rows([tuple(r) for r in got], expected.items())
