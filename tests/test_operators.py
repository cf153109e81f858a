"""Operators on small inline inputs with known answers, plus the edge cases of
the semantics: repeats, loops, sinks, ties, the depth cap, seed 0, empty input."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from graphmat.operators import degree, matrix, partition, relational
from tests.compare import assert_same_rows



def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# A 31-edge directed graph on vertices 8-15 with loops.
SMALL_GRAPH = [
    (10, 12), (10, 14), (10, 8), (11, 11), (11, 8), (12, 10), (12, 12), (12, 15), (12, 8), (13, 11),
    (13, 12), (13, 13), (13, 15), (13, 8), (14, 12), (14, 13), (14, 8), (15, 14), (15, 15), (8, 10),
    (8, 11), (8, 12), (8, 13), (8, 14), (8, 8), (8, 9), (9, 10), (9, 11), (9, 12), (9, 8), (9, 9),
]


def test_degree_distribution_small_graph(spark):
    got = degree.degree_distribution(edges_df(spark, SMALL_GRAPH))
    assert_same_rows(rows(got, "degree", "n"), [(2, 2), (3, 2), (4, 1), (5, 2), (7, 1)])


def test_repeated_edge_and_sink(spark):
    got = degree.degree_distribution(edges_df(spark, [(1, 2), (1, 2)]))
    assert rows(got, "degree", "n") == [(2, 1)]


def coo(spark, triples):
    return spark.createDataFrame([(i, j, float(v)) for i, j, v in triples], "i bigint, j bigint, v double")


M_SMALL = [(1, 1, -2), (0, 0, 5), (2, 2, 6), (0, 1, -3), (3, 2, 7), (0, 2, -1), (1, 0, 3), (1, 2, 4), (2, 0, 1),
           (3, 0, -4), (3, 1, 2)]
N_SMALL = [(1, 0, 3), (0, 0, 5), (1, 2, -2), (2, 0, 9), (0, 1, -3), (0, 2, -1), (1, 1, 8), (2, 1, 4)]
PRODUCT_SMALL = [(0, 0, 7), (0, 1, -43), (0, 2, 1), (1, 0, 45), (1, 1, -9), (1, 2, 1), (2, 0, 59), (2, 1, 21),
                 (2, 2, -1), (3, 0, 49), (3, 1, 56), (3, 2, 0)]


@pytest.mark.parametrize("compact", [True, False])
def test_matmul_small_keeps_zero_cell(spark, compact):
    got = matrix.matmul(coo(spark, M_SMALL), coo(spark, N_SMALL), compact=compact)
    assert_same_rows(rows(got, "i", "j", "v"), [(i, j, float(v)) for i, j, v in PRODUCT_SMALL])
    assert matrix.partial_products(coo(spark, M_SMALL), coo(spark, N_SMALL)).count() == 29


def test_matmul_repeated_coordinate_and_no_shared_index(spark):
    got = matrix.matmul(coo(spark, [(0, 0, 1), (0, 0, 2)]), coo(spark, [(0, 0, 4)]))
    assert rows(got, "i", "j", "v") == [(0, 0, 12.0)]
    assert matrix.matmul(coo(spark, [(0, 1, 1)]), coo(spark, [(2, 0, 1)])).count() == 0


def test_self_product_aliases_resolve(spark):
    m = coo(spark, [(0, 1, 2), (1, 0, 3)])
    assert_same_rows(rows(matrix.matmul(m, m), "i", "j", "v"), [(0, 0, 6.0), (1, 1, 6.0)])


def test_group_mean(spark):
    df = spark.createDataFrame([(1, 2.3), (2, 3.4), (1, 4.5), (3, 6.6), (2, 3.0), (4, None)], "key int, value double")
    assert_same_rows(rows(relational.group_mean(df, "key", "value"), "key", "mean"),
                     [(1, 3.4), (2, 3.2), (3, 6.6), (4, None)])


def test_employee_department_join(spark):
    emp = spark.createDataFrame(
        [(1, "Smith", 1, "23 Park Ave"), (2, "Jones", 2, "100 Main St"), (3, "Mary", 1, "35 S. Center Str"),
         (4, "Nobody", None, "x"), (5, "Lost", 9, "y")],
        "emp_id bigint, name string, dno int, address string",
    )
    dep = spark.createDataFrame([(1, "CSE"), (2, "EE")], "dno int, name string")
    assert_same_rows(rows(relational.employee_department_pairs(emp, dep), "dno", "ename", "dname"),
                     [(1, "Mary", "CSE"), (1, "Smith", "CSE"), (2, "Jones", "EE")])
    assert sorted(rows(relational.employees_without_department(emp, dep), "emp_id")) == [(4,), (5,)]


def test_many_to_many_join(spark):
    emp = spark.createDataFrame([(1, "a", 1, ""), (2, "b", 1, ""), (3, "c", 2, "")],
                                "emp_id bigint, name string, dno int, address string")
    dep = spark.createDataFrame([(1, "X"), (1, "Y"), (3, "Z")], "dno int, name string")
    assert relational.employee_department_pairs(emp, dep).count() == 4


# ------------------------------------------------------------ partition


def search(spark, pairs, seeds, max_depth=8):
    reached = partition.nearest_seed_search(
        edges_df(spark, pairs), spark.createDataFrame([(s,) for s in seeds], "id bigint"), max_depth
    )
    return {r["id"]: (r["centroid"], r["depth"]) for r in reached.collect()}


def test_depth_cap_and_unreached(spark):
    chain = [(k, k + 1) for k in range(1, 11)]
    reached = partition.nearest_seed_search(edges_df(spark, chain), spark.createDataFrame([(1,)], "id bigint"), 8)
    state = {r["id"]: (r["centroid"], r["depth"]) for r in
             partition.partition_state(edges_df(spark, chain).select(F.col("src").alias("id")), reached).collect()}
    assert sum(1 for c, _ in state.values() if c == 1) == 9
    assert state[10] == (None, None)
    assert 11 not in state


def test_direction_ties_and_nearness(spark):
    assert search(spark, [(2, 1)], [1]) == {1: (1, 0)}
    assert search(spark, [(5, 9), (3, 9)], [3, 5])[9] == (3, 1)
    assert search(spark, [(1, 2), (2, 9), (5, 9)], [1, 5])[9] == (5, 1)
    assert search(spark, [(1, 2), (2, 1)], [1, 2]) == {1: (1, 0), 2: (2, 0)}
    assert search(spark, [(0, 1)], [0]) == {0: (0, 0), 1: (0, 1)}
    assert search(spark, [(-3, 4)], [-3]) == {-3: (-3, 0), 4: (-3, 1)}


def test_repeated_vertex_line_counts_all_edges(spark):
    adj = spark.createDataFrame([(1, 1, [2]), (2, 1, [3])], "line_no bigint, id bigint, adjacent array<bigint>")
    seeds = partition.first_k_seeds(adj, 10).select("id")
    reached = partition.nearest_seed_search(degree.adjacency_edges(adj), seeds, 8)
    assert rows(partition.cluster_sizes(reached), "centroid", "size") == [(1, 3)]


#: A ring of 50 vertices, each linked to the next.  The first ten lines describe the
#: seeds, so a seed's cluster reaches up to the next seed.
RING_SEEDS = [0, 1, 3, 6, 10, 15, 21, 28, 36, 45]
RING = RING_SEEDS + [v for v in range(50) if v not in RING_SEEDS]


def ring_adjacency(spark):
    return spark.createDataFrame(
        [(k + 1, v, [(v + 1) % 50]) for k, v in enumerate(RING)], "line_no bigint, id bigint, adjacent array<bigint>"
    )


def test_partition_of_a_ring(spark):
    adj = ring_adjacency(spark)
    seeds = partition.first_k_seeds(adj, 10)
    assert sorted(r["id"] for r in seeds.collect()) == RING_SEEDS
    reached = partition.nearest_seed_search(degree.adjacency_edges(adj), seeds.select("id"), 8)
    sizes = dict(rows(partition.cluster_sizes(reached), "centroid", "size"))
    assert sizes == {0: 1, 1: 2, 3: 3, 6: 4, 10: 5, 15: 6, 21: 7, 28: 8, 36: 9, 45: 5}
    depths = dict(rows(partition.depth_histogram(reached), "depth", "n"))
    assert depths == {0: 10, 1: 9, 2: 8, 3: 7, 4: 6, 5: 4, 6: 3, 7: 2, 8: 1}


def test_search_resumes_a_stage_with_a_smaller_limit(spark, tmp_path):
    adj = ring_adjacency(spark)
    seeds, stage = partition.first_k_seeds(adj, 10).select("id"), str(tmp_path / "stage")
    for limit, n in ((6, 47), (2, 27), (8, 50)):
        assert partition.nearest_seed_search(degree.adjacency_edges(adj), seeds, limit, stage).count() == n


def test_partition_sizes_per_group_use_the_edges_of_each_group_alone(spark):
    edges = spark.createDataFrame([(1, 1, 5), (1, 5, 6), (1, 2, 6), (2, 9, 1), (2, 2, 1)], "day int, src long, dst long")
    seeds = spark.createDataFrame([(1,), (2,)], "id long")
    got = partition.partition_sizes_per_group(edges, seeds, "day", 8)
    assert sorted(rows(got, "day", "centroid", "size")) == [(1, 1, 2), (1, 2, 2), (2, 1, 1), (2, 2, 1)]


def test_hot_inner_indices_are_split_without_changing_the_product(spark):
    m = spark.createDataFrame([(i, i % 3, float(i)) for i in range(60)] + [(7, 0, 2.0)] * 3, "i long, j long, v double")
    n = spark.createDataFrame([(i % 3, i, float(i + 1)) for i in range(40)], "i long, j long, v double")
    whole, split = (sorted(map(tuple, matrix.matmul(m, n, split_above=most).collect())) for most in (10**9, 50))
    assert whole == split
    assert matrix.partial_products(m, n, 50).count() == matrix.partial_products(m, n, 10**9).count()


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    from graphmat.operators import components

    rounds, step = [], components._star
    monkeypatch.setattr(components, "_star", lambda links, n_links: rounds.append(1) or step(links, n_links))
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 4000), (7, 7)], "src long, dst long")
    got = dict(map(tuple, components.star_components(links).collect()))
    assert got == {i: 0 for i in range(1001)} | {4000: 4000, 5000: 4000}
    assert len(rounds) < 20


def test_links_to_one_vertex_are_not_gathered_in_one_task(spark, monkeypatch):
    from graphmat.operators import components

    monkeypatch.setattr(components, "_ONE_TASK", 100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        star = spark.range(1, 3001).selectExpr("id AS a", "id % 1 AS b")
        plan = components._star(star, 3000)._jdf.queryExecution().executedPlan().toString()
        got = dict(map(tuple, components.star_components(star.toDF("src", "dst")).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # The minimum of the vertex with nearly all links goes to the links.
    assert "BroadcastHashJoin [b" in plan
    assert got == {i: 0 for i in range(3001)}


def test_one_round_operators_agree_with_search(spark):
    adj = ring_adjacency(spark)
    edges = degree.adjacency_edges(adj)
    seeds = partition.first_k_seeds(adj, 10).select("id")
    state = partition.init_vertices(adj, seeds)
    for d in (1, 2, 3):
        state = partition.bfs_step(state, edges, d).checkpoint()
    reached = partition.nearest_seed_search(edges, seeds, 3)
    assert_same_rows(rows(partition.assigned_vertices(state), "id", "centroid", "depth"),
                     rows(reached, "id", "centroid", "depth"))


def test_search_resumes_from_finished_rounds(spark, tmp_path):
    adj = spark.createDataFrame(
        [(k, k, [k + 1, k + 2]) for k in range(40)], "line_no bigint, id bigint, adjacent array<bigint>"
    )
    edges = degree.adjacency_edges(adj)
    seeds = spark.createDataFrame([(0,), (7,)], "id bigint")
    fresh = rows(partition.nearest_seed_search(edges, seeds, 8), "id", "centroid", "depth")
    stage = str(tmp_path / "stage")
    partition.nearest_seed_search(edges, seeds, 3, stage=stage)  # stopped after three rounds
    resumed = rows(partition.nearest_seed_search(edges, seeds, 8, stage=stage), "id", "centroid", "depth")
    assert_same_rows(resumed, fresh)
    log = spark.read.parquet(f"{stage}/rounds").collect()
    assert sorted(r["depth"] for r in log) == list(range(9))


def test_search_stops_on_empty_frontier(spark, tmp_path):
    stage = str(tmp_path / "stage")
    partition.nearest_seed_search(edges_df(spark, [(1, 2)]), spark.createDataFrame([(1,)], "id bigint"), 8, stage)
    log = {r["depth"]: r["assigned"] for r in spark.read.parquet(f"{stage}/rounds").collect()}
    assert log == {0: 1, 1: 1, 2: 0}


def test_round_plan_does_not_grow(spark):
    chain = [(k, k + 1) for k in range(30)]
    short = partition.nearest_seed_search(edges_df(spark, chain), spark.createDataFrame([(0,)], "id bigint"), 2)
    long = partition.nearest_seed_search(edges_df(spark, chain), spark.createDataFrame([(0,)], "id bigint"), 20)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().numberedTreeString().count("\n")
    assert plan(long) == plan(short)


def test_empty_input_keeps_schema(spark):
    empty = edges_df(spark, [])
    got = degree.degree_distribution(empty)
    assert got.count() == 0 and got.columns == ["degree", "n"]
    assert matrix.matmul(coo(spark, []), coo(spark, [])).count() == 0


def test_bfs_partition_and_sizes_over_an_edge_list(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 11)], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,)], "id bigint")
    state = {r["id"]: (r["centroid"], r["depth"]) for r in partition.bfs_partition(chain, seeds, 8).collect()}
    assert state[9] == (1, 8) and state[10] == (None, None) and 11 not in state
    assert [tuple(r) for r in partition.partition_sizes(chain, seeds, 8).collect()] == [(1, 9)]
