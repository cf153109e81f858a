"""Links and vertices in blocks, for products of the link matrix with a vector.

A ranking multiplies the same sparse matrix with a new vector every round.  What one
block of vertices sends to another never changes its order, so the order is settled
once, and a round moves plain numbers: one for each vertex and block that it links to,
without ids.  The links themselves stay where they are stored.

A vertex that very many link to would make its block large.  Its links are kept with
their sources instead, and every block sends it a single sum.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.session import scratch_path

#: Links that one block, and so one task of a round, should hold at most, and at least while cores are free.
_MOST, _LEAST = 4_000_000, 20_000

_INNER = "block int, ids binary, outs binary, sources binary, targets binary, origin int, senders array<bigint>"
_ROUTES = "block int, to int, target bigint, places binary"
_SENT = "block int, origin int, target bigint, numbers binary"
_RANKS = "block int, shares binary, held double"


@dataclass
class RankBlocks:
    """``inner``: a block's vertices and the links into it; ``routes``: what it sends to each block.

    The state of a round has a row per block: ``shares``, each vertex's rank divided by the
    number of its links, in the order of ``ids``; and ``held``, the rank of those without links."""

    inner: DataFrame
    routes: DataFrame
    blocks: int

    def start(self, rank: float) -> DataFrame:
        """A state in which every vertex has the same rank."""

        def even(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables:
                for block, outs in zip(table["block"].to_pylist(), table["outs"], strict=True):
                    yield _ranked(block, np.full(len(_numbers(outs, np.int64)), rank), _numbers(outs, np.int64)).to_batches()[0]

        return self.inner.select("block", "outs").mapInArrow(even, _RANKS)

    def step(self, ranks: DataFrame, base: Column, damping: float) -> DataFrame:
        """The next state: ``base`` plus ``damping`` times what the links bring to each vertex."""
        shares = ranks.select("block", "shares").repartition(self.blocks, "block")
        sent = shares.groupBy("block").cogroup(self.routes.groupBy("block")).applyInArrow(_send, _SENT).repartition(self.blocks, "block")
        inner = self.inner.select("block", "ids", "outs", "sources", "targets", base.alias("base"))

        def receive(blocks: pa.Table, sent: pa.Table) -> pa.Table:
            return _receive(blocks, sent, damping)

        return inner.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(receive, _RANKS)

    def by_vertex(self, ranks: DataFrame) -> DataFrame:
        """(id, rank), one row per vertex."""

        def spread(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables:
                for ids, outs, shares in zip(table["ids"], table["outs"], table["shares"], strict=True):
                    ranks = _numbers(shares, np.float64) * np.maximum(_numbers(outs, np.int64), 1)
                    yield pa.record_batch({"id": _numbers(ids, np.int64), "rank": ranks})

        both = self.inner.select("block", "ids", "outs").join(ranks, "block")
        return both.select("ids", "outs", "shares").mapInArrow(spread, "id bigint, rank double")


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _ranked(block: int, ranks: np.ndarray, outs: np.ndarray) -> pa.Table:
    """The rank that each vertex gives to each of its links, and the sum of those without links, who keep theirs."""
    shares = ranks / np.maximum(outs, 1)
    return pa.table({"block": pa.array([block], pa.int32()), "shares": [shares.tobytes()], "held": [float(ranks[outs == 0].sum())]})


def _settle(vertices: pa.Table, links: pa.Table) -> pa.Table:
    """A row for the block itself, and one for each block with links into it, with their sources in order."""
    block = vertices["block"][0].as_py()
    by_id = np.argsort(vertices["id"].to_numpy())
    ids, outs = vertices["id"].to_numpy()[by_id], vertices["outs"].to_numpy()[by_id]
    src, origin, dst = (links[c].to_numpy() for c in ("src", "origin", "dst"))
    order = np.lexsort((src, origin))
    src, origin, dst = src[order], origin[order], dst[order]
    new = np.ones(len(src), bool)
    new[1:] = src[1:] != src[:-1]
    sources, targets = (np.cumsum(new) - 1).astype(np.int32), np.searchsorted(ids, dst).astype(np.int32)
    senders, origin = src[new], origin[new]
    origins, starts = np.unique(origin, return_index=True)
    n = len(origins)
    return pa.table({
        "block": pa.array([block] * (n + 1), pa.int32()),
        **{k: pa.array([v.tobytes()] + [None] * n, pa.binary()) for k, v in {"ids": ids, "outs": outs, "sources": sources, "targets": targets}.items()},
        "origin": pa.array([None, *origins.tolist()], pa.int32()),
        "senders": pa.array([None, *np.split(senders, starts[1:])][: n + 1], pa.list_(pa.int64())),
    })


def _place(blocks: pa.Table, routes: pa.Table) -> pa.Table:
    """Where the senders of each route stand in their block."""
    places = [np.searchsorted(_numbers(blocks["ids"][0], np.int64), s.values.to_numpy()).astype(np.int32).tobytes() for s in routes["senders"]]
    return pa.table({"block": routes["block"], "to": routes["to"], "target": routes["target"], "places": pa.array(places, pa.binary())})


def _send(state: pa.Table, routes: pa.Table) -> pa.Table:
    """The rank that each link carries, in the settled order; for a vertex with very many links, their sum."""
    shares = _numbers(state["shares"][0], np.float64)
    numbers = []
    for places, target in zip(routes["places"], routes["target"], strict=True):
        sent = shares[_numbers(places, np.int32)]
        numbers.append((sent if target.as_py() is None else sent.sum(keepdims=True)).tobytes())
    return pa.table({"block": routes["to"], "origin": routes["block"], "target": routes["target"], "numbers": pa.array(numbers, pa.binary())})


def _receive(blocks: pa.Table, sent: pa.Table, damping: float) -> pa.Table:
    ids, outs = (_numbers(blocks[c][0], np.int64) for c in ("ids", "outs"))
    sources, targets = (_numbers(blocks[c][0], np.int32) for c in ("sources", "targets"))
    sent = sent.sort_by([("origin", "ascending"), ("target", "ascending")])
    single = sent.filter(pc.is_null(sent["target"]))
    sums = sent.filter(pc.is_valid(sent["target"]))
    carried = np.concatenate([np.empty(0), *(_numbers(x, np.float64) for x in single["numbers"])])
    brought = np.bincount(targets, carried[sources], len(ids))
    np.add.at(brought, np.searchsorted(ids, sums["target"].to_numpy()), [_numbers(x, np.float64)[0] for x in sums["numbers"]])
    return _ranked(blocks["block"][0].as_py(), blocks["base"][0].as_py() + damping * brought, outs)


@contextmanager
def rank_blocks(edges: DataFrame, vertices: DataFrame, blocks: int | None = None, hot_share: float = 0.5) -> Iterator[RankBlocks]:
    """Deal the vertices (id, outs, ins) and the ``edges`` between them into blocks.

    ``outs`` and ``ins`` count a vertex's links.  The number of blocks follows from the
    number of links; few links are still divided among the free cores.  A vertex with
    more than ``hot_share`` of an average block's links coming in gets sums.

    Ranks can be read only within the ``with`` block: a round has to be stored before
    it ends.  The files stay in the checkpoint folder."""
    spark = edges.sparkSession
    total = vertices.agg(F.coalesce(F.sum("ins"), F.lit(0))).first()[0]
    allowed = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    wanted = max(total // _MOST, min(total // _LEAST, spark.sparkContext.defaultParallelism), 1)
    n = blocks or min(wanted, allowed)

    def block(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(n)).cast("int")

    hot = vertices.filter(F.col("ins") > max(1, int(hot_share * total / n))).select(F.col("id").alias("dst"))
    links = edges.filter("dst IS NOT NULL").select("src", "dst")
    single = links.join(F.broadcast(hot), "dst", "left_anti").select(block("dst").alias("block"), block("src").alias("origin"), "src", "dst")
    placed = vertices.select(block("id").alias("block"), "id", "outs")
    tables = []

    def kept(rows: DataFrame) -> DataFrame:
        """``rows`` in a table that is read by block without a shuffle."""
        tables.append(f"graphmat_blocks_{uuid.uuid4().hex[:12]}")
        rows.repartition(n, "block").write.bucketBy(n, "block").option("path", scratch_path(spark, "blocks")).saveAsTable(tables[-1])
        return spark.table(tables[-1])

    try:
        settled = kept(placed.groupBy("block").cogroup(single.groupBy("block")).applyInArrow(_settle, _INNER))
        inner = settled.filter("origin IS NULL").select("block", "ids", "outs", "sources", "targets")
        none = F.lit(None).cast("long")
        gathered = settled.filter("origin IS NOT NULL").select(F.col("origin").alias("block"), F.col("block").alias("to"), none.alias("target"), "senders")
        summed = (
            links.join(F.broadcast(hot), "dst", "left_semi")
            .groupBy(block("src").alias("block"), F.col("dst").alias("target")).agg(F.collect_list("src").alias("senders"))
            .select("block", block("target").alias("to"), "target", "senders")
        )
        routes = gathered.union(summed)
        yield RankBlocks(inner, kept(inner.select("block", "ids").groupBy("block").cogroup(routes.groupBy("block")).applyInArrow(_place, _ROUTES)), n)
    finally:
        # Only the catalog entries go.
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
