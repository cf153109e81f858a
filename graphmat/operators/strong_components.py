"""Strongly connected components: vertices that reach each other along edge direction.

Most links usually lie within one component.  Short searches along the links and against
them find nearly all of it from its strongest vertex, and it shrinks to that vertex.
Then vertices that can't be on a cycle are taken away, and runs of vertices with one
link in and one link out shrink to a single link.  Together they dissolve long chains,
trees and rings in few rounds, however long they are.  What stays is dense, so its
paths are short.  There every vertex takes the colour of the strongest vertex that
reaches it, and a search back from that vertex finds its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmat.operators.components import star_components
from graphmat.operators.links import stored_links
from graphmat.operators.partition import nearest_seed_search
from graphmat.operators.skew import attach_groups
from graphmat.operators.traversal import edge_vertices
from graphmat.session import ensure_checkpointing, stored_rows


def _stored(rows: DataFrame) -> DataFrame:
    # Files carry nothing over from the plan that made them. With checkpoints, each of the
    # last steps took twice as long as the one before, whatever the number of rows.
    return stored_rows(rows, "strong-components")


def _without_ends(links: DataFrame) -> DataFrame:
    """The links from a vertex that can be entered to a vertex that can be left."""
    entered = links.select(F.col("dst").alias("src")).distinct()
    left = links.select(F.col("src").alias("dst")).distinct()
    return links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def _runs(links: DataFrame) -> DataFrame:
    """(id, run, first, last) of vertices with one link in and one out.

    A run is a longest path of such vertices; ``first`` is the vertex before it and
    ``last`` the one after it.  A ring that nothing enters or leaves has neither."""
    before = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"), F.min("src").alias("before")).filter("n = 1").drop("n")
    after = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"), F.min("dst").alias("after")).filter("n = 1").drop("n")
    single = _stored(before.join(after, "id"))
    inner = single.select(F.col("id").alias("src"), F.col("after").alias("dst")).join(single.select(F.col("id").alias("dst")), "dst", "left_semi")
    inner = _stored(inner.select("src", "dst"))
    heads = inner.select(F.col("dst").alias("id"), F.lit(True).alias("follows"))
    tails = inner.select(F.col("src").alias("id"), F.lit(True).alias("leads"))
    placed = single.join(star_components(inner), "id", "left").join(heads, "id", "left").join(tails, "id", "left")
    return placed.select(
        "id",
        F.coalesce("component", "id").alias("run"),
        F.when(F.col("follows").isNull(), F.col("before")).alias("first"),
        F.when(F.col("leads").isNull(), F.col("after")).alias("last"),
    )


def _strength(links: DataFrame) -> DataFrame:
    """(id, w) with the lowest ``w`` for the strongest vertices, those with many links both ways.

    They are the likeliest to be in a large component; then one search finds all of it."""
    ends = links.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return ends.groupBy("id").agg((-F.sum("o").cast("double") * F.sum("i")).alias("w"))


def _backwards(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _without(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links between vertices that are not among ``members``."""
    return links.join(members.select(F.col("id").alias("src")), "src", "left_anti").join(members.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst")


def _core(links: DataFrame) -> DataFrame:
    """(id, run): other vertices within six links of the strongest vertex, ``run``, both ways."""
    root = _stored(_strength(links).orderBy("w", "id").limit(1).select("id"))
    reached = nearest_seed_search(links, root, 6)
    reaching = nearest_seed_search(_backwards(links), root, 6)
    both = reached.filter("depth > 0").join(reaching.select("id"), "id", "left_semi")
    return _stored(both.select("id", F.col("centroid").alias("run")))


def _shrunk(links: DataFrame, core: DataFrame) -> DataFrame:
    """The links after every vertex of ``core`` has become its ``run``."""
    named = links.join(core.select(F.col("id").alias("src"), F.col("run").alias("a")), "src", "left").join(core.select(F.col("id").alias("dst"), F.col("run").alias("b")), "dst", "left")
    return named.select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst")).filter("src != dst").distinct()


def _coloured(links: DataFrame) -> DataFrame:
    """(id, root): the strongest vertex that reaches each vertex, itself included."""
    state = _strength(links).select("id", F.struct("w", F.col("id").alias("root")).alias("colour"), F.lit(True).alias("new"))
    state = _stored(state)
    with stored_links(links) as send:
        while not state.filter("new").isEmpty():
            offers = send(state.filter("new").select(F.col("id").alias("src"), "colour")).groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
            better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
            state = _stored(state.join(offers, "id", "left").select("id", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("new")))
    return state.select("id", F.col("colour.root").alias("root"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every src and every non-null dst.

    ``component`` is the smallest vertex of those that the vertex reaches and that
    reach it, itself included.  Repeated edges, loops and rows without a target link
    nothing.  Every step is stored; only counts return to the caller's process."""
    ensure_checkpointing(edges.sparkSession)
    # Repeated links go when they are stored for the searches, and after the core has shrunk.
    links = edges.filter("src != dst").select("src", "dst")
    roots = edges.sparkSession.range(0).select("id", F.col("id").alias("root"))
    core = _core(links)
    links = _stored(_shrunk(links, core))
    shrunk = [(core, core.select("run", F.col("run").alias("src"), F.col("run").alias("dst")).distinct())]
    n_links = links.count()
    while n_links:
        links = _stored(_without_ends(links))
        runs = _stored(_runs(links))
        if not runs.isEmpty():
            across = _stored(runs.groupBy("run").agg(F.min("first").alias("src"), F.min("last").alias("dst")))
            # A ring on its own is a component; other runs are settled once their ends are.
            rings = across.filter("src IS NULL").select("run")
            roots = roots.union(runs.join(rings, "run", "left_semi").select("id", F.col("run").alias("root")))
            shrunk.append((runs.select("id", "run"), across.filter("src IS NOT NULL")))
            links = _stored(_without(links, runs).union(across.filter("src != dst").select("src", "dst")).distinct())
        before, n_links = n_links, links.count()
        if n_links == 0 or n_links < 0.9 * before:
            continue
        colours = _coloured(links)
        # No component has two colours.
        inside = links.join(colours.withColumnsRenamed({"id": "src", "root": "of_src"}), "src").join(colours.withColumnsRenamed({"id": "dst", "root": "of_dst"}), "dst")
        inside = _stored(inside.filter("of_src = of_dst").select("src", "dst"))
        members = nearest_seed_search(_backwards(inside), colours.filter("id = root").select("id"), None).select("id", F.col("centroid").alias("root"))
        roots = roots.union(members)
        links = _stored(_without(inside, members))
        n_links = links.count()
    for runs, across in reversed(shrunk):
        # A run belongs to the component of its ends if they share one; a vertex without a root is its own.
        ends = across.join(roots.withColumnsRenamed({"id": "src", "root": "of_src"}), "src", "left").join(roots.withColumnsRenamed({"id": "dst", "root": "of_dst"}), "dst", "left")
        joined = ends.select("run", F.coalesce("of_src", "src").alias("root"), F.coalesce("of_dst", "dst").alias("other")).filter("root = other")
        roots = _stored(roots.union(runs.join(joined, "run").select("id", "root")))
    named = _stored(edge_vertices(edges).join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root")))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"), F.count("*").alias("size"))
    return attach_groups(named, smallest, "root", "size", "id", named.count()).select("id", "component")
