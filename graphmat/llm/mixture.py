"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Multiples of the golden ratio, taken modulo one, fall
evenly over the unit interval however many there are; the source whose stretch
of cumulative weight holds a slot's point fills that slot.  Any part of the mix
therefore holds the sources in nearly their target shares.  Each source's
documents are shuffled into one stream of words, the stream is cut into blocks
of equal length, and the n-th slot of a source takes its n-th block.  Built-in
DataFrame operations do all the work.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmat.llm.running import running_sums
from graphmat.operators.skew import attach_groups
from graphmat.session import ensure_checkpointing

#: The golden ratio's fraction to 15 digits.
_GOLDEN, _ONE = Decimal(618033988749895), Decimal(10**15)
#: Cells of the unit interval by which slots find their source.
_CELLS = 1024
#: A stretch of this many slots is ranked by one task.
_STRETCH = 1 << 16


def word_count(text: Column) -> Column:
    """long: runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): how many words the mix takes from each source.

    Sources are ordered by code point, null last, and get ``weights`` in turn,
    over and over.  The mix holds ``share`` times all words.  A target stops at
    ``most`` times its source's size, and the others share the excess by weight.
    Filling the sources in order of most size per weight finds the level at which
    this settles.  There is one row per source from here on."""
    if not 0 <= share <= most:
        raise ValueError("the mix can't hold more than every source at its limit")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    full = (F.col("source_size") * most).cast("double")
    order = Window.orderBy((full / F.col("w")).asc(), F.col("source").asc_nulls_last())
    filled = weighed.select(
        "*",
        full.alias("full"),
        F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("filled"),
        F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open_w"),
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("budget"),
    ).withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open_w"))
    # The first source that the remaining level doesn't fill sets the level for all after it.
    settled = F.min(F.when(F.col("level") * F.col("w") <= F.col("full"), F.struct(F.col("full") / F.col("w"), F.col("level")))).over(Window.partitionBy())
    level = F.coalesce(settled["level"], F.lit(float("inf")))
    return filled.select("source", "source_size", F.least("full", level * F.col("w")).alias("target"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(source, slot, rank): which source fills each slot, and its how-manieth slot it is.

    There is about one slot per ``block_words`` words of the mix.  Each source
    with a target also gets one slot of its own, so that even the smallest takes
    part."""
    spark = targets.sparkSession
    live = targets.filter("target >= 0.5")
    total = live.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(total // block_words)
    upto = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last())) / total
    stretches = live.select("source", (upto - F.col("target") / total).alias("low"), upto.alias("high"))
    cells = stretches.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS)))))
    point = ((F.col("id").cast("decimal(18,0)") * F.lit(_GOLDEN)) % F.lit(_ONE)).cast("double") / float(_ONE)
    slots = spark.range(1, n_slots + 1).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    placed = slots.join(cells, "cell").filter("point >= low and point < high").select("source", "slot")
    own = live.select("source", F.lit(0).cast("long").alias("slot"))
    ranked = running_sums(
        placed.union(own).withColumn("one", F.lit(1)), ["source"], F.floor(F.col("slot") / _STRETCH), ["slot"], {"rank": "one"}
    )
    return ranked.select("source", "slot", "rank")


def _name_of(source: str) -> Column:
    """A source as a value that is never null and differs between all sources, null included."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _block_at(word: Column) -> Column:
    """The block that holds a word, if ``words`` are cut into ``n_slots`` blocks whose
    lengths differ by one at most, the longer ones first."""
    longer = F.expr("words % n_slots * (words div n_slots + 1)")
    return F.when(word < longer, F.floor(word / F.expr("words div n_slots + 1"))).otherwise(
        F.expr("words % n_slots") + F.floor((word - longer) / F.expr("greatest(words div n_slots, 1)"))
    )


def _block_start(block: Column) -> Column:
    return block * F.expr("words div n_slots") + F.least(block, F.expr("words % n_slots"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 256,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    shuffle_by: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix and the sizes that it was made from.

    The mix has one row per stretch of a document in a slot: slot, source, key,
    pass (0 the first time a document is used), first_word and n_words.  The
    sizes have key, source, size, source_size and target.  A source gives its
    target, rounded, to the word; no document is used more than ``most`` times,
    rounded up, nor gives more words than that allows.  The shuffle depends on
    ``seed`` and the column ``shuffle_by``, by default the key, so a rerun gives the
    same mix.  Documents without
    words, and null texts, are in the sizes and not in the mix."""
    ensure_checkpointing(docs.sparkSession)
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(shuffle_by or key, F.lit(seed)).alias("shuffled")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    schedule = slot_schedule(targets, block_words).checkpoint()
    taken = F.round("target").cast("long")
    blocks = schedule.groupBy("source").agg(F.count("*").alias("n_slots"))
    counts = sizes.groupBy("source").agg(F.count("*").alias("n_docs"))
    plans = (
        targets.join(blocks.withColumnRenamed("source", "_blocks"), F.col("source").eqNullSafe(F.col("_blocks")), "left")
        .join(counts.withColumnRenamed("source", "_counts"), F.col("source").eqNullSafe(F.col("_counts")))
        .select(_name_of("source").alias("_name"), "source_size", "target", taken.alias("words"), "n_slots", "n_docs")
    )
    planned = attach_groups(sizes.withColumn("_name", _name_of("source")), plans, "_name", "n_docs", "key", sizes.count()).drop("_name")
    placed = running_sums(planned, ["source"], F.shiftright("shuffled", 54), ["shuffled", "key"], {"start": "size"})
    passes = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))).alias("pass")).select(
        "source", "key", "pass", "words", "n_slots",
        (F.col("start") + F.col("pass") * F.col("source_size")).alias("first"),
        F.least(F.col("start") + F.col("pass") * F.col("source_size") + F.col("size"), F.col("words")).alias("last"),
    )
    pieces = passes.filter("first < last").withColumn("rank", F.explode(F.sequence(_block_at(F.col("first")), _block_at(F.col("last") - 1))))
    begin = F.greatest("first", _block_start(F.col("rank")))
    end = F.least("last", _block_start(F.col("rank") + 1))
    at = schedule.select(F.col("source").alias("_source"), F.col("rank").alias("_rank"), "slot")
    mix = pieces.join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank"))).select(
        "slot", "source", F.col("key").alias(key), "pass", (begin - F.col("first")).alias("first_word"), (end - begin).alias("n_words")
    )
    described = planned.select(F.col("key").alias(key), "source", "size", "source_size", "target")
    return mix, described


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken, first_slot): the words that the mix takes of
    every document, and the first slot of the schedule that holds some of them."""
    mix, sizes = mix_sources(docs, **options)
    taken = mix.groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )
