"""Near-duplicate documents by one-permutation MinHash, confirmed on whole texts.

A document is the set of its runs of five words.  One hash of each run both
picks a bin and ranks within it, so a single pass gives all minima; an empty bin
borrows from a bin that a fixed random order of its own reaches first (optimal
densification).  Bins are combined to bands, and documents that share a band
value meet in a bucket.

Within a bucket, every document is compared with one centre only (a star), not with
the others.  Each bin's minimum also gives two bits of a sketch.  Two texts' sketches
differ in few places if the texts are alike, so Spark compares 64 bytes a document
before it fetches any text.  The bound lies six standard deviations above what texts
at the threshold differ in: about one such pair in a thousand million would be missed,
far fewer than by the bands.

A star can miss a link between two documents that are unlike its centre.  Buckets that
then still hold several components are compared in full, but no pair of theirs becomes
a row: documents that such buckets connect form a group, a group is dealt into blocks
of bounded size, and each task compares the shingles of two blocks.  It reports no more
links than it takes to connect them.  Every pair that shares a bucket is thus compared,
known to be connected, or ruled out by the sketches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmat.llm.words import mix, run_hashes, word_hashes
from graphmat.operators.components import star_components
from graphmat.operators.skew import attach_groups
from graphmat.session import compact_checkpoint, ensure_checkpointing

RUN_WORDS = 5
_BINS = 240
#: A band has at most this many bins; more bands of fewer bins find documents that are less alike.
_MOST_ROWS = 5
#: Odds at which two documents that are just alike enough may share no band.
_MISSED = 3e-6
#: Documents and shingles in a block, on average; a task holds two blocks.
_BLOCK_DOCS, _BLOCK_RUNS = 512, 500_000
#: A task compares the whole texts of its pairs.
_PAIRS_PER_TASK = 5_000
#: 64-bit words that hold one bit of every bin.
_PLANE = -(-_BINS // 64)
#: For each bin, the order in which it looks for a filled bin to borrow from.
_BORROW = np.argsort(mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64)).reshape(_BINS, _BINS), axis=1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a document's runs of five words.

    Fewer words make one run; no words make none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(words, min(RUN_WORDS, len(words))))


def _minima(sorted_hashes: np.ndarray) -> np.ndarray:
    """The least hash of every bin."""
    bins = ((sorted_hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    minima, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    minima[bins[first]] = sorted_hashes[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        minima[empty] = minima[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return minima


def _rows_per_band(percent: int) -> int:
    """The most bins a band can have if it is to find documents alike to ``percent``."""
    for rows in range(_MOST_ROWS, 0, -1):
        if (1 - (percent / 100) ** rows) ** (_BINS // rows) <= _MISSED:
            return rows
    raise ValueError(f"documents alike to only {percent} percent can't be found reliably")


def _bands(minima: np.ndarray, rows: int) -> np.ndarray:
    table = minima.reshape(-1, rows)
    band = np.arange(1, len(table) + 1, dtype=np.uint64)
    for row in range(rows):
        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + table[:, row])
    return band.view(np.int64)


def _sketch(minima: np.ndarray) -> np.ndarray:
    """Two bits of every bin's minimum, as two planes of 64-bit words."""
    # The bin's number goes in too, so that bins which borrowed the same minimum still differ.
    bits = mix(minima + np.arange(1, _BINS + 1, dtype=np.uint64))
    planes = np.zeros((2, 64 * _PLANE), np.uint8)
    planes[:, :_BINS] = bits & np.uint64(1), bits >> np.uint64(63)
    return np.packbits(planes).view(np.int64)


@F.arrow_udf(
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("same", T.BinaryType())
    .add("bands", T.ArrayType(T.LongType()))
    .add("sketch", T.ArrayType(T.LongType()))
)
def signature(texts: pa.Array, rows: pa.Array) -> pa.Array:
    """The size of a text's shingle set, a digest that equal sets share, its band values and its sketch.

    ``rows`` is the number of bins in a band.
    A null text and one without words have size 0 and nothing else."""
    sizes, same, bands, sketches = [], [], [], []
    for words, n_rows in zip(word_hashes(texts.to_pylist()), rows.to_pylist()):
        found = shingles(words)
        sizes.append(len(found))
        same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
        minima = _minima(found) if len(found) else None
        bands.append(None if minima is None else _bands(minima, n_rows))
        sketches.append(None if minima is None else _sketch(minima))
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, longs), pa.array(sketches, longs)],
        ["n_shingles", "same", "bands", "sketch"],
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(words).view(np.int64) for words in word_hashes(texts.to_pylist())], pa.list_(pa.int64()))


@F.arrow_udf(T.BooleanType())
def _alike(one: pa.Array, two: pa.Array, percent: pa.Array) -> pa.Array:
    """Whether two texts share at least ``percent`` of their joint shingles."""
    # A centre stands in many pairs of a batch; its text is hashed once.
    left, right = one.to_pylist(), two.to_pylist()
    distinct = list({*left, *right})
    found = dict(zip(distinct, map(shingles, word_hashes(distinct))))
    out = []
    for a, b, least in zip(left, right, percent.to_pylist()):
        a, b = found[a], found[b]
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * shared >= least * (len(a) + len(b) - shared))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose texts are alike."""
    named = pairs.select(F.explode(F.array("src", "dst")).alias("key")).distinct()
    texts = compact_checkpoint(texts.join(named, "key", "left_semi"), _PAIRS_PER_TASK)
    one = texts.select(F.col("key").alias("src"), F.col("text").alias("_one"))
    two = texts.select(F.col("key").alias("dst"), F.col("text").alias("_two"))
    return pairs.join(one, "src").join(two, "dst").filter(_alike("_one", "_two", F.lit(percent))).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept): the group of near-duplicates of every document.

    Two documents are linked if their sets of five-word runs, A-Z in lower case,
    share at least ``percent`` of their union.  ``component_id`` is the smallest
    key that links reach, the document's own included; ``kept`` marks the document
    of that key.  Documents without words, and null texts, are linked with
    nothing.  Keys must be distinct integers.  A ``percent`` below 6 is an error:
    documents so unlike share too few minima to be found."""
    ensure_checkpointing(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = texts.select("key", signature("text", F.lit(_rows_per_band(percent))).alias("s")).select("key", "s.*").checkpoint()

    # Equal sets need no comparison: the smallest key stands for all of them.
    classes = signed.filter("same is not null").groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("n")).checkpoint()
    buckets = _shared_buckets(signed.join(classes.select(F.col("first").alias("key")), "key", "left_semi"))
    found = _linked(buckets, texts, percent).withColumnRenamed("id", "first")
    named = classes.join(found, "first", "left").select("same", "n", F.coalesce("component", "first").alias("component"))
    member = attach_groups(signed.select("key", "n_shingles", "same"), named, "same", "n", "key", signed.count())
    component = F.coalesce("component", "key")
    return member.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), (F.col("key") == component).alias("kept"))


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """(bucket, key, n_shingles, sketch, met): band values that several documents have,
    those documents, and how many others each of them meets, over all its buckets."""
    banded = signed.select("key", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = banded.join(shared, "bucket").checkpoint()
    met = members.groupBy("key").agg(F.sum("n").alias("met")).join(signed.select("key", "n_shingles", "sketch"), "key")
    return members.drop("n").join(met, "key").checkpoint()


def _may_be_alike(percent: int) -> Column:
    """Whether a member and its bucket's centre can be alike, by their sizes and their sketches."""
    mine, other = F.col("sketch"), F.col("c.sketch")
    differ = sum(F.bit_count(mine[i].bitwiseXOR(other[i]).bitwiseOR(mine[i + _PLANE].bitwiseXOR(other[i + _PLANE]))) for i in range(_PLANE))
    # Bins with different minima still agree in both bits one time in four.
    odds = 0.75 * (1 - percent / 100)
    most = int(_BINS * odds + 6 * (_BINS * odds * (1 - odds)) ** 0.5)
    sizes = F.col("n_shingles"), F.col("c.n_shingles")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differ <= most)


def _linked(buckets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(id, component) of all documents that are linked with another one."""
    # The centre is the member that meets most others: copies of one text are closer to it than to each other.
    stars = buckets.groupBy("bucket").agg(F.max(F.struct("met", "key", "n_shingles", "sketch")).alias("c"))
    pairs = compact_checkpoint(
        buckets.join(stars, "bucket")
        .filter((F.col("key") != F.col("c.key")) & _may_be_alike(percent))
        .select(F.greatest("key", "c.key").alias("src"), F.least("key", "c.key").alias("dst"))
        .distinct(),
        _PAIRS_PER_TASK,
    )
    links = _confirmed(pairs, texts, percent).checkpoint()
    components = star_components(links)
    rest = buckets.join(stars.select("bucket", "c.key"), ["bucket", "key"], "left_anti").select("bucket", "key")
    open_ = rest.join(components.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    # Only buckets with several components can hold a link that is still missing.
    mixed = open_.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ = compact_checkpoint(open_.join(mixed.select("bucket"), "bucket"))
    if open_.isEmpty():
        return components
    return star_components(links.union(_links_in_groups(_groups_to_compare(open_), open_, texts, percent)))


def _groups_to_compare(open_: DataFrame) -> DataFrame:
    """(group, key): sets of documents that hold every pair which shares a bucket.

    Near copies share many buckets, so the documents that these connect are compared
    once, as one group.  Where that would take more comparisons than the buckets do,
    as in a long chain of them, each bucket is a group."""
    sizes = open_.groupBy("bucket").agg(F.min("key").alias("first"), F.count("*").cast("double").alias("n"))
    named = open_.select("bucket", "key").join(sizes, "bucket")
    chains = compact_checkpoint(star_components(named.select(F.col("key").alias("src"), F.col("first").alias("dst"))).toDF("key", "chain"))
    separate = sizes.join(chains.withColumnRenamed("key", "first"), "first").groupBy("chain").agg(F.sum(F.col("n") * F.col("n")).alias("separate"))
    joint = chains.groupBy("chain").agg(F.count("*").cast("double").alias("n")).join(separate, "chain")
    as_one = joint.select("chain", (F.col("n") * F.col("n") <= F.col("separate")).alias("as_one"))
    whole = chains.join(as_one.filter("as_one"), "chain").select(F.struct(F.lit(0).alias("kind"), F.col("chain").alias("id")).alias("group"), "key")
    parts = chains.join(as_one.filter("not as_one"), "chain").join(open_.select("bucket", "key"), "key")
    return whole.union(parts.select(F.struct(F.lit(1).alias("kind"), F.col("bucket").alias("id")).alias("group"), "key"))


def _links_in_groups(groups: DataFrame, open_: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(src, dst): enough links to connect all documents of a group that are alike."""
    docs = open_.select("key", "component").distinct()
    runs = compact_checkpoint(texts.join(docs, "key").select("key", "component", _runs("text").alias("runs")), _PAIRS_PER_TASK)
    members = groups.join(runs.select("key", F.size("runs").alias("n_runs")), "key").checkpoint()
    blocks = F.greatest(F.ceil(F.count("*") / _BLOCK_DOCS), F.ceil(F.sum("n_runs") / _BLOCK_RUNS)).cast("int")
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), blocks.alias("blocks"))
    dealt = attach_groups(members.select("group", "key"), sizes, "group", "n", "key", members.count())
    # Each block meets itself and every other one once.
    mine = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = dealt.select("group", "key", mine.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("group", "key", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def compare(group: pa.Table) -> pa.Table:
        lists = group.column("runs").combine_chunks()
        sets = [one.values.to_numpy().view(np.uint64) for one in lists]
        first = group.column("block").to_numpy() == group.column("one").to_numpy()
        second = group.column("block").to_numpy() == group.column("two").to_numpy()
        found = _connecting(sets, group.column("component").to_numpy(), np.flatnonzero(first), np.flatnonzero(second), percent)
        keys = group.column("key").to_numpy()
        return pa.table({"src": keys[[a for a, _ in found]], "dst": keys[[b for _, b in found]]}, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

    return dealt.join(runs, "key").groupBy("group", "one", "two").applyInArrow(compare, "src long, dst long")


def _connecting(sets: list[np.ndarray], component: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places (a, b), a of ``left`` and b of ``right``, of sets that are alike, as many as
    it takes to connect them where ``component`` does not."""
    sizes = np.array([len(one) for one in sets])
    # For every shingle of the right side, the documents that hold it stand in a row.
    shingle = np.concatenate([sets[i] for i in right])
    order = np.argsort(shingle, kind="stable")
    shingle, holder = shingle[order], np.repeat(np.arange(len(right)), sizes[right])[order]
    label, links = np.unique(component, return_inverse=True)[1], []
    for a in left.tolist():
        if (label[right] == label[a]).all():
            continue
        start, stop = (np.searchsorted(shingle, sets[a], side) for side in ("left", "right"))
        n = stop - start
        rows = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
        shared = np.bincount(holder[rows], minlength=len(right))
        alike = right[100 * shared >= percent * (sizes[a] + sizes[right] - shared)]
        for other in np.unique(label[alike]).tolist():
            if other != label[a]:
                links.append((a, int(alike[label[alike] == other][0])))
                label[label == other] = label[a]
    return links
