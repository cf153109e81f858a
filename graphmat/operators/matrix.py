"""Sparse matrices as coordinate triples (i, j, v).

No dimensions are stored: a matrix is the bag of its entries, indices are plain
labels, repeated coordinates add, and a cell whose contributions sum to 0.0 is
still a stored cell.

The product is one plan: join on the inner index, multiply, then a partial sum
per (i, j) inside the join's stage, a shuffle on (i, j) and the final sum.  The
partial products are never materialised unless a stage is requested.  The work
is the sum over inner indices k of |M[:, k]| x |N[k, :]|, which is far larger
than either input.  Adaptive execution judges skew by input bytes and can't see
that, so an inner index with very many products is split by hand: M's entries are
dealt over several salts, and N's entries are repeated once per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries(matrix_entries: DataFrame, name: str) -> DataFrame:
    """The (i, j, v) entries of one stored matrix, ignoring rows without a value."""
    return matrix_entries.filter((F.col("matrix") == name) & F.col("v").isNotNull()).select("i", "j", "v")


def sum_cells(entries_df: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """One row per distinct coordinate with the sum of its values; zero sums stay."""
    return entries_df.filter(F.col("v").isNotNull()).groupBy(*keys).agg(F.sum("v").alias("v"))


def partial_products(m: DataFrame, n: DataFrame, split_above: int = 5_000_000) -> DataFrame:
    """(i, j, v): one product per M entry (i, k, a) and N entry (k, j, b) sharing k.

    An inner index with more than ``split_above`` products is split, so that no
    task makes many more than that.  ``partial_products(m, m)`` is a valid
    self-product."""
    products = F.col("_m") * F.col("_n")
    hot = (
        m.groupBy(F.col("j").alias("_k")).agg(F.count(F.lit(1)).alias("_m"))
        .join(n.groupBy(F.col("i").alias("_k")).agg(F.count(F.lit(1)).alias("_n")), "_k")
        .filter(products > split_above)
        .select("_k", F.least(F.ceil(products / split_above), F.col("_m")).cast("int").alias("_salts"))
    )
    salts = F.coalesce("_salts", F.lit(1))
    left = m.join(hot, F.col("j") == F.col("_k"), "left").select(
        F.col("i"), F.col("j").alias("_inner"), F.col("v").alias("_a"), F.pmod(F.xxhash64("i", "v"), salts).cast("int").alias("_salt")
    )
    right = n.join(hot, F.col("i") == F.col("_k"), "left").select(
        F.col("i").alias("_inner"), "j", F.col("v").alias("_b"), F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    )
    return left.join(right, ["_inner", "_salt"]).select("i", "j", (F.col("_a") * F.col("_b")).alias("v"))


def matmul(m: DataFrame, n: DataFrame, compact: bool = False, split_above: int = 5_000_000) -> DataFrame:
    """(i, j, v): the sparse product M x N.

    ``compact`` sums repeated coordinates of each operand before the join.  The
    result is the same by distributivity; it pays only where many repeat."""
    if compact:
        m, n = sum_cells(m), sum_cells(n)
    return sum_cells(partial_products(m, n, split_above))


def row_sums(entries_df: DataFrame) -> DataFrame:
    """(i, total, entries): M times a vector of ones, and the entries per row."""
    return entries_df.groupBy("i").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("entries"))


def shape_summary(matrix_entries: DataFrame) -> DataFrame:
    """Per stored matrix: entries, NULL values, distinct cells, rows and columns, index ranges."""
    return matrix_entries.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_values"),
        F.count_distinct("i", "j").alias("cells"),
        F.count_distinct("i").alias("distinct_rows"),
        F.count_distinct("j").alias("distinct_cols"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
    )


def low_rank_factors(
    cells: DataFrame,
    rank: int = 8,
    iterations: int = 10,
    reg: float = 0.05,
    seed: int = 7,
) -> DataFrame:
    """(side, index, factors): row and column factors whose dot products approximate v.

    Alternating least squares from Spark ML over the observed cells (i, j, v);
    ``side`` is ``row`` for a factor of row i and ``col`` for column j.  Indices
    must fit in a 32-bit integer, which ALS requires of its ids."""
    from pyspark.ml.recommendation import ALS

    model = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="i",
        itemCol="j",
        ratingCol="v",
        seed=seed,
        coldStartStrategy="drop",
    ).fit(cells.select(F.col("i").cast("int"), F.col("j").cast("int"), "v"))
    rows = model.userFactors.select(F.lit("row").alias("side"), F.col("id").cast("bigint").alias("index"), "features")
    cols = model.itemFactors.select(F.lit("col").alias("side"), F.col("id").cast("bigint").alias("index"), "features")
    return rows.union(cols).select("side", "index", F.col("features").cast("array<double>").alias("factors"))


def predict_cells(factors: DataFrame, cells: DataFrame) -> DataFrame:
    """(i, j, v, prediction): the dot product of row i's and column j's factors at each cell."""
    r = factors.filter(F.col("side") == "row").select(F.col("index").alias("i"), F.col("factors").alias("fr"))
    c = factors.filter(F.col("side") == "col").select(F.col("index").alias("j"), F.col("factors").alias("fc"))
    dot = F.aggregate(F.zip_with("fr", "fc", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return cells.join(r, "i").join(c, "j").select("i", "j", "v", dot.alias("prediction"))
