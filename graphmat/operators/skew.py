"""Joins that stay even when one key holds much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows goes to every task; there are fewer such groups than this.
_PARTS = 1000


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, or nulls where there is none.

    ``groups`` has one row per value of ``key``; its column ``size``, which is left
    out, counts that value's rows among the ``total`` in ``rows``.  Groups with more
    than a thousandth of all rows number less than a thousand, so they are broadcast.
    Their rows go through the shuffle spread out by ``spread_by``, a column that
    differs between them."""
    values = [c for c in groups.columns if c not in (key, size)]
    is_hot = F.col(size) * _PARTS > total
    hot = groups.filter(is_hot).select(F.col(key).alias("_hot"), *(F.col(v).alias(f"_hot_{v}") for v in values))
    cold = groups.filter(~is_hot).select(F.col(key).alias("_cold"), F.lit(0).cast("long").alias("_part"), *(F.col(v).alias(f"_cold_{v}") for v in values))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    # Rows that have found their group, or have no key, match nothing more.
    part = F.when(F.col("_hot").isNotNull() | F.col(key).isNull(), F.xxhash64(spread_by).bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long"))
    joined = marked.withColumn("_spread", part).join(cold, (F.col(key) == F.col("_cold")) & (F.col("_spread") == F.col("_part")), "left")
    return joined.select(*(rows[c] for c in rows.columns), *(F.coalesce(f"_hot_{v}", f"_cold_{v}").alias(v) for v in values))
