"""Running sums within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, groups: list[str], part: Column, order: list, sums: dict[str, str]) -> DataFrame:
    """Add, for each ``name: column`` of ``sums``, the column's sum over all earlier
    rows of the same group.

    ``part`` cuts a group into consecutive stretches: it must never fall as
    ``order`` rises.  Stretches are summed first, and only these sums are added up
    across a group; the rows themselves are ordered within their stretch.  Null
    group values form a group; rows that tie in ``order`` come in any order."""
    cut = rows.withColumn("_part", part)
    keys = [*groups, "_part"]
    totals = cut.groupBy(*keys).agg(*(F.sum(c).alias(f"_{name}") for name, c in sums.items()))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)),
        *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums),
    )
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(starts, match).select(
        *rows.columns,
        *((F.col(f"_{name}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(name) for name, c in sums.items()),
    )
