"""Exact quantiles per group without holding a group's values in one task.

Spark's exact ``percentile`` keeps a counter per distinct value of a group
in one aggregation buffer, which grows without bound for continuous values
in a large group. :func:`exact_quantiles` gives the same result (linear
interpolation between the closest ranks, position q * (n - 1)):

1. values are counted per (group, value), and those counts per whole number
   below the value;
2. running counts over a group's whole numbers tell which of them holds each
   wanted rank;
3. only the values there are put in order to find the exact one.

No task orders more than a group's whole numbers or the distinct values
between two of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Per group: ``n`` and the exact interpolated quantiles of ``value``.

    Values must be finite; NULLs are ignored, as are groups with a NULL key.
    Output columns: the group columns, ``n`` and one double column per
    quantile, named by ``names`` (default ``q<index>``).
    """
    groups = list(groups)
    names = list(names or [f"q{i}" for i in range(len(quantiles))])
    counted = (
        df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
        .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_whole", F.floor("_v"))
    )
    group = Window.partitionBy(*groups)
    wholes = counted.groupBy(*groups, "_whole").agg(F.sum("_c").alias("_c")).select(
        *groups, "_whole", F.sum("_c").over(group).alias("n"), _first_rank(group.orderBy("_whole")).alias("_first"), "_c"
    )
    positions = [F.lit(float(q)) * (F.col("n") - 1) for q in quantiles]
    wanted = F.lit(False)
    for position in positions:
        wanted |= _holds(F.floor(position)) | _holds(F.ceil(position))
    wholes = wholes.where(wanted).select(*groups, "_whole", "n", F.col("_first").alias("_before"))

    within = Window.partitionBy(*groups, "_whole").orderBy("_v")
    ranked = counted.join(wholes, on=[*groups, "_whole"]).select(
        *groups, "n", "_v", "_c", (F.col("_before") + _first_rank(within)).alias("_first")
    )

    def at(rank: Column) -> Column:
        return F.max(F.when(_holds(rank), F.col("_v")))

    found = ranked.groupBy(*groups, "n").agg(
        *[at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(positions)],
        *[at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(positions)],
    )
    return found.select(*groups, "n", *[
        (F.col(f"_low{i}") + (p - F.floor(p)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
        for i, (p, name) in enumerate(zip(positions, names, strict=True))
    ])


def _first_rank(order) -> Column:
    """Number of values before the row's own, from the counts ``_c`` in this order."""
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_c").over(before), F.lit(0))


def _holds(rank: Column) -> Column:
    """Whether a row's ``_c`` values include the one with this rank (from 0)."""
    return (F.col("_first") <= rank) & (rank < F.col("_first") + F.col("_c"))
