"""Exact positions and order statistics without gathering a group in one task.

``percentile`` and ``median`` keep every value of a group in one aggregation
buffer, which breaks when one group (an industry, a merchant) holds a large
share of all rows. Here the rows are sorted globally instead: the range
exchange samples the keys and splits even a hot group across many tasks.
Each row's position is its rank within its sort partition plus the number of
rows in all earlier partitions; those per-partition totals are one row per
partition, a size bounded by the partition count.

The sorted rows are checkpointed to the shared checkpoint folder, which fixes
the partition layout used by both the offsets and the final rows and cuts
the lineage, so a lost executor does not force a re-sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def ordered_positions(df: DataFrame, order_by: list[str | Column],
                      weight: str | None = None, checkpoint: bool = True) -> DataFrame:
    """Add ``_before``: the total weight of all rows ordered before each row.

    Rows are ordered by ``order_by`` (which should be unique for a stable
    answer). Without ``weight`` every row weighs 1, so ``_before + 1`` is the
    row's 1-based position. With ``weight`` (e.g. the count of a distinct
    value) a row covers positions ``_before + 1`` to ``_before + weight``.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    rows = df.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id())
    if checkpoint:
        rows = rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    rows = rows.withColumn("_part", part).withColumn("_w", w.cast("long"))
    totals = rows.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    running = F.sum("_w").over(Window.partitionBy("_part").orderBy("_rid")
                               .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_upto", running)
    rows = rows.join(F.broadcast(offsets), "_part")
    return (rows.withColumn("_before", F.col("_offset") + F.col("_upto") - F.col("_w"))
            .drop("_rid", "_part", "_w", "_offset", "_upto"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts_positions(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Distinct ``(groups, value)`` with ``_count``, group size ``_n`` and group-relative ``_before``.

    Nulls in ``value`` are skipped. The pre-aggregation to distinct values
    runs map-side before any sort, so the sort handles at most one row per
    distinct value. Group starts and sizes are one row per group, joined
    back; adaptive execution broadcasts them or splits a skewed group.
    """
    keys = list(groups) or ["_g"]
    base = df if groups else df.withColumn("_g", F.lit(0))
    counts = (base.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count")))
    placed = ordered_positions(counts, [*keys, value], weight="_count")
    stats = placed.groupBy(*keys).agg(F.min("_before").alias("_start"),
                                      F.sum("_count").alias("_n"))
    placed = null_safe_join(placed, stats, keys)
    placed = placed.withColumn("_before", F.col("_before") - F.col("_start")).drop("_start")
    return placed if groups else placed.drop("_g")


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at ``p * (n - 1)``.

    Returns one row per group with the group keys, ``n`` and one double column
    per entry of ``probabilities``. A median is ``{"median": 0.5}``.
    """
    placed = value_counts_positions(df, groups, value)
    v = F.col(value).cast("double")
    lo_hi = []
    for name, p in probabilities.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_count"))
        covers_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_count"))
        lo_hi += [F.max(F.when(covers_lo, v)).alias(f"{name}__lo"),
                  F.max(F.when(covers_hi, v)).alias(f"{name}__hi"),
                  F.max(F.when(covers_lo, pos - lo)).alias(f"{name}__frac")]
    agg = placed.groupBy(*groups).agg(F.max("_n").alias("n"), *lo_hi)
    out = [F.col(f"{k}__lo") + (F.col(f"{k}__hi") - F.col(f"{k}__lo")) * F.col(f"{k}__frac")
           for k in probabilities]
    return agg.select(*groups, "n", *[c.alias(k) for c, k in zip(out, probabilities)])
