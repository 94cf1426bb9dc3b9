"""Connected components by repeated contraction, a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b), both well-mixed hashes.

    Each round points every id at its least neighbour, follows the pointers
    twice, and keeps only links between different targets, so the number of ids
    falls by a factor in each round. A component is named by one of its ids.
    """
    def between(a: str, b: str, df: DataFrame) -> DataFrame:
        return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()

    links = written(between("a", "b", links), "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                        .select("id", F.least("id", "b").alias("up")), "least")
        then = least.select(F.col("id").alias("up"), F.col("up").alias("top"))
        up = written(least.join(then, "up").select("id", F.col("top").alias("up")), "up")
        links = written(between("x", "y", links
                                .join(up.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
                                .join(up.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")), "links")
        if found is None:
            found = up.withColumnRenamed("up", "component")
        else:
            found = found.join(up.withColumnRenamed("id", "component"), "component", "left") \
                .select("id", F.coalesce("up", "component").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if found is None else found
