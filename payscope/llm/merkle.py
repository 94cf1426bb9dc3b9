"""Fixity audit of archive replicas with Merkle trees.

An archive is a run of records at byte offsets. Records are hashed into ranges
of ``RANGE_BYTES`` bytes, ranges into tree nodes of ``FANOUT`` children, up to
one root per archive. Two replicas are compared from the roots down, following
only branches that differ, so an intact archive costs one comparison and a
damaged one leads straight to its records. A range bounds the records of a
group whatever the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import written

RANGE_BYTES = 1 << 20
FANOUT_BITS = 4


def ranges(records: DataFrame, archive_col: str, offset_col: str, record_col: str) -> DataFrame:
    """One row per archive and offset range: its hash and its records' offsets and hashes.

    Repeated offsets keep all their records; the order is by offset, then hash.
    """
    offset = F.coalesce(F.col(offset_col).cast("long"), F.lit(-1))
    leaves = records.select(
        F.coalesce(F.col(archive_col).cast("string"), F.lit("")).alias("archive"),
        offset.alias("offset"), F.floor(offset / RANGE_BYTES).cast("long").alias("node"),
        F.sha2(F.coalesce(F.col(record_col).cast("binary"), F.lit("").cast("binary")), 256).alias("digest"))
    grouped = leaves.groupBy("archive", "node").agg(
        F.array_sort(F.collect_list(F.struct("offset", "digest"))).alias("records"))
    listed = F.transform("records", lambda r: F.concat_ws(":", r["offset"], r["digest"]))
    return grouped.withColumn("hash", F.sha2(F.array_join(listed, ","), 256))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: each parent hashes its children in order."""
    return (nodes.groupBy("archive", F.shiftright("node", FANOUT_BITS).alias("node"))
            .agg(F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("children"))
            .select("archive", "node", F.sha2(F.array_join(F.transform(
                "children", lambda c: F.concat_ws(":", c["node"], c["hash"])), ","), 256).alias("hash")))


def tree(records: DataFrame, archive_col: str, offset_col: str, record_col: str, height: int) -> list[DataFrame]:
    """All levels of the archives' trees, the offset ranges first and the roots last."""
    levels = [written(ranges(records, archive_col, offset_col, record_col), "ranges")]
    for _ in range(height):
        levels.append(written(parents(levels[-1].select("archive", "node", "hash")), "nodes"))
    return levels


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes of one level that the replicas do not share."""
    return (left.select("archive", "node", F.col("hash").alias("left_hash"))
            .join(right.select("archive", "node", F.col("hash").alias("right_hash")),
                  ["archive", "node"], "full")
            .where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))
            .select("archive", "node"))


def audit(original: DataFrame, replica: DataFrame, archive_col: str = "archive",
          offset_col: str = "offset", record_col: str = "record") -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Returns archive, offset, ``damage`` (altered, missing or extra) and both
    records' SHA-256. A null record counts as empty, a null archive as '', a
    null offset as -1; an empty table on either side makes all records of the
    other missing or extra; equal repeated records cancel out.
    """
    last = max((df.agg(F.max(F.col(offset_col).cast("long"))).first()[0] or 0 for df in (original, replica)))
    height = -(-(last // RANGE_BYTES).bit_length() // FANOUT_BITS)
    left, right = (tree(df, archive_col, offset_col, record_col, height) for df in (original, replica))
    suspects = differing(left[-1], right[-1])
    for level in range(height - 1, -1, -1):
        above = suspects.withColumnRenamed("node", "parent")
        inside = [side[level].withColumn("parent", F.shiftright("node", FANOUT_BITS))
                  .join(above, ["archive", "parent"], "left_semi") for side in (left, right)]
        suspects = differing(*inside)

    def leaves(side: DataFrame, name: str) -> DataFrame:
        return (side.join(suspects, ["archive", "node"], "left_semi")
                .select("archive", F.explode("records").alias("r"))
                .groupBy("archive", F.col("r.offset").alias("offset"))
                .agg(F.array_join(F.array_sort(F.collect_list("r.digest")), ",").alias(name)))

    return (leaves(left[0], "original_sha256").join(leaves(right[0], "replica_sha256"),
                                                    ["archive", "offset"], "full")
            .where(~F.col("original_sha256").eqNullSafe(F.col("replica_sha256")))
            .withColumn("damage", F.when(F.col("replica_sha256").isNull(), "missing")
                        .when(F.col("original_sha256").isNull(), "extra").otherwise("altered"))
            .select("archive", "offset", "damage", "original_sha256", "replica_sha256"))
