"""Intermediate tables in the cluster's shared folder, and packed shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the stored table.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    The tables stay until the folder's owner removes them.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Split parallel arrays by ``part``: (part, bytes of each column's share)."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = [c[order] for c in columns]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for a, b in zip(starts, [*starts[1:], len(part)], strict=True):
        yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def joined(column: Iterable[bytes], dtype) -> np.ndarray:
    """The array whose pieces ``dealt`` has packed."""
    return np.frombuffer(b"".join(column), dtype)


def batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


#: A bit filter has 2**23 slots, one megabyte, however many values it is made from.
FILTER_BITS, BUCKET_BITS = 23, 15


def bit_filter(df: DataFrame, hashed: Column) -> np.ndarray:
    """Which slots hold a value of the 64-bit hash ``hashed``; test others with ``passes``.

    It spares rows a join that would drop them. Rows that pass by chance are
    left to that join.
    """
    slot = F.shiftrightunsigned(hashed, 64 - FILTER_BITS)
    size = 1 << BUCKET_BITS
    bits = np.zeros(1 << FILTER_BITS, bool)
    for row in df.groupBy(F.shiftright(slot, BUCKET_BITS).alias("bucket")).agg(
            F.bitmap_construct_agg(slot.bitwiseAND(F.lit(size - 1))).alias("bits")).collect():
        bits[row.bucket * size:(row.bucket + 1) * size] = np.unpackbits(
            np.frombuffer(row.bits, np.uint8), bitorder="little")
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bits[(hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
