"""Immutable, versioned outputs: nothing written earlier is ever overwritten or deleted.

Each write creates a new folder ``<root>/version-<n>-<id>`` holding one or more
named tables and, written last, a ``_committed`` marker. Readers use the newest
committed version. A Parquet overwrite is not atomic and would delete the
previous data; here a crash mid-write leaves an uncommitted folder that
readers ignore, and a replayed micro-batch finds its version already
committed and leaves it as it is. Retention of old versions is left to the
operator of the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payscope.session import path_exists, run_dir

MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to a fresh folder below the shared one and read back.

    Parquet takes a small part of the space of a checkpoint, whose rows are not
    compressed, and later steps read only the columns they use.
    """
    path = run_dir(df.sparkSession, "steps")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class Versions:
    """Numbered, immutable versions of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Committed versions and their folders (the first committed folder per number).

        One glob over the commit markers, so the cost does not grow with a
        call per version folder.
        """
        if not path_exists(self.spark, self.root):
            return {}
        jvm = self.spark.sparkContext._jvm
        fs, _ = _fs(self.spark, self.root)
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/version-*/{MARKER}/_SUCCESS")
        statuses = fs.globStatus(pattern) or []
        names = sorted(st.getPath().getParent().getParent().getName() for st in statuses)
        found: dict[int, str] = {}
        for name in names:
            number = int(name.split("-")[1])
            found.setdefault(number, f"{self.root}/{name}")
        return found

    def latest(self, below: int | None = None) -> int | None:
        numbers = [n for n in self.committed() if below is None or n < below]
        return max(numbers) if numbers else None

    def path(self, version: int | None = None) -> str:
        versions = self.committed()
        number = max(versions) if version is None and versions else version
        if number is None or number not in versions:
            raise FileNotFoundError(f"no committed version {version} under {self.root}")
        return versions[number]

    def read(self, name: str, version: int | None = None, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path(version)}/{name}")

    def write(self, tables: dict[str, DataFrame | Callable[[str], None]],
              version: int | None = None) -> str:
        """Write ``tables`` as a new committed version; return its folder.

        A value may be a DataFrame (written as Parquet) or a function writing
        to the path it is given. When ``version`` is already committed (a
        replayed batch), the existing folder is returned and nothing is
        written.
        """
        existing = self.committed()
        if version is None:
            version = (max(existing) + 1) if existing else 1
        elif version in existing:
            return existing[version]
        folder = f"{self.root}/version-{version:012d}-{uuid.uuid4().hex[:12]}"
        for name, value in tables.items():
            target = f"{folder}/{name}"
            if isinstance(value, DataFrame):
                value.write.mode("errorifexists").parquet(target)
            else:
                value(target)
        self.spark.createDataFrame([(version,)], "version long").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{folder}/{MARKER}")
        return folder

    def read_all(self, name: str, schema, partitioned: bool = False,
                 above: int | None = None, upto: int | None = None) -> DataFrame:
        """The union of table ``name`` over committed versions (a batch log).

        Only versions numbered above ``above`` and up to ``upto`` are read
        when those are given.
        Partitioned tables are read per version and unioned, since each
        version folder is its own partition root.
        """
        paths = [f"{p}/{name}" for n, p in sorted(self.committed().items())
                 if (above is None or n > above) and (upto is None or n <= upto)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        if not partitioned:
            return self.spark.read.schema(schema).parquet(*paths)
        from functools import reduce
        parts = [self.spark.read.schema(schema).parquet(path) for path in paths]
        return reduce(DataFrame.unionByName, parts)


class CompactedLog:
    """A batch log plus snapshots that fold it, so reads need not scan every batch.

    ``reduce`` must be associative and idempotent (such as "latest per key"):
    the current state is ``reduce(snapshot + batches after it)``, whatever the
    snapshot interval.
    """

    def __init__(self, spark: SparkSession, root: str, schema, reduce, every: int = 50):
        self.log = Versions(spark, f"{root}/log")
        self.snapshots = Versions(spark, f"{root}/snapshots")
        self.schema = schema
        self.reduce = reduce
        self.every = every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Log one batch's rows; every ``every`` batches also write a snapshot."""
        self.log.write({"rows": rows}, batch_id)
        if (batch_id + 1) % self.every == 0:
            self.snapshots.write({"rows": self.current(upto=batch_id)}, batch_id)

    def current(self, upto: int | None = None) -> DataFrame:
        """The reduced state over all batches (or batches up to ``upto``)."""
        snap = self.snapshots.latest(below=None if upto is None else upto + 1)
        parts = self.log.read_all("rows", self.schema, above=snap, upto=upto)
        if snap is not None:
            parts = self.snapshots.read("rows", snap, self.schema).unionByName(parts)
        return self.reduce(parts)
