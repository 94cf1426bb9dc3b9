"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the types stored in the file."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the source tables of one folder.

    Each property is a plain Parquet scan, so a report that touches a few
    columns reads only those columns and filters reach the scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with some tables taken from elsewhere."""
        return ReplacedTables(self, tables)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def disputes(self) -> DataFrame:
        return self.table("disputes")

    @cached_property
    def dispute_updates(self) -> DataFrame:
        return self.table("dispute_updates")

    @cached_property
    def payment_files(self) -> DataFrame:
        return self.table("payment_files")

    @cached_property
    def authorisation_events(self) -> DataFrame:
        return self.table("authorisation_events")

    @cached_property
    def currency_rates(self) -> DataFrame:
        return self.table("currency_rates")


class ReplacedTables(Tables):
    """Another folder's tables, but for those given."""

    def __init__(self, others: Tables, given: dict[str, DataFrame]):
        super().__init__(others.spark, others.tables_dir)
        self.others, self.given = others, given

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else self.others.table(name)
