"""Table profiles: nulls, repeats, schema drift, frequency tables and numeric summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payscope.functions.measures import count_if, rounded_ratio
from payscope.functions.order_stats import exact_quantiles
from payscope.operators.quality import key_repeats, unpivot_counts
from payscope.sources.schemas import SCHEMAS
from payscope.sources.star import row_identity


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of every table, zero counts included; one aggregate per table."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(*[count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(unpivot_counts(wide, df.columns, "column_name", "null_count")
                     .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(keys: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (table, key column): values held by two or more rows, and rows beyond the first."""
    parts = [key_repeats(df.select(key), [key]).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")
        for table, key, df in keys]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows beyond the first of each identical row, nulls equal to nulls.

    Rows are compared by 128 bits of hash, so that no whole row is shuffled.
    """
    parts = [key_repeats(df.select(*row_identity(df)), ["_id", "_id2"]).select(F.lit(name).alias("table_name"), "extra_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


SCHEMA_DIFF_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("problem", StringType()), StructField("found_type", StringType()),
])


def schema_problems(name: str, found: StructType,
                    declared: StructType | None = None) -> list[tuple]:
    """Missing, unexpected and wrongly typed columns of one table against its declared schema."""
    declared = declared or SCHEMAS[name]
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in found.fields}
    rows = [(name, c, "missing", None) for c in want if c not in have]
    rows += [(name, c, "unexpected", have[c].simpleString()) for c in have if c not in want]
    rows += [(name, c, "type", have[c].simpleString()) for c in have
             if c in want and have[c] != want[c]]
    return rows


def schema_diff(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Schema problems of every table; empty when all match (reads file footers only)."""
    rows = [r for name, df in tables.items() for r in schema_problems(name, df.schema)]
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def value_counts(columns: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Frequency of each stored value (as text, exact) with its share of the table's rows.

    Every listed column of one table is unpivoted into (column, value) pairs
    and counted in a single aggregate; a column's counts add up to the
    table's rows, which gives the share without a separate total.
    """
    parts = []
    for table, df, cols in columns:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("string").alias("value"))
                                    for c in cols]))
        counted = (df.select(pairs.alias("_p")).select("_p.*")
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(counted.select(F.lit(table).alias("table_name"), "*"))
    df = reduce(DataFrame.unionByName, parts)
    total = F.sum("row_count").over(Window.partitionBy("table_name", "column_name"))
    df = df.withColumn("share", rounded_ratio(F.col("row_count"), total, 3))
    return df.orderBy(F.desc("row_count"), "table_name", "column_name", "value")


def describe_numeric(columns: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    parts = []
    for table, df, cols in columns:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("double").alias("value"))
                                    for c in cols]))
        parts.append(df.select(pairs.alias("_p")).select(F.lit(table).alias("table_name"),
                                                         "_p.*"))
    values = reduce(DataFrame.unionByName, parts)
    keys = ["table_name", "column_name"]
    moments = values.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(values, keys, "value",
                                {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return (moments.join(quartiles, keys, "left")
            .select(*keys, "count", "mean", "std", "min", "q25", "median", "q75", "max"))


CATEGORY_COLUMNS = ["currency", "payment_method", "card_type", "card_network", "device_type",
                    "authentication_result", "decision", "authorisation_status",
                    "decline_reason", "refund_status"]


def category_domains(p: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Sorted distinct values of the payment category columns, nulls as their own value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (p.select(pairs.alias("_p")).select("_p.*").distinct()
            .orderBy("column_name", F.asc_nulls_first("value")))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)




def frequency(df: DataFrame, column: str, normalize: bool = False) -> DataFrame:
    """Frequency of each value of one column, largest first; with ``normalize``,
    also each value's share of the rows, to three places.

    The share's denominator is one distributed row count, so no task ever
    holds all the distinct values.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    if normalize:
        total = df.count()
        counts = counts.withColumn("share", rounded_ratio(F.col("row_count"), F.lit(total), 3))
    return counts.orderBy(F.desc("row_count"), F.asc_nulls_first(column))
