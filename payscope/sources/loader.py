"""Writing the star schema: kept rows as typed Parquet tables, rejected rows quarantined.

Each load writes a complete new committed version of the four tables and the
quarantine under the target folder (see ``payscope.storage``); readers take
the newest version, so a load replaces the previous contents for every reader
at once, dimensions and facts together, and nothing earlier is deleted. Each
rejected row is stored with the first load rule it broke, its record kept as
JSON so that rows of every table fit one quarantine layout. Rerunning on the
same input writes identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.skew import skew_safe_join
from payscope.sources.schemas import SCHEMAS
from payscope.sources.star import classify, unknown_keys
from payscope.sources.tables import Tables
from payscope.storage import Versions, stored

STAR_TABLES = ("merchants", "customers", "payments", "disputes")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def _parent_rule(rows: DataFrame, parent: DataFrame, key: str, rule: str,
                 key_source: DataFrame) -> DataFrame:
    missing = unknown_keys(key_source, parent, key)
    if missing is not None:
        out = rows.join(missing.withColumn("_missing", F.lit(True)), key, "left")
        new_rule = F.when(F.col("rule").isNull() & (F.col("_missing") | F.col(key).isNull()), F.lit(rule)) \
            .otherwise(F.col("rule"))
        return out.withColumn("rule", new_rule).drop("_missing")
    known = parent.select(key).distinct().withColumn("_known", F.lit(True))
    salt_by = "payment_id" if "payment_id" in rows.columns else key
    out = skew_safe_join(rows, known, key, "left", detect_on=key_source, salt_by=salt_by)
    new_rule = F.when(F.col("rule").isNull() & F.col("_known").isNull(), F.lit(rule)) \
        .otherwise(F.col("rule"))
    return out.withColumn("rule", new_rule).drop("_known")


def register_tables(spark: SparkSession, folder: str, database: str = "payscope") -> None:
    """Point the catalog tables ``<database>.<table>`` at the four tables in ``folder``.

    The tables are external (they name a location), so re-pointing them
    changes catalog entries only, never data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/_catalog'")
    for name in STAR_TABLES:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet "
                  f"LOCATION '{folder}/{name}'")


def load_star_schema(tables: Tables, target_dir: str, database: str | None = "payscope") -> DataFrame:
    """Apply the load rules, write kept and quarantined rows, and report counts per table.

    Returns ``table_name, kept_rows, rejected_rows``, computed from the written
    version and the inputs.
    """
    spark = tables.spark
    kept: dict[str, DataFrame] = {}
    quarantined = []
    for name in STAR_TABLES:
        rows = classify(typed(tables.table(name), name), name)
        if name == "payments":
            source = tables.payments
            rows = _parent_rule(rows, kept["merchants"], "merchant_id", "unknown_merchant", source)
            rows = _parent_rule(rows, kept["customers"], "customer_id", "unknown_customer", source)
        elif name == "disputes":
            rows = _parent_rule(rows, kept["payments"], "payment_id", "unknown_payment",
                                tables.disputes)
        rows = stored(rows)
        kept[name] = typed(rows.filter(F.col("rule").isNull()), name)
        record = F.to_json(F.struct(*[c for c in rows.columns if c != "rule"]))
        quarantined.append(rows.filter(F.col("rule").isNotNull()).select(
            F.lit(name).alias("table_name"), "rule", record.alias("record")))
    versions = Versions(spark, target_dir)
    folder = versions.write({**kept, "quarantine": reduce(DataFrame.unionByName, quarantined)})
    if database:
        register_tables(spark, folder, database)
    parts = []
    for name in STAR_TABLES:
        parts.append(tables.table(name).agg(F.count(F.lit(1)).alias("_in"))
                     .select(F.lit(name).alias("table_name"), "_in",
                             F.lit(None).cast("long").alias("kept_rows")))
        parts.append(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("kept_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(None).cast("long").alias("_in"), "kept_rows"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.max("_in").alias("_in"), F.max("kept_rows").alias("kept_rows"))
    return counts.select("table_name", "kept_rows",
                         (F.col("_in") - F.col("kept_rows")).alias("rejected_rows"))
