"""Payment, fraud and merchant analytics on Spark.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan,
pick join strategies at runtime and fuse work into whole-stage code generation.

Subpackages:

* ``sources``   - table schemas, readers, the keyed star-schema load, CSV
  line ingestion and file export.
* ``functions`` - exact rate rounding and the business rules as Column
  expressions.
* ``operators`` - enrichment joins, risk features, scoring, dispute rules,
  data-quality checks and profiles.
* ``plans``     - the performance reports, notebook summaries, merchant
  monitoring and the fraud model.
* ``streaming`` - incremental versions of ingestion, dispute updates,
  monthly performance and velocity alerts.
* ``jobs``      - one entry point per report taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
