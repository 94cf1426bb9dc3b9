"""Entry points of the form ``job(spark, tables_dir) -> DataFrame``.

Each reads the source tables of one folder, applies the load rules and runs
one report or check. They exist for scheduling and testing; pipelines that
already hold loaded tables call the operators in ``plans`` and ``operators``
directly.
"""
