"""Named reports and batch jobs over a folder of landed tables.

Every report is a function ``(spark, tables_dir, ...) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` and returns its result lazily.
The jobs in :mod:`geotally.plans.jobs` also write text output folders.
"""
