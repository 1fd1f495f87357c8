"""Bug-tracker migration and reconciliation as PySpark jobs.

``tracklift.jobs`` holds the runnable jobs, each ``(spark, root) -> DataFrame`` over the
landed tables in ``root``. The building blocks are in ``sources`` (landed exports and
response logs), ``functions`` (Column expressions for text and fields), ``operators``
(DataFrame steps), ``plans`` (the migration, snapshot, label backfill and reports),
``sinks`` (documents and request outboxes) and ``streaming`` (the same work as files
land).
"""
