"""Named jobs. Each job takes ``(spark, folder)``, reads the landed tables under
``folder`` with fixed schemas and returns a lazy DataFrame.

Modules that can state a job's result in plain SQL keep that SQL beside the job
as a constant named ``<JOB>_SQL``; it runs on DuckDB over the same tables and is
used by the tests as an independent statement of what the job computes.
"""
