"""skyloom: Spark jobs for gridded weather forecasts.

Forecast files land in a directory; their message index and decoded cell values
arrive as tables. skyloom turns them into one clean long-form field store and
answers site, map and audit questions over it with DataFrame operators that
partition and shuffle on Spark, so the same code runs on one laptop or on a
cluster reading many terabytes.

Layout:

* ``skyloom.sources``   -- fixed-schema readers for the input tables and the store.
* ``skyloom.functions`` -- Column expressions (name parsing, time, physics, colour).
* ``skyloom.operators`` -- DataFrame -> DataFrame operators (ingest, nearest, frames...).
* ``skyloom.plans``     -- named jobs: read the tables under a folder, run operators.
* ``skyloom.streaming`` -- incremental ingest as files land.
"""

__version__ = "0.1.0"
