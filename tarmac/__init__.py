"""tarmac: flight-departure and weather analytics on Spark.

The library turns nested departure feeds and hourly weather into a
time-zone-correct flight-weather feature table, profiles that table, trains
and tunes a boosted-tree delay model, and publishes searchable predicted
departure boards -- for any number of airports, in batch or incrementally.

Layers:

* ``tarmac.sources``   -- declared schemas, table readers, staged writers and
  keyed upserts into partitioned Parquet tables.
* ``tarmac.functions`` -- column expressions (time zones, bins, wind labels,
  model flags) that stay inside whole-stage code generation.
* ``tarmac.operators`` -- ``DataFrame -> DataFrame`` transformations.
* ``tarmac.plans``     -- named jobs of ``(spark, data_dir, **params)`` that read
  the landed tables and run the operators.
* ``tarmac.streaming`` -- the incremental feature backfill on Structured
  Streaming.
"""

__version__ = "0.1.0"
