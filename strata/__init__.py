"""strata: build and maintain analytical tables with Spark.

The library covers the life cycle of a table: loading files and seeds,
materializing queries as tables or views with a physical layout, updating them
incrementally, keeping type-2 history, maintaining rollups, and checking data
with tests, contracts, freshness checks and relation diffs.

Layout:

* ``strata.sources``    -- file sources, bulk copy with quarantine, seeds.
* ``strata.plans``      -- how a model is stored: table store, schema checks,
                           incremental and snapshot materializations.
* ``strata.operators``  -- pure DataFrame transforms (delete+insert, merge,
                           history, data tests, diffs, rollups, set operations).
* ``strata.functions``  -- portable column functions (dates, strings, arrays,
                           aggregates).
* ``strata.streaming``  -- Structured Streaming versions of the loads.
* ``strata.jobs``       -- ready-made jobs over the visit, account and member
                           tables, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
