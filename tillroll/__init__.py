"""tillroll: Spark-native analytics for restaurant loyalty and pizza delivery data.

The library is organised as:

* ``sources``    -- declared schemas, schema-checked readers and table sinks.
* ``functions``  -- reusable column expressions (missing-value tests, id-list and
  measure parsing, exact rounding).
* ``operators``  -- pure ``DataFrame -> DataFrame`` transformations: cleaning,
  profiling, loyalty, order, courier, ingredient and pricing analytics.
* ``plans``      -- jobs of ``(spark, source_dir)`` that read the raw tables,
  run one or more operators and, where the job publishes a table, write it.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
