"""revlens: review, business and friendship-graph analytics on Spark.

The package is organised by layer:

* ``functions`` - column expressions (base64 bodies, UTC times, rounding,
  category tokens, delimited-line splitting) that stay inside Spark's JVM.
* ``sources``   - table readers, delimited-file readers, writers, SQL views and
  the workspace that holds written tables and checkpoints.
* ``operators`` - DataFrame-to-DataFrame operators: review statistics,
  business statistics, joins, graph degrees and graph algorithms, feed
  parsing and merging, approximate statistics and models.
* ``plans``     - runnable jobs that take ``(spark, data_dir)``, load the
  tables stored there and return a DataFrame.
* ``streaming`` - Structured Streaming ingestion and running aggregates with
  restartable checkpoints.
"""

__version__ = "0.1.0"
