"""searchtrends: clickstream, hashtag-trend, sentiment and spend-regression jobs on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation.  Sub-packages:

* ``functions`` - column expressions (text, keyed randomness, number parsing, labels)
* ``sources``   - readers and writers (tables, CSV export, text lines, click archive)
* ``operators`` - relational building blocks (clicks, rankings, windows, sentiment, ...)
* ``streaming`` - Structured Streaming jobs (trend boards, landing, dedup, scoring)
* ``plans``     - whole jobs and named queries that take ``(spark, base_dir)``
"""

__version__ = "0.1.0"
