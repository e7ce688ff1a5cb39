"""spark_insights: exploratory business analytics as plain Spark DataFrame functions.

The package is organised by layer:

* ``sources``   -- typed table readers, CSV/text/HTML readers and writers, lexicons.
* ``functions`` -- ``Column -> Column`` helpers (trimming, date parsing, number parsing).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (joins, aggregates,
  windows, descriptive statistics, chart statistics, text mining, clustering).
* ``plans``     -- the analyses themselves (retail, reviews, segments, league, web tables),
  each a function of ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming`` -- incremental versions of the ingest and monthly-sales jobs.

Every function builds a lazy logical plan; nothing is collected unless a function says so.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
