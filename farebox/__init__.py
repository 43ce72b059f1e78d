"""farebox: batch and streaming analytics over taxi trip and fare tables on Spark.

The package answers four questions about a year of trip and fare files --
the deciles of the net fare, whether paired files line up row by row, the
least-squares line of net fare on trip time, and how uncertain that line is
(Bag of Little Bootstraps) -- as DataFrame operators that Catalyst plans and
Spark distributes.

Layout:

* ``sources``   -- typed table scans, raw line scans, text and table sinks.
* ``functions`` -- column expressions shared by the operators (net fare,
  file month, field picking, strict number parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks (frequencies,
  exact and approximate deciles, joins, regression sums and fits, file
  positions, sampling, bootstrap).
* ``plans``     -- the end-to-end jobs, each a function of
  ``(spark, tables_dir)`` that reads the tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
