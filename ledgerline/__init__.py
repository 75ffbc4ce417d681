"""ledgerline: composable PySpark jobs for a regional sales analytics pipeline.

Every function takes and returns Spark DataFrames built from built-in Spark
expressions, so Catalyst plans the work and it scales with the cluster.

Subpackages:

* ``sources``   -- readers and writers for Parquet, CSV and JDBC tables.
* ``functions`` -- column expressions: loyalty tiers, record-line parsing,
  CSV field checks and account validation rules.
* ``operators`` -- table operators: projections, filters, deduplication,
  keyed survivors, grouped counts, positions over a global sort,
  connected components.
* ``plans``     -- the jobs themselves: order cleaning and the regional sales
  summary, customer profiles, record loading, generic record reports.
* ``streaming`` -- Structured Streaming and incremental (run-by-run) versions
  of the loading and summary jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
