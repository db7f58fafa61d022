"""Customer, sales and energy analytics as Spark jobs.

Each function takes and returns DataFrames and is built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scan and
plan partial aggregation before every shuffle.  Subpackages:

* ``sources``   -- declared table schemas, CSV, catalog tables, HTTP fetch,
  batch-partitioned version logs;
* ``functions`` -- column expressions (tokens, month names, JSON replies,
  charsets) and the small per-row HTML helper;
* ``operators`` -- reusable DataFrame operators (aggregates, exact
  quantiles, ranks, splits, classifiers, text features);
* ``plans``     -- the jobs: one function per report or load;
* ``streaming`` -- Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
