"""tablecraft: DataFrame operators and analytics jobs on Spark.

The package is a set of functions from DataFrame to DataFrame that compose
with ``DataFrame.transform``.  Row order and row labels are explicit columns,
never hidden state, so every operator runs unchanged on one core or on a
cluster.  Sub-packages:

* ``sources``   -- table and CSV readers and writers
* ``functions`` -- column expressions (calendar parts, rules, row functions)
* ``operators`` -- relational operators (selection, subqueries, aggregates,
  ordering, reshaping, missing data, time series, exploratory statistics)
* ``models``    -- scalers, splits and least-squares regression
* ``plans``     -- the analytics jobs over the staff and bike-demand tables
* ``streaming`` -- incremental, restartable ingest of readings
"""

__version__ = "0.1.0"
