"""berth: a labelled-table machine-learning workflow on Spark.

The package takes a labelled table from raw delivered files to predictions:
ingest and profile, clean and encode, split reproducibly, fit baseline and
decision-tree classifiers, tune them by cross-validation, keep run and
model-registry history as queryable tables, and score tables and streams.

Every operator is a function that takes and returns DataFrames; the work runs
on Spark (DataFrame / SQL / MLlib / Structured Streaming).  Only model-sized
things ever reach the driver: category dictionaries, tree nodes and scores.

Sub-packages:

* ``sources``   - readers and writers: delivered CSV lines, tables, databases.
* ``functions`` - column expressions shared by operators (keyed buckets,
  completeness tests, safe parsing, compiled tree expressions, prefix scans).
* ``operators`` - the table operators: exploration, cleaning, splits, trees,
  metrics, run history and model registry.
* ``plans``     - whole jobs made of operators (clean, train, tune, serve).
* ``streaming`` - Structured Streaming readers, scorers and stateful alerts.
"""

__version__ = "0.1.0"
