"""loadstone: incremental warehouse loading on Spark.

The library turns the recurring jobs of a small warehouse into Spark jobs:

* full people snapshots are compared with a Type-2 dimension, which keeps
  every version of a person (``operators.dimensions``);
* precomputed station taps wait in a queue and move into the taps fact
  table one 15-minute interval at a time (``operators.intervals``);
* aircraft-state JSON payloads are routed, flattened, cleaned, key-checked,
  appended to a keyed table and archived as Parquet (``operators.payloads``).

Every operator is a function from DataFrames to DataFrames. Jobs that write
(``plans``) keep each new table state in its own folder, so that a rerun
after a failure never loses or doubles rows. ``streaming`` runs the same
jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
