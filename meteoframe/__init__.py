"""Weather-station analytics on Spark.

Two station networks feed this library: a *sub-daily* network (readings every
few minutes, instants in UTC) and a *daily* network (one row per station and
calendar date). The library loads their raw files, stores them as Parquet,
links stations across the networks through an ID crosswalk, rolls readings up
to station-local days, merges both sources into one daily record and answers
time-zone-aware queries, all as Spark DataFrame plans.

Layout:

* ``functions`` - column expressions (IDs, dates, zones, numbers, distances).
* ``sources``   - table readers, raw-file parsers and Parquet stores.
* ``operators`` - reusable DataFrame operators (reshaping, joins, merges,
  rollups, skew-safe ordered sequences, spatial pairing, graph components).
* ``plans``     - the end-to-end jobs built from those operators.
* ``streaming`` - Structured Streaming versions of the ingest and rollups.
"""

__version__ = "0.1.0"
