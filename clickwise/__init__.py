"""clickwise: click-log feature engineering and conversion prediction on Spark.

The library is organised as

* ``sources``   -- typed readers for the click tables and raw CSV text, writers for outputs;
* ``functions`` -- column expressions (time parts, keys, narrowing casts);
* ``operators`` -- DataFrame -> DataFrame building blocks (group statistics, ordered
  sequence features, positions, encoders, metrics, boosted trees);
* ``plans``     -- the jobs assembled from those blocks (feature recipe, rounds,
  training and scoring, reports), each taking a folder of tables;
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
