"""tunescope: Spark-native cleaning, profiling and analytics for music-track catalogues.

The library is organised in layers:

* ``tunescope.functions`` - column expressions (rounding rules, exact means, interval labels,
  search patterns, header normalisation).
* ``tunescope.sources`` - reading and writing tables, and parsing landed CSV files.
* ``tunescope.operators`` - ``DataFrame -> DataFrame`` operators (cleaning, features, selection,
  profiling, statistics, pivots, distributed exact quantiles and global ordering).
* ``tunescope.plans`` - the catalogue's jobs: each takes ``(spark, base_dir)`` and returns a lazy
  ``DataFrame`` built from the tables stored under ``base_dir``.
* ``tunescope.streaming`` - Structured Streaming jobs for landed files and live searches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
