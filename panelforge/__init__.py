"""Spark-native analytics for daily equity market data.

The package is organised by role:

* ``sources``   - reading and writing tables (Parquet, CSV, JDBC, snapshots).
* ``functions`` - column expressions shared by the operators (codes, limits, dates, ranks).
* ``operators`` - DataFrame-to-DataFrame building blocks (versions, factors, selection, ...).
* ``plans``     - complete jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs over the bar change feed.
"""

__version__ = "0.1.0"
