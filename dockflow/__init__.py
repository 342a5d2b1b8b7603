"""dockflow: station-to-station trip analytics and file-pairing loads on Apache Spark.

The package is a set of plain functions from DataFrame to DataFrame (``operators``),
Column to Column (``functions``), readers and writers (``sources``), ready-made jobs over a
folder of tables (``plans``) and Structured Streaming jobs (``streaming``). The caller owns
the SparkSession; nothing here sets a master or reads a fixed path.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
