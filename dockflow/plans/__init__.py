"""Ready-made jobs: each takes a SparkSession and the folder holding the input tables.

Jobs that write (slices, landed files, key-value tables, stream sinks) write under a new
folder inside ``spark.checkpoint.dir`` and return what they read back.
"""
