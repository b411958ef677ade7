"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs from ``root`` (``<root>/<table>.parquet``) and returns its result.
Jobs that store tables write them below the session's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""
