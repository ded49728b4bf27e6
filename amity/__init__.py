"""amity: friend-graph and business-review analytics on Apache Spark.

Every job is a function from DataFrames to a lazy DataFrame built only from
built-in Spark SQL operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.  The ``plans`` package wraps each
job as ``job(spark, data_dir)`` over the Parquet tables of one data folder.
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "sinks", "streaming"]
