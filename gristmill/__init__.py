"""gristmill: batch and streaming analytics over sales tables and query-run logs, on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame, built only from
DataFrame and Spark SQL expressions so that Catalyst plans it and Tungsten runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
