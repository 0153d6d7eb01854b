"""opslens: Spark-native analytics for the data a database fleet produces.

Commerce and slow-query reports with incremental rollups, metric rates and
alert-rule evaluation, change-log (binlog / GTID) analysis with point-in-time
table reconstruction, and table snapshots with retention and source-to-copy
reconciliation.  Every operator is a plain function from DataFrames to a
DataFrame, built from Spark SQL expressions so that Catalyst can prune,
push down and plan it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
